"""Scalar column functions on odd inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketsnap.functions import (
    bottleneck_volume,
    is_decimal,
    local_wall_time,
    norm_key,
    norm_symbol,
    num,
    slug_to_words,
    spread_margin,
    strict_num,
    title_case,
    trend_label,
    trim_ws,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("value,expected", [
    (" \tAlpha ", "alpha"), ("BTC", "btc"), (" x　", "x"), (None, None), ("", ""),
])
def test_norm_key_strips_unicode_space(spark, value, expected):
    assert one(spark, norm_key, value) == expected


def test_norm_symbol(spark):
    assert one(spark, norm_symbol, "\talp ") == "ALP"


@pytest.mark.parametrize("value,expected", [
    ("gate.io", "Gate.Io"), ("far-east_dex", "Far-East_Dex"), ("alpha coin", "Alpha Coin"),
    ("GAMMA-x", "Gamma-X"), ("o'neil 3com", "O'neil 3com"), ("x(y)z", "X(Y)Z"), ("", ""), (None, None),
    ("ÉCOLE du monde", "École Du Monde"), ("a  b", "A  B"),
])
def test_title_case_words_start_after_delimiters(spark, value, expected):
    assert one(spark, title_case, value) == expected


def test_slug_to_words(spark):
    assert one(spark, slug_to_words, "far-east_dex") == "far east dex"


@pytest.mark.parametrize("value,expected", [
    ("1.5", 1.5), (" 2 ", 2.0), ("1.9e+10", 1.9e10), ("-.5", -0.5), ("5.", 5.0), ("N/A", None), ("", None),
    ("None", None), ("nan", None), ("1d", None), ("1_0", None), (None, None), ("-", None), ("Infinity", None),
])
def test_lenient_number(spark, value, expected):
    assert one(spark, num, value) == expected


def test_is_decimal(spark):
    assert one(spark, is_decimal, "12") is True
    assert one(spark, is_decimal, "x12") is False


def test_strict_number_reads_placeholders_as_null(spark):
    assert one(spark, lambda c: strict_num(c, "v"), "None") is None
    assert one(spark, lambda c: strict_num(c, "v"), "nan") is None
    assert one(spark, lambda c: strict_num(c, "v"), "3.25") == 3.25


def test_strict_number_fails_on_junk(spark):
    with pytest.raises(Exception, match="PARSE_ERROR"):
        one(spark, lambda c: strict_num(c, "v"), "N/A")


def test_trim_ws_keeps_inner_space(spark):
    assert one(spark, trim_ws, " a b\t") == "a b"


def test_margin_bottleneck_and_trend(spark):
    df = spark.createDataFrame([(100.0, 125.0, 300.0, None, 2.5), (0.0, 1.0, 1.0, 2.0, -0.1), (1.0, 1.0, 5.0, 3.0, None)],
                               "b double, s double, v1 double, v2 double, c double")
    out = df.select(spread_margin("b", "s").alias("m"), bottleneck_volume("v1", "v2").alias("v"),
                    trend_label("c").alias("t")).collect()
    assert out[0]["m"] == pytest.approx(0.25) and out[0]["v"] is None and out[0]["t"] == "Alta"
    assert out[1]["m"] is None and out[1]["v"] == 1.0 and out[1]["t"] == "Baixa"
    assert out[2]["v"] == 3.0 and out[2]["t"] == "Neutro"


def test_local_wall_time_uses_historic_offsets(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 15, 1, 0, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2018, 1, 15, 12, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    got = [r["w"] for r in df.select(local_wall_time("t").alias("w")).collect()]
    assert got == [dt.datetime(2024, 1, 14, 22, 0), dt.datetime(2018, 1, 15, 10, 0)]
