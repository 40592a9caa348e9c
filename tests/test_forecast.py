"""Margin forecasts.  The routes are made up for the test."""

import datetime as dt
import math
import random

import pytest

from helpers import raw_frame, ts
from marketsnap.plans.forecast import margin_forecast

START = ts("2024-01-01 12:00:00")
N = 50


def forecast(spark, routes, batches):
    times = [START + dt.timedelta(hours=12 * i) for i in range(batches)]
    assets = raw_frame(spark, "tb_assets", [{"id": "a", "processado_em": t} for t in times])
    rows = [(times[i].replace(tzinfo=None), asset, margin) for i, asset, margin in routes if i < batches]
    history = spark.createDataFrame(rows, "batch_second timestamp_ntz, id_moeda string, vlr_margem_lucro_percentual double")
    return {((r["batch_second"] - START.replace(tzinfo=None)) // dt.timedelta(hours=12), r["id_moeda"]): r
            for r in margin_forecast(assets, history).collect()}


def test_forecasts_beat_no_change_and_use_nothing_later(spark):
    draw = random.Random(3)
    routes = [(i, f"a{a}", math.exp(draw.gauss(0.02 * a, 0.05) + 0.5) - 1) for i in range(N) for a in range(20) if draw.random() < 0.9]
    margins = {(i, asset): margin for i, asset, margin in routes}
    found = forecast(spark, routes, N)
    assert set(found) == {key for key in margins if key[0] >= N - 10}
    assert all(r["margin"] == margins[key] and r["next_margin"] == margins.get((key[0] + 1, key[1])) for key, r in found.items())
    known = [r for r in found.values() if r["next_margin"] is not None]

    def error(column):
        return sum(abs(math.log((1 + r[column]) / (1 + r["next_margin"]))) for r in known)

    assert error("expected_margin") < 0.8 * error("margin")
    earlier = forecast(spark, routes, N - 4)
    shared = set(found) & set(earlier)
    assert {i for i, _ in shared} == set(range(N - 10, N - 4))
    assert all(found[key]["expected_margin"] == pytest.approx(earlier[key]["expected_margin"], rel=1e-12) for key in shared)


def test_first_batch_and_no_routes(spark):
    only = forecast(spark, [(0, "a", 0.25)], 1)
    assert only[0, "a"]["expected_margin"] == pytest.approx(0.25) and only[0, "a"]["next_margin"] is None
    assert forecast(spark, [], 3) == {}
