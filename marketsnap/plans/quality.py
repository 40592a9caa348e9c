"""Data-quality reports over the landed responses and the raw histories."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsnap.functions import (
    batch_second,
    batch_second_utc,
    is_bad_number,
    is_dollar_quote,
    norm_key,
    trim_ws,
)
from marketsnap.functions.numbers import DECIMAL_TEXT, PARSE_ERROR
from marketsnap.operators.gates import NO_ROWS, freshness_report, volume_report
from marketsnap.operators.snapshot import in_second, micros_to_datetime, newest_second_micros
from marketsnap.plans import sqltext as q
from marketsnap.plans.arbitrage import ARBITRAGE_ROUTES_SQL, arbitrage_history, arbitrage_routes
from marketsnap.plans.ingest import body_records, feed_rows, response_checks, run_flags
from marketsnap.plans.overview import MARKET_OVERVIEW_SQL, MEASURES
from marketsnap.schemas import (
    ARBITRAGE_COLUMNS,
    ARBITRAGE_SCHEMA,
    ARBITRAGE_TABLE,
    FEED_FIELDS,
    NUMERIC_COLUMNS,
    OVERVIEW_TABLE,
    PARTITION,
    RAW_SCHEMAS,
    STAMP,
)
from marketsnap.sinks.tables import task_count
from marketsnap.sources.tables import RawTables

# Spellings of a missing value seen in the feeds.
PLACEHOLDERS = ["None", "nan", "N/A", "null", "-", ""]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --- landed responses -------------------------------------------------------------------

def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Responses that yield no records, each with the first reason that applies."""
    checked = response_checks(payloads)
    reason = (F.when(F.col("http_status").isNull(), "timeout")
              .when(F.col("http_status") != 200, "http_status")
              .when(~F.col("is_json"), "invalid_json")
              .when(F.col("n_records") == 0, "no_data"))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("payload_id", "feed", "run_ts", "http_status", "reason"))


def payload_field_drift(payloads: DataFrame) -> DataFrame:
    """Fields carried by landed records per feed, against each feed's allowed columns."""
    spark = payloads.sparkSession
    checked = response_checks(payloads).where(F.col("usable"))
    records = checked.select("payload_id", "feed",
                             F.explode(body_records(F.col("body"))).alias("rec"))
    fields = records.where(F.col("rec").isNotNull()).select(
        "payload_id", "feed", F.explode(F.array_distinct(F.map_keys("rec"))).alias("field"))
    found = fields.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("payload_id").alias("payloads"))
    allowed = spark.createDataFrame([(feed, f) for feed, cols in FEED_FIELDS.items() for f in cols],
                                    "feed string, field string").withColumn("allowed", F.lit(True))
    return (found.join(allowed, ["feed", "field"], "full_outer")
            .select("feed", "field", F.coalesce("allowed", F.lit(False)).alias("allowed"),
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                    F.coalesce("payloads", F.lit(0)).cast("bigint").alias("payloads")))


def response_status_summary(payloads: DataFrame) -> DataFrame:
    """Responses per run, feed and HTTP status (NULL status is a timeout)."""
    return payloads.groupBy("run_ts", "feed", "http_status").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("request_url").alias("distinct_urls"))


# --- raw histories ----------------------------------------------------------------------

def numeric_parse_quarantine(raw: RawTables) -> DataFrame:
    """Text in numeric columns that is not a decimal number, counted per table, column and value."""
    frames = []
    for name, df in raw.by_name().items():
        cols = NUMERIC_COLUMNS[name]
        bad = [F.when(F.col(c).isNotNull() & ~trim_ws(c).rlike(DECIMAL_TEXT),
                      F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value"))) for c in cols]
        values = df.select(STAMP, F.explode(F.filter(F.array(*bad), lambda x: x.isNotNull())).alias("b"))
        frames.append(values.groupBy(F.lit(name).alias("table_name"), F.col("b.column_name"), F.col("b.bad_value")).agg(
            F.count(F.lit(1)).alias("rows"), F.min(STAMP).alias("first_second"), F.max(STAMP).alias("last_second")))
    return _union(frames)


def quarantined_rows(df: DataFrame, table: str) -> DataFrame:
    """Raw rows holding at least one non-number in a numeric column."""
    cond = reduce(lambda a, b: a | b, [F.col(c).isNotNull() & ~trim_ws(c).rlike(DECIMAL_TEXT)
                                       for c in NUMERIC_COLUMNS[table]])
    return df.where(cond).select(*RAW_SCHEMAS[table].fieldNames())


def column_null_profile(raw: RawTables) -> DataFrame:
    """Per raw text column: NULLs, placeholder text, padded values and non-numbers."""
    frames = []
    for name, df in raw.by_name().items():
        cols = [f.name for f in RAW_SCHEMAS[name].fields if f.name != STAMP]
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in cols:
            aggs += [
                F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__nulls"),
                F.count(F.when(F.col(c).isin(*PLACEHOLDERS), 1)).alias(f"{c}__placeholders"),
                F.count(F.when(F.col(c) != trim_ws(c), 1)).alias(f"{c}__padded"),
                (F.count(F.when(F.col(c).isNotNull() & ~trim_ws(c).rlike(DECIMAL_TEXT), 1))
                 if c in NUMERIC_COLUMNS[name] else F.lit(None).cast("bigint")).alias(f"{c}__bad"),
            ]
        wide = df.agg(*aggs)
        long = wide.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
                     F.col(f"{c}__placeholders").alias("placeholders"), F.col(f"{c}__padded").alias("padded"),
                     F.col(f"{c}__bad").alias("bad_numbers")) for c in cols])).alias("p"), "__rows")
        frames.append(long.select(F.lit(name).alias("table_name"), "p.column_name", F.col("__rows").alias("rows"),
                                  "p.nulls", "p.placeholders", "p.padded", "p.bad_numbers"))
    return _union(frames)


def duplicate_raw_rows(raw: RawTables) -> DataFrame:
    """Batch seconds holding rows appended more than once (equal in every column)."""
    frames = []
    for name, df in raw.by_name().items():
        cols = RAW_SCHEMAS[name].fieldNames()
        # Few rows repeat, so they are dealt out first rather than collected before and after the shuffle.
        copies = df.select(*cols).repartition(task_count(df), *cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
        per = copies.groupBy(batch_second(STAMP).alias("s")).agg(
            F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
            F.countDistinct(STAMP).alias("loads"))
        frames.append(per.where(F.col("rows") > F.col("distinct_rows")).select(
            F.lit(name).alias("table_name"), batch_second_utc("s").alias("batch_second"), "rows", "distinct_rows",
            (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"), "loads"))
    return _union(frames)


def compacted(df: DataFrame, table: str) -> DataFrame:
    """One row of each group of rows equal in every column (stamp included), laid out by day.

    Equal rows have the same place in the layout, so one shuffle serves both.
    """
    cols = RAW_SCHEMAS[table].fieldNames()
    rows = df.select(*cols, F.to_date(STAMP).alias(PARTITION), F.xxhash64(*cols).alias("row_hash"))
    return rows.repartitionByRange(task_count(df), PARTITION, STAMP, "row_hash").distinct().drop("row_hash")


# --- gates --------------------------------------------------------------------------------

def one_batch(raw: RawTables, micros: int) -> RawTables:
    """The assets and markets of one batch second, with all exchanges."""
    return replace(raw, assets=in_second(raw.assets, micros), markets=in_second(raw.markets, micros))


def gate_backtest(raw: RawTables) -> DataFrame:
    """For every assets batch second treated as the newest: would each publish succeed?"""
    assets = raw.assets.withColumn("s", batch_second(STAMP))
    seconds = assets.select("s").distinct()
    keys = assets.select("s", norm_key("id").alias("k")).where(F.col("k").isNotNull()).distinct()
    bad_markets = (raw.markets.where(is_dollar_quote("quoteId"))
                   .select(batch_second(STAMP).alias("s"), norm_key("baseId").alias("k"),
                           (is_bad_number("priceQuote") | is_bad_number("volumeUsd24Hr")).alias("bad"))
                   .where(F.col("bad"))
                   .join(keys, ["s", "k"], "left_semi")
                   .select("s").distinct().withColumn("market_bad", F.lit(True)))
    overview_bad = reduce(lambda a, b: a | b, [is_bad_number(raw_col) for _, raw_col in MEASURES])
    bad_assets = assets.where(overview_bad).select("s").distinct().withColumn("asset_bad", F.lit(True))
    routes = (arbitrage_history(raw).groupBy(F.col("batch_second").alias("w"))
              .agg(F.count(F.lit(1)).alias("routes")))
    out = (seconds.join(bad_markets, "s", "left").join(bad_assets, "s", "left")
           .withColumn("w", batch_second_utc("s")).join(routes, "w", "left"))
    n = F.coalesce(F.col("routes"), F.lit(0)).cast("bigint")
    return out.select(
        F.col("w").alias("batch_second"), n.alias("routes"),
        F.when(F.col("market_bad"), PARSE_ERROR).when(n == 0, NO_ROWS).otherwise("ok").alias("arbitrage_status"),
        F.when(F.col("asset_bad"), PARSE_ERROR).otherwise("ok").alias("overview_status"))


def source_freshness_check(raw: RawTables, now: dt.datetime | None = None,
                           max_age_hours: float | None = None) -> DataFrame:
    """Is there a usable assets batch, and (with `max_age_hours`) is it recent enough."""
    micros = newest_second_micros(raw.assets)
    newest = None if micros is None else micros_to_datetime(micros)
    now = dt.datetime.now(dt.timezone.utc) if now is None else now
    return freshness_report(raw.assets.sparkSession, newest, now, max_age_hours)


def volume_gate_report(raw: RawTables, min_rows: int = 1) -> DataFrame:
    """Candidate rows of each refined table against the volume gate; writes nothing.

    A table whose publish would stop at a number that cannot be parsed has no candidate rows.
    """
    micros = newest_second_micros(raw.assets)
    counts = {ARBITRAGE_TABLE: 0, OVERVIEW_TABLE: 0}
    if micros is not None:
        batch = one_batch(raw, micros)
        gate = gate_backtest(batch).first()
        if gate["arbitrage_status"] != PARSE_ERROR:
            # The publish uses the newest exchange names, so two legs may have one name by now.
            counts[ARBITRAGE_TABLE] = arbitrage_routes(raw, micros, strict=False).count()
        if gate["overview_status"] != PARSE_ERROR:
            counts[OVERVIEW_TABLE] = batch.assets.count()
    return volume_report(raw.assets.sparkSession, counts, min_rows)


def published_routes_as_of(raw: RawTables, as_of: dt.datetime | None = None) -> DataFrame:
    """The arbitrage table as it stood after every run up to `as_of` published or failed.

    That is the newest assets batch not after `as_of` whose publish would have succeeded;
    failed or stale runs after it never replaced it.  Batches are tried from `as_of` backwards,
    so only failed ones are read besides the one returned.  A time without a zone is UTC.
    """
    assets = raw.assets
    if as_of is not None:
        moment = as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)
        assets = assets.where(F.col(STAMP) < F.lit(moment.replace(microsecond=0) + dt.timedelta(seconds=1)))
    while (micros := newest_second_micros(assets)) is not None:
        batch = one_batch(raw, micros)
        if gate_backtest(batch).first()["arbitrage_status"] == "ok":
            return arbitrage_history(batch).select(*ARBITRAGE_COLUMNS)
        assets = raw.assets.where(F.col(STAMP) < F.lit(micros_to_datetime(micros)))
    return raw.assets.sparkSession.createDataFrame([], ARBITRAGE_SCHEMA)


# --- the same results as SQL (DuckDB) ---------------------------------------------------

RESPONSE_STATUS_SUMMARY_SQL = """
SELECT run_ts, feed, http_status, count(*) AS responses, count(DISTINCT request_url) AS distinct_urls
FROM feed_payloads GROUP BY 1, 2, 3
"""


def _numeric_union(select: str) -> str:
    parts = []
    for table, cols in NUMERIC_COLUMNS.items():
        for c in cols:
            parts.append(select.format(table=table, col=c, bad=f"({c} IS NOT NULL AND NOT {q.is_number(c)})"))
    return "\nUNION ALL\n".join(parts)


NUMERIC_PARSE_QUARANTINE_SQL = _numeric_union(
    "SELECT '{table}' AS table_name, '{col}' AS column_name, {col} AS bad_value, count(*) AS rows, "
    "min(processado_em) AS first_second, max(processado_em) AS last_second FROM {table} WHERE {bad} GROUP BY {col}")


def _profile_sql() -> str:
    parts = []
    placeholders = ", ".join(q.sql_str(p) for p in PLACEHOLDERS)
    for table, schema in RAW_SCHEMAS.items():
        for f in schema.fields:
            c = f.name
            if c == STAMP:
                continue
            bad = (f"count(*) FILTER (WHERE {c} IS NOT NULL AND NOT {q.is_number(c)})"
                   if c in NUMERIC_COLUMNS[table] else "CAST(NULL AS BIGINT)")
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
                f"count(*) FILTER (WHERE {c} IN ({placeholders})) AS placeholders, "
                f"count(*) FILTER (WHERE {c} <> {q.trim(c)}) AS padded, {bad} AS bad_numbers FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_NULL_PROFILE_SQL = _profile_sql()


def _duplicates_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        cols = ", ".join(schema.fieldNames())
        parts.append(f"""
SELECT '{table}' AS table_name, s AS batch_second, sum(n) AS rows, count(*) AS distinct_rows,
       sum(n) - count(*) AS extra_copies, count(DISTINCT processado_em) AS loads
FROM (SELECT s, processado_em, count(*) AS n
      FROM (SELECT {cols}, {q.second('processado_em')} AS s FROM {table}) x GROUP BY {cols}, s) t
GROUP BY s HAVING sum(n) > count(*)""")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_RAW_ROWS_SQL = _duplicates_sql()

COMPACT_RAW_HISTORY_SQL = f"SELECT DISTINCT {', '.join(RAW_SCHEMAS['tb_markets'].fieldNames())} FROM tb_markets"


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql.strip()}) candidate)"


VOLUME_GATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, {_count(sql)} AS candidate_rows, {_count(sql)} >= 1 AS passed, "
    f"CASE WHEN {_count(sql)} >= 1 THEN NULL ELSE 'DQ_ERROR_03' END AS code"
    for table, sql in ((ARBITRAGE_TABLE, ARBITRAGE_ROUTES_SQL), (OVERVIEW_TABLE, MARKET_OVERVIEW_SQL)))


# --- run completeness ---------------------------------------------------------------------

def _asset_in_url(url: str):
    return norm_key(F.url_decode(F.regexp_extract(F.col(url), r"[?&]baseId=([^&]*)", 1)))


def run_completeness(payloads: DataFrame) -> DataFrame:
    """Per landed run: assets loaded, markets responses, and assets left without a usable
    markets response (the run's arbitrage routes cannot cover those assets)."""
    checked = response_checks(payloads)
    flags = run_flags(payloads)
    ids = (feed_rows(payloads, "assets", flags)
           .select(F.col(STAMP).alias("run_ts"), norm_key("id").alias("asset_key"))
           .where(F.col("asset_key").isNotNull()).distinct())
    markets = checked.where(F.col("feed") == "markets").select("run_ts", _asset_in_url("request_url").alias("asset_key"),
                                                               "usable")
    answered = markets.groupBy("run_ts", "asset_key").agg(F.max("usable").alias("answered"))
    per_asset = ids.join(answered, ["run_ts", "asset_key"], "left").groupBy("run_ts").agg(
        F.count(F.lit(1)).alias("assets"),
        F.count(F.when(F.col("answered"), 1)).alias("assets_answered"),
        F.count(F.when(~F.coalesce(F.col("answered"), F.lit(False)), 1)).alias("assets_missing"))
    responses = markets.groupBy("run_ts").agg(F.count(F.lit(1)).alias("markets_responses"),
                                              F.count(F.when(F.col("usable"), 1)).alias("markets_usable"))
    runs = payloads.select("run_ts").distinct()
    zero = F.lit(0).cast("bigint")
    return (runs.join(per_asset, "run_ts", "left").join(responses, "run_ts", "left")
            .select("run_ts", F.coalesce("assets", zero).alias("assets"),
                    F.coalesce("markets_responses", zero).alias("markets_responses"),
                    F.coalesce("markets_usable", zero).alias("markets_usable"),
                    F.coalesce("assets_answered", zero).alias("assets_answered"),
                    F.coalesce("assets_missing", zero).alias("assets_missing")))
