"""Loading landed API responses into the raw histories.

A response is usable when its status is 200 and its body is JSON; its records are the
elements of `data`.  Whether a run loads at all depends on its other responses:

* a failed assets response (status not 200, no status, body not JSON) loads nothing;
* a failed exchanges response stops exchanges and markets (assets stay loaded);
* markets also load nothing when the run has assets responses but none holds a record, or
  when any status-200 markets body of the run is not JSON.

The run flags are a small per-run aggregate joined back to the responses, so the bodies are
parsed where they lie, in parallel, and never pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketsnap.functions import batch_second, batch_second_utc, ingest_date, local_wall_time
from marketsnap.plans.sqltext import norm as q_norm
from marketsnap.schemas import FEED_FIELDS, FEED_TABLE, RAW_SCHEMAS, STAMP, VOLUME_SHARE_ALIAS

# Standard JSON only: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json(body: Column) -> Column:
    """Whether the text is exactly one JSON value of any size; false for null.

    Written into an array, such a text is its one element: an empty text adds none, and a value
    with more text after it breaks the array or adds elements.  Text that closes the array too
    early, after which the parser reads no further, does not fit into an object.
    """
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", STRICT_JSON)
    fields = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "map<string,string>", STRICT_JSON)
    return F.coalesce((F.size(values) == 1) & (F.size(fields) == 1), F.lit(False))


def body_elements(body: Column) -> Column:
    """The elements of `data` in a response, each as JSON text."""
    return F.from_json(body, "struct<data: array<string>>").getField("data")


def element_record(element: Column) -> Column:
    """An element as a map of text; null if it is no object."""
    return F.from_json(element, "map<string,string>")


def body_records(body: Column) -> Column:
    """The records of a response: those elements of `data` that are objects, as maps of text."""
    return F.filter(F.transform(body_elements(body), element_record), lambda r: r.isNotNull())


def response_checks(payloads: DataFrame, count_feeds: tuple[str, ...] | None = None) -> DataFrame:
    """Per response: whether the body is JSON, whether it is usable, how many records it has
    (records are counted only for `count_feeds` when given; other rows get 0)."""
    records = body_records(F.col("body"))
    counted = F.col("is_json") & records.isNotNull()
    if count_feeds is not None:
        counted = F.col("feed").isin(*count_feeds) & counted
    return payloads.select(
        "*",
        is_json(F.col("body")).alias("is_json"),
    ).select(
        "*",
        ((F.col("http_status") == 200) & F.col("is_json")).alias("usable"),
        F.coalesce(F.when(counted, F.size(records)), F.lit(0)).alias("n_records"),
    )


def _failed(feed: str) -> Column:
    bad = F.col("http_status").isNull() | (F.col("http_status") != 200) | ~F.col("is_json")
    return F.max(F.when(F.col("feed") == feed, bad)).alias(f"{feed}_failed")


def run_flags(payloads: DataFrame) -> DataFrame:
    """One row per run with the flags that decide which of its feeds load.

    Every body is checked for being JSON once; only assets bodies are parsed for their
    record count (markets bodies, the bulk, are not).
    """
    checked = response_checks(payloads, count_feeds=("assets",))
    flags = checked.groupBy("run_ts").agg(
        _failed("assets"),
        _failed("exchanges"),
        F.max(F.when((F.col("feed") == "markets") & (F.col("http_status") == 200) & ~F.col("is_json"), True))
        .alias("markets_bad_json"),
        F.count(F.when(F.col("feed") == "assets", 1)).alias("assets_responses"),
        F.sum(F.when((F.col("feed") == "assets") & F.col("usable"), F.col("n_records"))).alias("assets_records"),
    )
    assets_ok = ~F.coalesce(F.col("assets_failed"), F.lit(False))
    exchanges_ok = assets_ok & ~F.coalesce(F.col("exchanges_failed"), F.lit(False))
    markets_ok = (
        exchanges_ok
        & ~F.coalesce(F.col("markets_bad_json"), F.lit(False))
        & ~((F.col("assets_responses") > 0) & (F.coalesce(F.col("assets_records"), F.lit(0)) == 0))
    )
    return flags.select("run_ts", assets_ok.alias("assets"), exchanges_ok.alias("exchanges"),
                        markets_ok.alias("markets"),
                        F.coalesce(F.col("assets_failed"), F.lit(False)).alias("assets_failed"),
                        F.coalesce(F.col("exchanges_failed"), F.lit(False)).alias("exchanges_failed"))


def field_value(rec: Column, field: str) -> Column:
    """A record field as text; the markets volume share falls back to its alias."""
    value = rec.getItem(field)
    if field == "volumePercent":
        value = F.coalesce(value, rec.getItem(VOLUME_SHARE_ALIAS))
    return value


def capital_boolean(element: Column, field: str, value: Column) -> Column:
    """The value of a record's field, with a JSON boolean as True or False; text and other values stay."""
    is_boolean = F.schema_of_variant(F.variant_get(F.try_parse_json(element), f'$["{field}"]', "variant")) == "BOOLEAN"
    return F.when(value.isin("true", "false") & is_boolean, F.initcap(value)).otherwise(value)


def feed_rows(payloads: DataFrame, feed: str, flags: DataFrame | None = None) -> DataFrame:
    """Raw rows of one feed from landed responses: all text, stamped with the run.

    JSON strings stay as they are, numbers and booleans keep their JSON spelling (booleans of
    the assets feed become True and False), objects and arrays become compact JSON, null or
    absent fields NULL, unknown fields are dropped.  Every response loads, so a re-landed copy
    repeats its rows.
    """
    flags = run_flags(payloads) if flags is None else flags
    allowed = flags.where(F.col(feed)).select("run_ts")
    # In a run that loads this feed every status-200 body of it is JSON (otherwise the run
    # flags would stop it), so the status alone picks the bodies to parse.
    return record_rows(payloads.where((F.col("feed") == feed) & (F.col("http_status") == 200))
                       .join(allowed, "run_ts", "left_semi"), feed)


def record_rows(payloads: DataFrame, feed: str) -> DataFrame:
    """The raw rows of one feed's JSON responses, one for each record."""
    records = (
        payloads.select("run_ts", F.explode(body_elements(F.col("body"))).alias("element"))
        .select("run_ts", "element", element_record(F.col("element")).alias("rec")).where(F.col("rec").isNotNull())
    )
    schema = RAW_SCHEMAS[FEED_TABLE[feed]]

    def value(field: str) -> Column:
        text = field_value(F.col("rec"), field)
        return capital_boolean(F.col("element"), field, text) if feed == "assets" else text

    return records.select(
        *[value(f).alias(f) for f in FEED_FIELDS[feed]],
        F.col("run_ts").cast(schema[STAMP].dataType).alias(STAMP),
    )


def load_audit(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per raw table and batch second, with the batch's UTC day and local wall time."""
    frames = []
    for name, df in raw_tables.items():
        frames.append(
            df.groupBy(batch_second(STAMP).alias("s")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), batch_second_utc("s").alias("batch_second"),
                    ingest_date("s").alias("ingest_date"), local_wall_time("s").alias("local_time"), "rows")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --- the same results as SQL (DuckDB) ---------------------------------------------------
# The same loading rules over feed_payloads with DuckDB's JSON functions.  Numbers keep the
# spelling of the body here; Spark writes the same values in Java's spelling.

_CHECKED = """
WITH p AS (
  SELECT *, coalesce(json_valid(body), false) AS is_json FROM feed_payloads
),
c AS (
  SELECT *, coalesce(http_status = 200, false) AND is_json AS usable,
         CASE WHEN is_json AND json_type(body, '$.data') = 'ARRAY'
              THEN json_array_length(body, '$.data') ELSE 0 END AS n_records
  FROM p
),
flags AS (
  SELECT run_ts,
         coalesce(bool_or(feed = 'assets' AND (http_status IS NULL OR http_status <> 200 OR NOT is_json)), false) AS af,
         coalesce(bool_or(feed = 'exchanges' AND (http_status IS NULL OR http_status <> 200 OR NOT is_json)), false) AS ef,
         coalesce(bool_or(feed = 'markets' AND http_status = 200 AND NOT is_json), false) AS mbad,
         count(*) FILTER (WHERE feed = 'assets') AS a_resp,
         coalesce(sum(n_records) FILTER (WHERE feed = 'assets' AND usable), 0) AS a_rec
  FROM c GROUP BY run_ts
),
ok AS (
  SELECT run_ts, NOT af AS assets, NOT af AND NOT ef AS exchanges,
         NOT af AND NOT ef AND NOT mbad AND NOT (a_resp > 0 AND a_rec = 0) AS markets
  FROM flags
),
rec AS (
  SELECT c.payload_id, c.feed, c.run_ts, unnest(json_extract(c.body, '$.data[*]')) AS r
  FROM c WHERE c.usable AND json_type(c.body, '$.data') = 'ARRAY'
)"""


def _field(field: str) -> str:
    path = f"'$.\"{field}\"'"
    return (f"CASE json_type(r, {path}) WHEN 'VARCHAR' THEN json_extract_string(r, {path}) "
            f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(r, {path}) AS VARCHAR) END")


def _feed_select(feed: str) -> str:
    cols = []
    for f in FEED_FIELDS[feed]:
        expr = _field(f)
        if feed == "assets":
            expr = f"CASE WHEN json_type(r, '$.\"{f}\"') = 'BOOLEAN' THEN upper({expr}[1:1]) || {expr}[2:] ELSE {expr} END"
        if f == "volumePercent":
            expr = f"coalesce({expr}, {_field(VOLUME_SHARE_ALIAS)})"
        cols.append(f"{expr} AS {f}")
    return (f"SELECT {', '.join(cols)}, rec.run_ts AS processado_em FROM rec JOIN ok USING (run_ts) "
            f"WHERE rec.feed = '{feed}' AND ok.{feed} AND json_type(r) = 'OBJECT'")


INGEST_ASSETS_SQL = _CHECKED + "\n" + _feed_select("assets")
INGEST_EXCHANGES_SQL = _CHECKED + "\n" + _feed_select("exchanges")
INGEST_MARKETS_SQL = _CHECKED + "\n" + _feed_select("markets")

INGESTED_CTES = _CHECKED + "".join(
    f",\ningested_{feed} AS ({_feed_select(feed)})" for feed in FEED_FIELDS)

STREAM_INGEST_AUDIT_SQL = INGESTED_CTES + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{FEED_TABLE[feed]}' AS table_name, processado_em AS run_ts, count(*) AS rows "
    f"FROM ingested_{feed} GROUP BY processado_em" for feed in FEED_FIELDS)

PAYLOAD_QUARANTINE_SQL = _CHECKED + """
SELECT payload_id, feed, run_ts, http_status,
       CASE WHEN http_status IS NULL THEN 'timeout' WHEN http_status <> 200 THEN 'http_status'
            WHEN NOT is_json THEN 'invalid_json' ELSE 'no_data' END AS reason
FROM c WHERE NOT usable OR n_records = 0
"""


def on_ingested(sql: str) -> str:
    """Run a query over the given raw tables plus every row ingested from feed_payloads."""
    body = sql.strip()
    assert body.startswith("WITH ")
    union = "".join(
        f",\nall_{FEED_TABLE[feed]} AS (SELECT {', '.join(FEED_FIELDS[feed])}, processado_em FROM {FEED_TABLE[feed]} "
        f"UNION ALL SELECT * FROM ingested_{feed})" for feed in FEED_FIELDS)
    for table in FEED_TABLE.values():
        body = body.replace(f"FROM {table}", f"FROM all_{table}").replace(f"JOIN {table}", f"JOIN all_{table}")
    return INGESTED_CTES + union + ",\n" + body[len("WITH "):]


# Per run and raw table: rows stamped with the run, given or loaded, and the records of its newest good responses.
RELOAD_RUNS_SQL = INGESTED_CTES + """,
taken AS (
  SELECT * FROM c WHERE usable AND n_records > 0 AND run_ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_ts, feed, request_url ORDER BY fetched_at DESC NULLS LAST, payload_id DESC) = 1
),
after AS (SELECT run_ts, 'tb_' || feed AS table_name, CAST(sum(n_records) AS BIGINT) AS n FROM taken GROUP BY 1, 2),
stamps AS (""" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, processado_em FROM {t} UNION ALL SELECT '{t}', processado_em FROM ingested_{feed}"
    for feed, t in FEED_TABLE.items()) + """)
SELECT run_ts, after.table_name, count(stamps.processado_em) AS rows_before, any_value(n) AS rows_after
FROM after LEFT JOIN stamps ON stamps.table_name = after.table_name AND stamps.processado_em = run_ts GROUP BY 1, 2
"""

LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, date_trunc('second', processado_em AT TIME ZONE 'UTC') AS batch_second,
       CAST(date_trunc('second', processado_em AT TIME ZONE 'UTC') AS DATE) AS ingest_date,
       (date_trunc('second', processado_em AT TIME ZONE 'UTC') AT TIME ZONE 'UTC') AT TIME ZONE 'America/Sao_Paulo'
         AS local_time,
       count(*) AS rows
FROM {t} GROUP BY 2""" for t in FEED_TABLE.values())

RUN_COMPLETENESS_SQL = INGESTED_CTES + f""",
ids AS (SELECT DISTINCT processado_em AS run_ts, {q_norm('id')} AS asset_key FROM ingested_assets
        WHERE {q_norm('id')} IS NOT NULL),
mk AS (SELECT run_ts, {q_norm("url_decode(regexp_extract(request_url, '[?&]baseId=([^&]*)', 1))")} AS asset_key, usable
       FROM c WHERE feed = 'markets'),
ans AS (SELECT run_ts, asset_key, bool_or(usable) AS answered FROM mk GROUP BY 1, 2),
pa AS (SELECT ids.run_ts, count(*) AS assets, count(*) FILTER (WHERE answered) AS assets_answered,
              count(*) FILTER (WHERE NOT coalesce(answered, false)) AS assets_missing
       FROM ids LEFT JOIN ans USING (run_ts, asset_key) GROUP BY 1),
rs AS (SELECT run_ts, count(*) AS markets_responses, count(*) FILTER (WHERE usable) AS markets_usable FROM mk GROUP BY 1),
runs AS (SELECT DISTINCT run_ts FROM feed_payloads)
SELECT runs.run_ts, coalesce(assets, 0) AS assets, coalesce(markets_responses, 0) AS markets_responses,
       coalesce(markets_usable, 0) AS markets_usable, coalesce(assets_answered, 0) AS assets_answered,
       coalesce(assets_missing, 0) AS assets_missing
FROM runs LEFT JOIN pa USING (run_ts) LEFT JOIN rs USING (run_ts)
"""

_ALLOWED = ", ".join(f"('{feed}', '{f}')" for feed, cols in FEED_FIELDS.items() for f in cols)

PAYLOAD_FIELD_DRIFT_SQL = _CHECKED + f""",
allowed(feed, field) AS (VALUES {_ALLOWED}),
fields AS (SELECT payload_id, feed, unnest(list_distinct(json_keys(r))) AS field FROM rec WHERE json_type(r) = 'OBJECT'),
found AS (SELECT feed, field, count(*) AS records, count(DISTINCT payload_id) AS payloads FROM fields GROUP BY 1, 2)
SELECT coalesce(found.feed, allowed.feed) AS feed, coalesce(found.field, allowed.field) AS field,
       allowed.field IS NOT NULL AS allowed, coalesce(records, 0) AS records, coalesce(payloads, 0) AS payloads
FROM found FULL OUTER JOIN allowed ON found.feed = allowed.feed AND found.field = allowed.field
"""


def _over_all_tables(sql: str) -> str:
    body = sql.strip()
    for table in FEED_TABLE.values():
        body = body.replace(f"FROM {table}", f"FROM all_{table}").replace(f"JOIN {table}", f"JOIN all_{table}")
    return body


def on_newest_run(counts: dict[str, str]) -> str:
    """CTEs loading only the newest landed run, the raw tables including it, then a SELECT
    of `counts` (alias -> query over those tables, counted)."""
    ctes = INGESTED_CTES.strip()[len("WITH "):].replace("FROM feed_payloads", "FROM run_payloads")
    union = "".join(
        f",\nall_{FEED_TABLE[feed]} AS (SELECT {', '.join(FEED_FIELDS[feed])}, processado_em FROM {FEED_TABLE[feed]} "
        f"UNION ALL SELECT * FROM ingested_{feed})" for feed in FEED_FIELDS)
    selects = ",\n       ".join(f"(SELECT count(*) FROM ({_over_all_tables(sql)}) q_{alias}) AS {alias}"
                                for alias, sql in counts.items())
    return ("WITH run_payloads AS (SELECT * FROM feed_payloads "
            "WHERE run_ts = (SELECT max(run_ts) FROM feed_payloads)),\n"
            + ctes + union + f"\nSELECT {selects}")
