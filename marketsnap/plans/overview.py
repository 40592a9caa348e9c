"""Market overview: the newest assets batch typed and trend-labelled, and the same for history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from marketsnap.functions import (
    batch_second,
    local_wall_time,
    norm_key,
    norm_symbol,
    parser,
    title_case,
    trend_label,
    trim_ws,
    utc_wall,
)
from marketsnap.operators.gates import check_source
from marketsnap.plans import sqltext as q
from marketsnap.operators.snapshot import in_second, newest_second_micros
from marketsnap.schemas import OVERVIEW_COLUMNS, STAMP
from marketsnap.sources.tables import RawTables

# (refined column, raw text column) for the five measures.
MEASURES = [
    ("vlr_preco_usd", "priceUsd"),
    ("vlr_market_cap_usd", "marketCapUsd"),
    ("vlr_volume_24h_usd", "volumeUsd24Hr"),
    ("vlr_variacao_24h_pct", "changePercent24Hr"),
    ("vlr_vwap_24h", "vwap24Hr"),
]


def overview_rows(assets: DataFrame, strict: bool, extra: list[Column] | None = None) -> DataFrame:
    """One typed row per asset row: no aggregation, repeated rows kept."""
    parse = parser(strict)
    typed = assets.select(
        *(extra or []),
        norm_key("id").alias("id_moeda"),
        title_case(trim_ws("name")).alias("nome_moeda"),
        norm_symbol("symbol").alias("sigla_moeda"),
        *[parse(raw, raw).alias(out) for out, raw in MEASURES],
        local_wall_time(batch_second(STAMP)).alias("dt_hr_processado"),
    )
    names = [c for c in typed.columns if c not in OVERVIEW_COLUMNS]
    return typed.select(
        *names, *OVERVIEW_COLUMNS[:8],
        trend_label("vlr_variacao_24h_pct").alias("desc_sentimento_tendencia"),
        "dt_hr_processado",
    )


def market_overview(raw: RawTables, second: int | None = None, strict: bool = True) -> DataFrame:
    """The overview table: every assets row of the newest batch second, typed and labelled."""
    second = check_source(newest_second_micros(raw.assets)) if second is None else second
    return overview_rows(in_second(raw.assets, second), strict)


def overview_history(raw: RawTables) -> DataFrame:
    """Overview rows for every assets batch second (lenient numbers, no gate)."""
    rows = overview_rows(raw.assets, strict=False, extra=[utc_wall(batch_second(STAMP)).alias("batch_second")])
    return rows.select("batch_second", *OVERVIEW_COLUMNS)


# --- the same results as SQL (DuckDB) ---------------------------------------------------

def _overview_select(convert) -> str:
    measures = ",\n       ".join(f"{convert(raw)} AS {out}" for out, raw in MEASURES)
    return f"""
SELECT {q.norm('id')} AS id_moeda, {q.title(q.trim('name'))} AS nome_moeda, {q.upper_trim('symbol')} AS sigla_moeda,
       {measures},
       CASE WHEN {convert('changePercent24Hr')} > 0 THEN 'Alta'
            WHEN {convert('changePercent24Hr')} < 0 THEN 'Baixa' ELSE 'Neutro' END AS desc_sentimento_tendencia,
       {q.local(q.second('processado_em'))} AS dt_hr_processado"""


MARKET_OVERVIEW_SQL = f"""
WITH a AS (SELECT *, {q.second('processado_em')} AS s FROM tb_assets),
bs AS (SELECT max(s) AS b FROM a)
{_overview_select(q.strict)}
FROM a, bs WHERE a.s = bs.b
"""

OVERVIEW_HISTORY_SQL = f"""
WITH a AS (SELECT *, {q.second('processado_em')} AS s FROM tb_assets)
{_overview_select(q.num).replace("SELECT ", "SELECT s AS batch_second, ", 1)}
FROM a
"""
