"""Column functions: every one returns a built-in Spark expression (no Python UDFs)."""

from marketsnap.functions.market import (
    DOLLAR_QUOTES,
    bottleneck_volume,
    is_dollar_quote,
    spread_margin,
    trend_label,
)
from marketsnap.functions.numbers import is_bad_number, is_decimal, num, parser, strict_num
from marketsnap.functions.text import norm_key, norm_symbol, slug_to_words, title_case, trim_ws
from marketsnap.functions.stamps import (
    LOCAL_TZ,
    batch_second,
    batch_second_utc,
    hours_between,
    ingest_date,
    local_wall_time,
    utc_wall,
)

__all__ = [
    "DOLLAR_QUOTES", "LOCAL_TZ", "batch_second", "batch_second_utc", "bottleneck_volume",
    "hours_between", "ingest_date", "is_bad_number", "is_decimal", "is_dollar_quote",
    "local_wall_time", "norm_key", "norm_symbol", "num", "parser", "slug_to_words",
    "spread_margin", "strict_num", "title_case", "trend_label", "trim_ws", "utc_wall",
]
