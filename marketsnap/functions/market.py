"""Market measures: dollar quotes, route margin, bottleneck volume and trend label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketsnap.functions.text import _col, norm_key

# Quote assets priced as one US dollar each; a market in any of them is used unconverted.
DOLLAR_QUOTES = [
    "united-states-dollar", "tether", "usd-coin", "binance-usd", "multi-collateral-dai",
    "dai", "usdd", "united-stables", "true-usd", "first-digital-usd",
]

# Trend labels: up, down, flat (NULL change included).
TREND_UP, TREND_DOWN, TREND_FLAT = "Alta", "Baixa", "Neutro"


def is_dollar_quote(quote_id: Column | str) -> Column:
    """True when the normalised quote id is a dollar equivalent (NULL for a NULL quote)."""
    return norm_key(quote_id).isin(*DOLLAR_QUOTES)


def spread_margin(buy: Column | str, sell: Column | str) -> Column:
    """Gross margin as a fraction, sell / buy - 1 (0.10 is 10%); NULL when buy is 0."""
    return F.try_divide(_col(sell), _col(buy)) - F.lit(1.0)


def bottleneck_volume(a: Column | str, b: Column | str) -> Column:
    """The smaller leg volume; NULL if either is unknown (a NULL must not look liquid)."""
    a, b = _col(a), _col(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def trend_label(change: Column | str) -> Column:
    c = _col(change)
    return F.when(c > 0, TREND_UP).when(c < 0, TREND_DOWN).otherwise(TREND_FLAT)
