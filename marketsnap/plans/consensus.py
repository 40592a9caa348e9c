"""One USD value per currency and batch that agrees best with all markets of the batch."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketsnap.functions import batch_second_utc, norm_key, num
from marketsnap.functions.market import DOLLAR_QUOTES
from marketsnap.schemas import STAMP
from marketsnap.sources.tables import RawTables

VALUES_SCHEMA = "batch_second timestamp_ntz, currency_key string, usd_value double, markets bigint, dollar_markets bigint"


def priced_pairs(markets: DataFrame) -> DataFrame:
    """Markets by batch and pair: how many rows (n) and the sum of their logarithmic prices (total).

    base and quote are normalised ids; all dollar equivalents are one currency, NULL.
    """
    def currency(c: str):
        return F.when(~norm_key(c).isin(*DOLLAR_QUOTES), norm_key(c))

    rows = markets.where(F.col("baseId").isNotNull() & F.col("quoteId").isNotNull()).select(
        batch_second_utc(STAMP).alias("batch_second"), currency("baseId").alias("base"), currency("quoteId").alias("quote"),
        num("priceQuote").alias("price"))
    return (rows.where((F.col("price") > 0) & (F.col("price") < float("inf")) & ~F.col("base").eqNullSafe(F.col("quote")))
            .groupBy("batch_second", "base", "quote").agg(F.count(F.lit(1)).alias("n"), F.sum(F.ln("price")).alias("total")))


def linked(base: np.ndarray, quote: np.ndarray, size: int) -> np.ndarray:
    """Which of `size` currencies a chain of pairs links to currency 0."""
    found = np.zeros(size, bool)
    found[0] = True
    while True:
        touched = found[base] | found[quote]
        before = found.sum()
        found[base[touched]] = found[quote[touched]] = True
        if found.sum() == before:
            return found


def least_squares(base: np.ndarray, quote: np.ndarray, n: np.ndarray, total: np.ndarray, size: int) -> np.ndarray:
    """Logarithmic values with currency 0 at zero that fit the pairs best; all must be linked to it.

    Conjugate gradients on the normal equations, scaled by each currency's number of markets.
    Memory grows with the pairs, not with their square.
    """
    degree = np.maximum(np.bincount(base, n, size) + np.bincount(quote, n, size), 1)

    def flow(x: np.ndarray) -> np.ndarray:
        out = np.bincount(base, x, size) - np.bincount(quote, x, size)
        out[0] = 0
        return out

    values = np.zeros(size)
    for _ in range(3):  # starting anew from the remaining error removes what rounding has added
        left = flow(total - n * (values[base] - values[quote]))
        scaled = left / degree
        step, error = scaled, left @ scaled
        goal = error * 1e-26
        for _ in range(4 * size):
            if error <= goal:
                break
            pushed = flow(n * (step[base] - step[quote]))
            share = error / (step @ pushed)
            values = values + share * step
            left = left - share * pushed
            scaled = left / degree
            error, before = left @ scaled, error
            step = scaled + error / before * step
    return values


def batch_values(pairs: pd.DataFrame) -> pd.DataFrame:
    """The values of one batch's currencies from its pairs, without currencies that no chain links to the dollar."""
    codes, names = pd.factorize(pd.concat([pairs["base"], pairs["quote"]]))
    base, quote = codes[:len(pairs)] + 1, codes[len(pairs):] + 1  # NULL, the dollar, has code -1
    n, total = pairs["n"].to_numpy(float), pairs["total"].to_numpy(float)
    known = linked(base, quote, len(names) + 1)
    place = np.cumsum(known) - 1
    kept = known[base]
    base, quote, n, total = place[base[kept]], place[quote[kept]], n[kept], total[kept]
    size = int(known.sum())
    values = least_squares(base, quote, n, total, size)
    against = np.bincount(base, n * (quote == 0), size) + np.bincount(quote, n * (base == 0), size)
    markets = np.bincount(base, n, size) + np.bincount(quote, n, size)
    return pd.DataFrame({
        "batch_second": pairs["batch_second"].iloc[0], "currency_key": names[known[1:]],
        "usd_value": np.exp(values[1:]), "markets": markets[1:].astype(np.int64), "dollar_markets": against[1:].astype(np.int64)})


def consensus_values(raw: RawTables) -> DataFrame:
    """What each currency was worth in USD per batch, by all its markets in any quote.

    The values are those whose ratios miss the batch's prices least (squared logarithmic error, each
    market row counts).  Assets without a dollar market get theirs through other currencies; those
    that no chain of markets links to the dollar have no row.  Rows are summed up by pair
    before they move, so a task gets one batch's distinct pairs, however many rows those have.
    """
    return priced_pairs(raw.markets).groupBy("batch_second").applyInPandas(batch_values, VALUES_SCHEMA)
