"""Exchange names: the newest row per exchange, and which name each had when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketsnap.functions import batch_second, norm_key, slug_to_words, title_case
from marketsnap.schemas import STAMP


def exchange_display_name(name: Column, exchange_id: Column) -> Column:
    """Title-cased exchange name, or the slug as words when no name is known."""
    return title_case(F.coalesce(name, slug_to_words(exchange_id)))


def _newest_first(name: Column) -> Column:
    """Order for picking one row: newest stamp first, then the smallest name, NULL first, then the smallest id."""
    return F.struct((-F.unix_micros(F.col(STAMP))).alias("age"), name.isNotNull().alias("named"),
                    name.alias("name"), F.col("exchangeId").alias("id"))


def latest_exchange_rows(exchanges: DataFrame) -> DataFrame:
    """One row per normalised exchange id over all history: its newest row.

    Among rows sharing the newest stamp the smallest name wins, NULL first.  An aggregate
    rather than a ranking window, so it reduces map-side before the shuffle.
    Columns: exchange_key, exchange_id, name, first_seen, last_seen.
    """
    chosen = F.struct(F.col("exchangeId").alias("exchange_id"), F.col("name").alias("name"),
                      F.col(STAMP).alias("last_seen"))
    return (
        exchanges.select("exchangeId", "name", STAMP, norm_key("exchangeId").alias("exchange_key"))
        .where(F.col("exchange_key").isNotNull())
        .groupBy("exchange_key")
        .agg(F.min_by(chosen, _newest_first(F.col("name"))).alias("row"),
             F.min(STAMP).alias("first_seen"))
        .select("exchange_key", "row.exchange_id", "row.name", "first_seen", "row.last_seen")
    )


def latest_exchange_names(exchanges: DataFrame) -> DataFrame:
    """exchange_key -> raw name of the newest row (NULL when that row has no name)."""
    return latest_exchange_rows(exchanges).select("exchange_key", F.col("name").alias("exchange_name"))


def exchange_name_spells(exchanges: DataFrame) -> DataFrame:
    """When each exchange had which display name: one row per exchange and change of its name.

    A name holds from the batch second of its row on; of several rows in one second the newest counts.
    However many markets and batches there are, these rows are as few as the names.
    Columns: exchange_key, since, until (the next change, NULL for the newest name) and exchange_title,
    NULL while an exchange had no name.
    """
    titles = (
        exchanges.select("exchangeId", "name", STAMP, norm_key("exchangeId").alias("exchange_key"), batch_second(STAMP).alias("since"))
        .where(F.col("exchange_key").isNotNull())
        .groupBy("exchange_key", "since")
        .agg(F.min_by("name", _newest_first(F.col("name"))).alias("name"))
        .select("exchange_key", "since", title_case("name").alias("exchange_title"))
    )
    of_exchange = Window.partitionBy("exchange_key").orderBy("since")
    before = F.lag(F.struct("exchange_title")).over(of_exchange)
    return (
        titles.withColumn("before", before)
        .where(F.col("before").isNull() | ~F.col("before.exchange_title").eqNullSafe(F.col("exchange_title")))
        .select("exchange_key", "since", F.lead("since").over(of_exchange).alias("until"), "exchange_title")
    )
