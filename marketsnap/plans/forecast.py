"""Forecasting each asset's arbitrage margin one batch ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketsnap.functions import batch_second_utc
from marketsnap.schemas import STAMP

PRIOR_ROUTES = 3.0  # an asset's usual margin starts from that of all assets, which counts as so many routes
TESTED = 5  # forecasts are returned for the newest one in so many batches


def margin_forecast(assets: DataFrame, history: DataFrame) -> DataFrame:
    """Expected margin of each route's asset in the next batch, for the newest fifth of the batches.

    `history` has the routes of every batch (`arbitrage_history`).  Margins fall back towards what is usual
    for their asset; how far they do within one batch is learned from all earlier steps.
    A forecast uses nothing later than its own batch.  next_margin is what came of it, NULL if the asset had no
    route or the batch is the newest.
    """
    # One row per batch, two a day: windows over batches may run in one task.
    by_time = Window.orderBy("batch_second")
    until_now = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seconds = assets.select(batch_second_utc(STAMP).alias("batch_second")).where("batch_second IS NOT NULL").distinct()
    batches = seconds.select(
        "batch_second", F.lead("batch_second").over(by_time).alias("next_second"),
        (F.row_number().over(Window.orderBy(F.desc("batch_second"))) <= F.ceil(F.count(F.lit(1)).over(Window.partitionBy()) / TESTED)).alias("tested"))

    routes = history.select("batch_second", "id_moeda", F.col("vlr_margem_lucro_percentual").alias("margin")).withColumn("now", F.log1p("margin"))
    overall = (routes.groupBy("batch_second").agg(F.sum("now").alias("total"), F.count("now").alias("n"))
               .select("batch_second", (F.sum("total").over(until_now) / F.sum("n").over(until_now)).alias("overall")))
    of_asset = Window.partitionBy("id_moeda").orderBy("batch_second")
    so_far = of_asset.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    usual = (F.sum("now").over(so_far) + PRIOR_ROUTES * F.col("overall")) / (F.count("now").over(so_far) + PRIOR_ROUTES)
    steps = (routes.join(overall, "batch_second").join(batches, "batch_second")
             .withColumns({"usual": usual, "following": F.lead(F.struct("batch_second", "margin", "now")).over(of_asset)})
             .withColumn("following", F.when(F.col("following.batch_second") == F.col("next_second"), F.col("following"))))

    # What a step teaches is known from the batch on in which it ends.
    away, later = F.col("now") - F.col("usual"), F.col("following.now") - F.col("usual")
    lessons = (steps.where("following IS NOT NULL").groupBy(F.col("next_second").alias("batch_second"))
               .agg(F.sum(away * later).alias("together"), F.sum(away * away).alias("alone")))
    kept = (seconds.join(lessons, "batch_second", "left")
            .select("batch_second", F.coalesce(F.try_divide(F.sum("together").over(until_now), F.sum("alone").over(until_now)),
                                               F.lit(0.0)).alias("kept")))
    return steps.where("tested").join(kept, "batch_second").select(
        "batch_second", "id_moeda", "margin", F.expm1(F.col("usual") + F.col("kept") * away).alias("expected_margin"),
        F.col("following.margin").alias("next_margin"))
