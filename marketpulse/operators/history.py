"""The stored tick history: compaction, candles, approximate monitors and feed health."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import times

TICK_VIEW = ["seq", "asset_id", "name", "price", "updated_at"]


def dedupe_ticks(ticks: DataFrame, day_buckets: int | None = None) -> DataFrame:
    """One tick per ``(asset_id, updated_at)``: the first arrival, with the copy count and UTC day.

    With ``day_buckets`` the rows are range-partitioned on ``(day, bucket)``
    before grouping, the bucket being a hash of the key; the grouping reuses
    that partitioning, so there is still one shuffle.  Each task then holds a
    contiguous stretch of one or two days (a busy day spread over many
    buckets), which keeps a day-partitioned write to a few files per day
    instead of one file per task and day.
    """
    first = F.min_by(F.struct("seq", "name", "price"), F.col("seq"))
    t = ticks.withColumn("day", times.utc_date("updated_at"))
    keys = ["asset_id", "updated_at", "day"]
    if day_buckets:
        t = (t.withColumn("_bucket", F.pmod(F.xxhash64("asset_id", "updated_at"), F.lit(day_buckets)))
             .repartitionByRange("day", "_bucket"))
        keys = ["day", "_bucket", "asset_id", "updated_at"]
    g = t.groupBy(*keys).agg(first.alias("r"), F.count(F.lit(1)).alias("n_copies"))
    return g.select("r.seq", "asset_id", "r.name", "r.price", "updated_at", "day", "n_copies")


def asset_extent(ticks: DataFrame) -> DataFrame:
    """One row per asset with stored ticks: how many, and the first and last tick time.

    One aggregate with map-side partial counts, so a busy asset is combined
    before the shuffle.
    """
    return (ticks.where(F.col("asset_id").isNotNull())
            .groupBy("asset_id")
            .agg(F.count(F.lit(1)).alias("n_ticks"), F.min("updated_at").alias("first_at"),
                 F.max("updated_at").alias("last_at")))


def hourly_candles(deduped: DataFrame) -> DataFrame:
    """Open, high, low, close and tick count per asset and UTC hour (priced ticks only).

    Two aggregation levels, each with map-side partial aggregation, so a busy
    hour of a busy asset is combined before its shuffle.
    """
    t = deduped.where(F.col("price").isNotNull()).withColumn("hour", times.utc_hour("updated_at"))
    return t.groupBy("asset_id", "hour").agg(
        F.min_by("price", "updated_at").alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", "updated_at").alias("close"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def approx_active_assets(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct assets per UTC hour (HyperLogLog++, relative standard deviation ``rsd``)."""
    return (ticks.groupBy(times.utc_hour("updated_at").alias("hour"))
            .agg(F.approx_count_distinct("asset_id", rsd).cast("long").alias("n_assets")))


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per asset and UTC day: tick count and approximate 5th, 50th and 95th price percentiles.

    ``percentile_approx`` keeps a mergeable sketch per group; its rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    g = (ticks.where(F.col("price").isNotNull())
         .groupBy("asset_id", times.utc_date("updated_at").alias("day"))
         .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return g.select("asset_id", "day", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p95"))


def tick_quality(ticks: DataFrame, segmented: DataFrame) -> DataFrame:
    """Per asset and UTC day: rows, unpriced, zero-priced, re-sent and late ticks."""
    per_time = ticks.groupBy("asset_id", "updated_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("price").isNull(), 1)).alias("n_null"),
        F.count(F.when(F.col("price") == 0, 1)).alias("n_zero"),
    )
    day = times.utc_date("updated_at")
    counts = per_time.groupBy("asset_id", day.alias("day")).agg(
        F.sum("n").alias("n_rows"), F.sum("n_null").alias("n_null_price"), F.sum("n_zero").alias("n_zero_price"),
        F.sum(F.col("n") - 1).alias("n_resent"))
    late = (segmented.groupBy("asset_id", day.alias("day"))
            .agg(F.count(F.when(F.col("is_late"), 1)).alias("n_late")))
    j = counts.join(late, ["asset_id", "day"], "left")
    return j.select("asset_id", "day", "n_rows", "n_null_price", "n_zero_price", "n_resent",
                    F.coalesce(F.col("n_late"), F.lit(0)).cast("long").alias("n_late"))
