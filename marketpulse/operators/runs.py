"""Rising and falling price runs.

A run is a stretch of an asset's ticks, in arrival order, that keeps moving in
one direction.  Rules, per asset and in ``seq`` order:

1. The direction starts *up* and the first run is number 1.
2. A tick is *late* when its time is at most the greatest time of the asset's
   earlier ticks; late ticks change no state (re-sent copies are always late).
3. An on-time tick priced below the previous on-time price while the direction
   is up, or above it while down, flips the direction and opens the next run.
   An equal price continues the run.
4. Every tick, late or not, takes the run number current after it.

Runs are numbered over the whole history first and only then clipped to a
report window, so the direction never resets at a window's edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions import times
from marketpulse.functions.scans import CHUNK, DEFAULT_ROWS_PER_CHUNK, fits_one_chunk, with_chunk

RUN_COLUMNS = ["asset_id", "group_id", "first_at", "last_at", "first_price", "last_price", "change_pct"]


def segment_runs(ticks: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                 seed: DataFrame | None = None) -> DataFrame:
    """Number each asset's runs and flag late ticks.

    Input columns ``seq, asset_id, updated_at, price``; rows with a null price
    are left out.  Output ``seq, asset_id, updated_at, price, group_id, is_late``.

    ``seed`` continues a numbering that stopped earlier: one row per asset with
    ``asset_id, last_at, last_price, group_id`` as :func:`run_state` returns
    it for the ticks already numbered.  Every tick of ``ticks`` must have
    arrived after those (a greater ``seq``).  Assets without a seed row start
    fresh.

    The scan is a two-level prefix computation, so one hot asset is spread
    over many tasks: each asset's ticks are cut into ``seq`` ranges
    (``rows_per_chunk`` rows on average); windows run inside each
    ``(asset_id, chunk)``; what a chunk inherits from earlier chunks (the
    greatest earlier time, the last on-time price, the direction and the runs
    opened so far) comes from per-chunk summary rows.  Every step is a
    built-in aggregate or window, with no Python on the executors.

    One small aggregate first finds the busiest asset; when it fits in one
    chunk, the same rules run as plain per-asset windows with a single shuffle.
    """
    # asset_id is never null in the history; stating it keeps both uses of the
    # stamped rows identical, so Spark reuses their shuffle instead of recomputing it.
    t = (ticks.where(F.col("price").isNotNull() & F.col("asset_id").isNotNull())
         .select("seq", "asset_id", "updated_at", "price"))
    seeds = _seed_columns(seed)
    if fits_one_chunk(t, ["asset_id"], rows_per_chunk):
        return _segment_single(t, seeds)
    t = with_chunk(t, F.col("seq"), rows_per_chunk)
    keys = ["asset_id", CHUNK]
    before_chunk = Window.partitionBy("asset_id").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    in_chunk = Window.partitionBy(*keys).orderBy("seq")
    earlier_in_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto_row = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Level 1: the greatest earlier time, and the price of the tick that set it.
    # That tick is the last on-time tick before the chunk, since on-time ticks
    # are exactly the running record highs of time.
    record = F.struct(F.col("updated_at"), -F.col("seq"))
    s1 = t.groupBy(*keys).agg(F.max("updated_at").alias("c_max"),
                              F.max_by("price", record).alias("c_max_price"))
    c1 = s1.select(
        "asset_id", CHUNK,
        F.max("c_max").over(before_chunk).alias("carry_ts"),
        F.max_by("c_max_price", F.struct(F.col("c_max"), -F.col(CHUNK))).over(before_chunk).alias("carry_price"),
    )
    if seeds is not None:
        # The seed is the state before the asset's first chunk: its time and price
        # hold until a later tick of an earlier chunk sets a greater time.
        c1 = c1.join(seeds, "asset_id", "left").select(
            "asset_id", CHUNK, "seed_dir", "seed_group",
            F.greatest("carry_ts", "seed_at").alias("carry_ts"),
            F.when(F.col("seed_at").isNull() | (F.col("carry_ts") > F.col("seed_at")), F.col("carry_price"))
            .otherwise(F.col("seed_price")).alias("carry_price"))
    else:
        c1 = c1.withColumn("seed_dir", F.lit(None).cast("int")).withColumn("seed_group", F.lit(None).cast("long"))
    rows = t.join(c1, keys, "left")
    prior_max = F.max("updated_at").over(earlier_in_chunk)
    rows = rows.withColumn(
        "is_late", F.coalesce(F.col("updated_at") <= F.greatest(F.col("carry_ts"), prior_max), F.lit(False)))
    on_time_price = F.when(~F.col("is_late"), F.col("price"))
    prev_price = F.coalesce(F.last(on_time_price, ignorenulls=True).over(earlier_in_chunk), F.col("carry_price"))
    rows = rows.withColumn(
        "_nz", F.when(~F.col("is_late") & prev_price.isNotNull() & (F.col("price") != prev_price),
                      F.signum(F.col("price") - prev_price).cast("int")))
    rows = rows.withColumn("_prev_nz", F.last("_nz", ignorenulls=True).over(earlier_in_chunk))

    # Level 2: the direction entering each chunk and the runs opened before it.
    inner_flip = (F.col("_nz").isNotNull() & F.col("_prev_nz").isNotNull()
                  & (F.col("_nz") != F.col("_prev_nz"))).cast("int")
    s2 = rows.groupBy(*keys).agg(
        F.min_by("_nz", F.when(F.col("_nz").isNotNull(), F.col("seq"))).alias("first_nz"),
        F.max_by("_nz", F.when(F.col("_nz").isNotNull(), F.col("seq"))).alias("last_nz"),
        F.sum(inner_flip).alias("inner_flips"),
        F.first("seed_dir").alias("seed_dir"),
        F.first("seed_group").alias("seed_group"),
    )
    d_in = F.coalesce(F.last("last_nz", ignorenulls=True).over(before_chunk), F.col("seed_dir"), F.lit(1))
    s2 = s2.withColumn("d_in", d_in)
    chunk_flips = F.col("inner_flips") + (F.col("first_nz").isNotNull()
                                          & (F.col("first_nz") != F.col("d_in"))).cast("int")
    c2 = s2.select("asset_id", CHUNK, "d_in",
                   (F.coalesce(F.col("seed_group"), F.lit(1))
                    + F.coalesce(F.sum(chunk_flips).over(before_chunk), F.lit(0))).alias("groups_before"))
    rows = rows.drop("seed_dir", "seed_group").join(c2, keys, "left")
    direction_before = F.coalesce(F.col("_prev_nz"), F.col("d_in"))
    flip = (F.col("_nz").isNotNull() & (F.col("_nz") != direction_before)).cast("long")
    group_id = F.col("groups_before") + F.sum(flip).over(upto_row)
    return rows.select("seq", "asset_id", "updated_at", "price", group_id.cast("long").alias("group_id"),
                       "is_late")


def _seed_columns(seed: DataFrame | None) -> DataFrame | None:
    """The seed as ``asset_id, seed_at, seed_price, seed_dir, seed_group``.

    Runs alternate direction starting upwards, so an odd run number means the
    direction is up (``1``) and an even one down (``-1``).
    """
    if seed is None:
        return None
    return seed.select(
        "asset_id",
        F.col("last_at").alias("seed_at"),
        F.col("last_price").alias("seed_price"),
        F.when(F.col("group_id") % 2 == 1, F.lit(1)).otherwise(F.lit(-1)).alias("seed_dir"),
        F.col("group_id").cast("long").alias("seed_group"),
    )


def run_state(stamped: DataFrame, seed: DataFrame | None = None) -> DataFrame:
    """Per-asset numbering state after ``stamped`` (rows from :func:`segment_runs`).

    ``asset_id, last_at, last_price, group_id``: the greatest time seen, the
    price of the tick that set it (the last on-time tick; the earliest arrival
    when a time repeats) and the current run number.  With ``seed`` (the state
    before ``stamped``) the result covers both; a seed time that no new tick
    exceeds keeps its price, since ticks at that time arrived late.
    One partial-then-final aggregate over the new rows.
    """
    new = stamped.groupBy("asset_id").agg(
        F.max("updated_at").alias("last_at"),
        F.max_by("price", F.struct(F.col("updated_at"), -F.col("seq"))).alias("last_price"),
        F.max("group_id").alias("group_id"),
    ).withColumn("_rank", F.lit(0))
    if seed is None:
        return new.drop("_rank")
    both = new.unionByName(seed.select("asset_id", "last_at", "last_price", "group_id").withColumn("_rank", F.lit(1)))
    return both.groupBy("asset_id").agg(
        F.max("last_at").alias("last_at"),
        F.max_by("last_price", F.struct(F.col("last_at"), F.col("_rank"))).alias("last_price"),
        F.max("group_id").alias("group_id"),
    )


def _segment_single(t: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """The run rules as per-asset windows: one shuffle on ``asset_id``, one sort by ``seq``."""
    if seeds is None:
        t = t.select("*", F.lit(None).cast("timestamp").alias("seed_at"), F.lit(None).cast("double").alias("seed_price"),
                     F.lit(None).cast("int").alias("seed_dir"), F.lit(None).cast("long").alias("seed_group"))
    else:
        t = t.join(seeds, "asset_id", "left")
    w = Window.partitionBy("asset_id").orderBy("seq")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("is_late", F.coalesce(
        F.col("updated_at") <= F.greatest(F.max("updated_at").over(earlier), F.col("seed_at")), F.lit(False)))
    prev_price = F.coalesce(F.last(F.when(~F.col("is_late"), F.col("price")), ignorenulls=True).over(earlier),
                            F.col("seed_price"))
    t = t.withColumn("_nz", F.when(~F.col("is_late") & prev_price.isNotNull() & (F.col("price") != prev_price),
                                   F.signum(F.col("price") - prev_price).cast("int")))
    direction_before = F.coalesce(F.last("_nz", ignorenulls=True).over(earlier), F.col("seed_dir"), F.lit(1))
    t = t.withColumn("_flip", (F.col("_nz").isNotNull() & (F.col("_nz") != direction_before)).cast("long"))
    group_id = (F.coalesce(F.col("seed_group"), F.lit(1))
                + F.sum("_flip").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return t.select("seq", "asset_id", "updated_at", "price", group_id.cast("long").alias("group_id"), "is_late")


def in_window(df: DataFrame, as_of: Column, hours: float, ts: str = "updated_at") -> DataFrame:
    """Rows with ``as_of - hours <= ts < as_of``."""
    return df.where((F.col(ts) >= times.hours_before(as_of, hours)) & (F.col(ts) < as_of))


def run_bounds(segmented: DataFrame, as_of: Column | None, hours: float = 24) -> DataFrame:
    """First and last tick of every run inside a trailing window, or of the whole history if ``as_of`` is None.

    One row per ``(asset_id, group_id)`` with a tick in ``[as_of - hours, as_of)``:
    times, prices at those times (the lowest ``seq`` when a time repeats),
    the tick count, and ``change_pct = (last - first) * 100 / first``, null
    when the first price is 0.  One partial-then-final aggregate, no self-join.
    """
    w = segmented if as_of is None else in_window(segmented, as_of, hours)
    first_key = F.struct(F.col("updated_at"), F.col("seq"))
    last_key = F.struct(F.col("updated_at"), -F.col("seq"))
    b = w.groupBy("asset_id", "group_id").agg(
        F.min("updated_at").alias("first_at"),
        F.max("updated_at").alias("last_at"),
        F.min_by("price", first_key).alias("first_price"),
        F.max_by("price", last_key).alias("last_price"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
    change = F.try_divide((F.col("last_price") - F.col("first_price")) * F.lit(100.0), F.col("first_price"))
    return b.select("asset_id", "group_id", "first_at", "last_at", "first_price", "last_price", "n_ticks",
                    F.when(F.col("first_price") != 0, change).alias("change_pct"))


def threshold_moves(bounds: DataFrame, threshold: float = 10.0, direction: str = "down") -> DataFrame:
    """Runs that moved strictly more than ``threshold`` percent, largest first."""
    if direction not in ("down", "up"):
        raise ValueError("direction must be 'down' or 'up'")
    pct = F.col("change_pct")
    if direction == "down":
        kept = bounds.where(pct < -threshold).orderBy(pct.asc(), "asset_id", "group_id")
    else:
        kept = bounds.where(pct > threshold).orderBy(pct.desc(), "asset_id", "group_id")
    return kept.select(*RUN_COLUMNS)


def biggest_run(bounds: DataFrame, kind: str) -> DataFrame:
    """The single run with the greatest rise, fall or absolute move; no sign filter."""
    b = bounds.where(F.col("change_pct").isNotNull())
    pct = F.col("change_pct")
    if kind == "rise":
        return b.orderBy(pct.desc(), "asset_id", "group_id").select(*RUN_COLUMNS).limit(1)
    if kind == "drop":
        return b.orderBy(pct.asc(), "asset_id", "group_id").select(*RUN_COLUMNS).limit(1)
    if kind == "swing":
        return (b.withColumn("abs_change_pct", F.abs(pct))
                .orderBy(F.col("abs_change_pct").desc(), "asset_id", "group_id")
                .select(*RUN_COLUMNS, "abs_change_pct").limit(1))
    raise ValueError("kind must be 'rise', 'drop' or 'swing'")
