"""Run reports over the stored tick history: runs, windows, movers and chart series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import session
from marketpulse.functions import times
from marketpulse.functions.scans import DEFAULT_ROWS_PER_CHUNK
from marketpulse.operators import runs
from marketpulse.plans import run_history
from marketpulse.sources import sinks, tables

# Report cut-off used when none is given: the end of the stored 30-day span.
DEFAULT_AS_OF = "2025-03-03 00:00:00"

SEGMENT_COLUMNS = ["seq", "asset_id", "updated_at", "price", "group_id", "is_late"]


def _as_of(as_of: str | None):
    return times.utc_literal(as_of or DEFAULT_AS_OF)


def segmented_ticks(spark: SparkSession, data_dir: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The whole tick history with run numbers and late flags (not written)."""
    return runs.segment_runs(tables.ticks(spark, data_dir), rows_per_chunk)


def segment_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Number every asset's runs over the stored history and store the result.

    Writes the stamped ticks partitioned by UTC ``day`` to ``out_dir`` (a new
    folder under the checkpoint root by default), clustered so each day is a
    few files, and returns the stored rows.
    """
    out_dir = out_dir or session.fresh_dir(spark, "segmented_ticks")
    stamped = segmented_ticks(spark, data_dir, rows_per_chunk).withColumn("day", times.utc_date("updated_at"))
    sinks.write_table(sinks.cluster_by_day(stamped, ["asset_id", "seq"]), out_dir, partition_by=["day"])
    return spark.read.parquet(out_dir).select(*SEGMENT_COLUMNS)


def window_ticks(spark: SparkSession, data_dir: str, cut, hours: float, store: str | None = None) -> DataFrame:
    """Stamped ticks of ``[cut - hours, cut)``.

    Without ``store`` the whole history is numbered for this call.  With a
    run-history store (see :mod:`marketpulse.plans.run_history`) the store is
    first brought up to date with the log, which numbers only the new ticks,
    and then only the window's days are read from it.
    """
    if store is None:
        return runs.in_window(segmented_ticks(spark, data_dir), cut, hours)
    run_history.update_run_history(spark, data_dir, store)
    return run_history.window_ticks(spark, store, cut, hours)


def run_bounds(spark: SparkSession, data_dir: str, as_of: str | None = None, hours: float = 24,
               store: str | None = None) -> DataFrame:
    """First and last tick of every run within ``[as_of - hours, as_of)``."""
    cut = _as_of(as_of)
    return runs.run_bounds(window_ticks(spark, data_dir, cut, hours, store), cut, hours)


def threshold_moves_24h(spark: SparkSession, data_dir: str, as_of: str | None = None,
                        threshold: float = 10.0, direction: str = "down", store: str | None = None) -> DataFrame:
    """Runs that fell (or, with ``direction='up'``, rose) more than ``threshold`` percent in 24 hours."""
    return runs.threshold_moves(run_bounds(spark, data_dir, as_of, 24, store), threshold, direction)


def threshold_moves_1h(spark: SparkSession, data_dir: str, as_of: str | None = None,
                       threshold: float = 10.0, direction: str = "down", store: str | None = None) -> DataFrame:
    """Runs that fell (or rose) more than ``threshold`` percent in the last hour."""
    return runs.threshold_moves(run_bounds(spark, data_dir, as_of, 1, store), threshold, direction)


def biggest_rise(spark: SparkSession, data_dir: str, as_of: str | None = None,
                 store: str | None = None) -> DataFrame:
    """The run with the largest percent rise in the last 24 hours."""
    return runs.biggest_run(run_bounds(spark, data_dir, as_of, 24, store), "rise")


def biggest_drop(spark: SparkSession, data_dir: str, as_of: str | None = None,
                 store: str | None = None) -> DataFrame:
    """The run with the largest percent fall in the last 24 hours."""
    return runs.biggest_run(run_bounds(spark, data_dir, as_of, 24, store), "drop")


def biggest_swing(spark: SparkSession, data_dir: str, as_of: str | None = None,
                  store: str | None = None) -> DataFrame:
    """The run with the largest absolute percent move in the last 24 hours."""
    return runs.biggest_run(run_bounds(spark, data_dir, as_of, 24, store), "swing")


def _recent_runs(spark: SparkSession, data_dir: str, cut, store: str | None = None) -> DataFrame:
    """The last 24 hours of stamped ticks, materialised once in the checkpoint folder.

    Runs are numbered over the whole history (or taken from a store), then
    clipped; the clipped rows are few, so reports that look at them several
    times do not renumber the history.
    """
    session.checkpoint_root(spark)
    return window_ticks(spark, data_dir, cut, 24, store).checkpoint(eager=True)


def movers_report(spark: SparkSession, data_dir: str, as_of: str | None = None,
                  store: str | None = None) -> DataFrame:
    """The movers dashboard: five sections, each with its top run or a nothing-happened row.

    The history is segmented once (or read from a run-history store): the last
    day's stamped ticks are written to the checkpoint folder (a small table),
    and both windows and all five sections are computed from it.
    """
    cut = _as_of(as_of)
    recent = _recent_runs(spark, data_dir, cut, store)
    day = runs.run_bounds(recent, cut, 24)
    hour = runs.run_bounds(recent, cut, 1)
    picks = [
        ("drop_1h", runs.threshold_moves(hour).limit(1)),
        ("drop_24h", runs.threshold_moves(day).limit(1)),
        ("biggest_rise", runs.biggest_run(day, "rise")),
        ("biggest_drop", runs.biggest_run(day, "drop")),
        ("biggest_swing", runs.biggest_run(day, "swing")),
    ]
    found = None
    for name, df in picks:
        part = df.select(F.lit(name).alias("section"), "asset_id", "group_id", "change_pct")
        found = part if found is None else found.unionByName(part)
    titles = {
        "drop_1h": "fell the most within the last hour",
        "drop_24h": "fell the most within the last 24 hours",
        "biggest_rise": "had the biggest rise in the last 24 hours",
        "biggest_drop": "had the biggest drop in the last 24 hours",
        "biggest_swing": "had the biggest swing in the last 24 hours",
    }
    sections = spark.createDataFrame(
        [(i, name, titles[name]) for i, (name, _) in enumerate(picks)], "ord int, section string, title string")
    joined = sections.join(F.broadcast(found), "section", "left")
    is_found = F.col("asset_id").isNotNull()
    message = F.when(
        is_found,
        F.format_string("%s %s: %.2f%% in run %d", F.col("asset_id"), F.col("title"),
                        F.col("change_pct"), F.col("group_id")),
    ).otherwise(F.concat(F.lit("Nothing happened: no run "), F.col("title")))
    return joined.orderBy("ord").select("section", is_found.alias("found"), "asset_id", "group_id",
                                         "change_pct", message.alias("message"))


def mover_series(spark: SparkSession, data_dir: str, as_of: str | None = None,
                 store: str | None = None) -> DataFrame:
    """The last day's ticks of the biggest-rise and biggest-drop assets, for charting."""
    cut = _as_of(as_of)
    day = runs.run_bounds(_recent_runs(spark, data_dir, cut, store), cut, 24)
    chosen = (runs.biggest_run(day, "rise").select(F.lit("rise").alias("section"), "asset_id")
              .unionByName(runs.biggest_run(day, "drop").select(F.lit("drop").alias("section"), "asset_id")))
    t = runs.in_window(tables.ticks(spark, data_dir).where(F.col("price").isNotNull()), cut, 24)
    # At most two chosen rows, so broadcasting them is bounded.
    return (t.join(F.broadcast(chosen), "asset_id")
            .select("section", "asset_id", "seq", "updated_at", "price",
                    times.hh_mm_label("updated_at").alias("label")))


def price_series(spark: SparkSession, data_dir: str, asset_id: str | None = None, as_of: str | None = None,
                 hours: float = 24) -> DataFrame:
    """One asset's ticks over a trailing window in time order, with an ``HH:mm`` label.

    Without ``asset_id``, the asset with most stored prices is used (of equal ones the first by code).
    """
    t = tables.ticks(spark, data_dir).where(F.col("price").isNotNull())
    counts = t.groupBy("asset_id").count()
    most = counts.agg(F.min_by("asset_id", F.struct(-F.col("count"), "asset_id")))
    t = t.where(F.col("asset_id") == (most.scalar() if asset_id is None else F.lit(asset_id)))
    t = runs.in_window(t, _as_of(as_of), hours)
    return (t.orderBy("updated_at", "seq")
            .select("seq", "updated_at", "price", times.hh_mm_label("updated_at").alias("label")))
