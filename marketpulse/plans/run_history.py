"""A stored, incrementally updated history of run-numbered ticks.

Numbering runs needs every earlier tick of an asset, so a report that numbers
the whole tick log costs as much as the log.  The store numbers each tick once:
an update reads only the ticks that arrived since the last update (``seq``
above the last one taken, which Parquet row-group statistics skip to), numbers
them on from each asset's saved state with :func:`operators.runs.segment_runs`,
appends them partitioned by UTC ``day``, and saves the new state.  Reports then
list and read only the day folders of their window, however long the store grows.

Layout below the store folder; files are added, never changed::

    ticks/day=<date>/inc=<n>-<id>/...   stamped ticks of increment n dated that day
    state/inc=<n>-<id>/...              per-asset state after increment n
    log/version=<n>-<id>/...            one row naming the increment's tag, state folder and seq range

An increment counts only once its log row is committed: readers keep only
``inc`` values named by committed log rows, so a run that dies part-way leaves
files that are never read, and the next run starts that increment again.
One writer at a time per store.

The store can also be fed by a stream (:func:`start_run_history_stream`):
each micro-batch becomes one increment, numbered with the same distributed
scan, so an asset that is hot within a micro-batch is still split over tasks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse import session
from marketpulse.functions import times
from marketpulse.functions.scans import DEFAULT_ROWS_PER_CHUNK
from marketpulse.operators import runs
from marketpulse.sources import sinks, tables
from marketpulse.streaming.common import parquet_stream, run

SEGMENT_COLUMNS = ["seq", "asset_id", "updated_at", "price", "group_id", "is_late"]
STORED_SCHEMA = ("seq long, asset_id string, updated_at timestamp, price double, group_id long, "
                 "is_late boolean, day date")
STATE_SCHEMA = "asset_id string, last_at timestamp, last_price double, group_id long"
LOG_SCHEMA = "increment long, after_seq long, through_seq long, tag string, state_dir string, batch_id long"


def _log_dir(store: str) -> str:
    return f"{store.rstrip('/')}/log"


def _ticks_root(store: str) -> str:
    return f"{store.rstrip('/')}/ticks"


# Every this many increments the log rows so far are also written as one folded version.
FOLD_EVERY = 64
FOLD_SUFFIX = "-all"


def _version_number(name: str) -> int:
    return int(name[len(sinks.VERSION_PREFIX):len(sinks.VERSION_PREFIX) + 9])


def increments(spark: SparkSession, store: str) -> list:
    """Committed increments, oldest first: one small row each (tag, state folder and seq range).

    Reads the newest committed folded version and the single log rows after it,
    so the work stays bounded however many increments the store holds.
    """
    log = _log_dir(store)
    names = sinks.version_names(spark, log)

    def committed(version: str) -> bool:
        return sinks.path_exists(spark, f"{log}/{version}/_SUCCESS")

    base = next((v for v in reversed(names) if v.endswith(FOLD_SUFFIX) and committed(v)), None)
    after = _version_number(base) if base else 0
    chosen = ([base] if base else []) + [v for v in names if not v.endswith(FOLD_SUFFIX)
                                         and _version_number(v) > after and committed(v)]
    if not chosen:
        return []
    rows = spark.read.schema(LOG_SCHEMA).parquet(*[f"{log}/{v}" for v in chosen]).collect()
    first = {}
    for r in sorted(rows, key=lambda r: r["increment"]):
        first.setdefault(r["increment"], r)
    return [first[k] for k in sorted(first)]


def update_run_history(spark: SparkSession, data_dir: str, store: str,
                       rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> int:
    """Number and store the ticks that arrived since the last update; return the increments stored.

    The new ticks are ``seq`` above the last increment's ``through_seq`` and at
    most the greatest ``seq`` now in the log, so ticks landing during the run
    wait for the next one.  Null-price ticks are not stored (they belong to no run).
    """
    done = increments(spark, store)
    after = done[-1]["through_seq"] if done else None
    log = tables.ticks(spark, data_dir)
    newer = log if after is None else log.where(F.col("seq") > F.lit(after))
    through = newer.agg(F.max("seq")).first()[0]
    if through is None:
        return len(done)
    batch = newer.where(F.col("seq") <= F.lit(through))
    return append_increment(spark, store, done, batch, after, through, None, rows_per_chunk)


def append_increment(spark: SparkSession, store: str, done: list, batch: DataFrame, after: int | None,
                     through: int, batch_id: int | None = None,
                     rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> int:
    """Number ``batch`` on from the last increment's state and commit it as the next increment."""
    n = len(done) + 1
    seed = spark.read.schema(STATE_SCHEMA).parquet(done[-1]["state_dir"]) if done else None
    tag = f"{n:09d}-{uuid.uuid4().hex[:12]}"
    state_dir = f"{store.rstrip('/')}/state/inc={tag}"
    stamped = (runs.segment_runs(batch, rows_per_chunk, seed)
               .withColumn("day", times.utc_date("updated_at")).withColumn("inc", F.lit(tag)))
    sinks.append_table(sinks.cluster_by_day(stamped, ["asset_id", "seq"]), _ticks_root(store),
                       partition_by=["day", "inc"])
    # The state is computed from the stored rows, so it agrees with them exactly.
    written = _read_ticks(spark, store, _increment_dirs(spark, store, tag)).select(*SEGMENT_COLUMNS)
    sinks.write_table(runs.run_state(written, seed), state_dir)
    row = (n, after, through, tag, state_dir, batch_id)
    entry = spark.createDataFrame([row], LOG_SCHEMA)
    sinks.write_table(entry.coalesce(1), f"{_log_dir(store)}/{sinks.VERSION_PREFIX}{n:09d}-{tag}")
    if n % FOLD_EVERY == 0:
        folded = spark.createDataFrame([tuple(r) for r in done] + [row], LOG_SCHEMA)
        sinks.write_table(folded.coalesce(1), f"{_log_dir(store)}/{sinks.VERSION_PREFIX}{n:09d}-{tag}{FOLD_SUFFIX}")
    return n


def run_history_batch_writer(store: str, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK):
    """``foreachBatch`` function adding each micro-batch of ticks to the store as one increment.

    Ticks are numbered in micro-batch order, then ``seq`` order within a
    batch.  The log row records the batch id, so a batch replayed after a
    restart finds its increment committed and adds nothing; a batch that
    stopped before its log row is numbered again from the same state.  Feed a
    store from one stream checkpoint only, since batch ids belong to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        done = increments(spark, store)
        if done and done[-1]["batch_id"] is not None and done[-1]["batch_id"] >= batch_id:
            return
        ticks = batch.select(*tables.TICK_LOG)
        through = ticks.agg(F.max("seq")).first()[0]
        if through is None:
            return
        after = done[-1]["through_seq"] if done else None
        append_increment(spark, store, done, ticks, after, through, batch_id, rows_per_chunk)

    return write


def start_run_history_stream(spark: SparkSession, store: str, checkpoint: str, data_dir: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None,
                             once: bool = True, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK):
    """Feed the store from a Parquet stream of ticks (``source``, or the data folder's tick log)."""
    ticks = parquet_stream(spark, source or tables.table_path(data_dir, "tick_log"), max_files_per_trigger)
    writer = (ticks.writeStream.foreachBatch(run_history_batch_writer(store, rows_per_chunk))
              .option("checkpointLocation", checkpoint))
    return run(writer, once)


def stream_run_history(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the store's stream over the tick log until it is caught up and return the stored stamped ticks."""
    root = work_dir or session.fresh_dir(spark, "stream_run_history")
    store, checkpoint = f"{root}/store", f"{root}/checkpoint"
    start_run_history_stream(spark, store, checkpoint, data_dir, source, max_files_per_trigger)
    return read_run_history(spark, store).select(*SEGMENT_COLUMNS)


def _increment_dirs(spark: SparkSession, store: str, tag: str) -> list[str]:
    """The ``day=*/inc=<tag>`` folders one increment wrote (one glob over the day folders)."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{_ticks_root(store)}/day=*/inc={tag}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return [str(st.getPath().toString()) for st in found] if found is not None else []


def _read_ticks(spark: SparkSession, store: str, paths: list[str]) -> DataFrame:
    """Folders below ``ticks/``, read as one table partitioned by ``day`` and ``inc``."""
    schema = f"{STORED_SCHEMA}, inc string"
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", _ticks_root(store)).schema(schema).parquet(*paths)


def _days_between(first: str, last: str) -> list[str]:
    d, end, out = dt.date.fromisoformat(first), dt.date.fromisoformat(last), []
    while d <= end:
        out.append(d.isoformat())
        d += dt.timedelta(days=1)
    return out


def read_run_history(spark: SparkSession, store: str, days: tuple[str, str] | None = None) -> DataFrame:
    """The stored stamped ticks (``SEGMENT_COLUMNS`` plus ``day``) of every committed increment.

    ``days`` (first, last, as ``YYYY-MM-DD``) lists and reads only those UTC
    day folders.  Rows of increments without a committed log row are left out
    by a filter on the ``inc`` partition column.
    """
    tags = [r["tag"] for r in increments(spark, store)]
    root = _ticks_root(store)
    if days is None:
        paths = [root] if tags and sinks.path_exists(spark, root) else []
    else:
        paths = [p for p in (f"{root}/day={d}" for d in _days_between(*days)) if tags and sinks.path_exists(spark, p)]
    df = _read_ticks(spark, store, paths).where(F.col("inc").isin(tags))
    if days is not None:
        df = df.where(F.col("day").between(F.lit(days[0]).cast("date"), F.lit(days[1]).cast("date")))
    return df.select(*SEGMENT_COLUMNS, "day")


def window_ticks(spark: SparkSession, store: str, as_of: Column, hours: float) -> DataFrame:
    """Stored stamped ticks with ``as_of - hours <= updated_at < as_of``, reading only those days."""
    start = times.hours_before(as_of, hours)
    bounds = spark.range(1).select(times.utc_date(start).cast("string"), times.utc_date(as_of).cast("string")).first()
    df = read_run_history(spark, store, (bounds[0], bounds[1]))
    return runs.in_window(df, as_of, hours).select(*SEGMENT_COLUMNS)


def run_history_store(spark: SparkSession, data_dir: str, store: str | None = None,
                      rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Bring a run-history store up to date with the tick log and return its stamped ticks.

    With no ``store`` a new one is made under the checkpoint folder, so the
    whole log is one increment; pass an existing store to add only new ticks.
    """
    store = store or session.fresh_dir(spark, "run_history")
    update_run_history(spark, data_dir, store, rows_per_chunk)
    return read_run_history(spark, store).select(*SEGMENT_COLUMNS)
