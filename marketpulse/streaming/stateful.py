"""Stateful streams: run numbering, change detection, warm-up backfill and message producers.

Every stream applies a batch operator inside ``foreachBatch`` and keeps what later batches need of each
asset or pair (run number, last update time) in a small table versioned by batch id.  A batch that is repeated
after a restart finds the state from before it, and what it wrote already stays as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketpulse.functions import times
from marketpulse.operators import assets as A
from marketpulse.operators import markets as M
from marketpulse.operators import portfolio as PF
from marketpulse.operators import runs
from marketpulse.sources import feed, sinks, tables
from marketpulse.streaming.common import held, job_dirs, parquet_stream, run

SNAPSHOT_SCHEMA = "poll_id long, asset_id string, name string, price double, updated_at string"
MATRIX_ROW_SCHEMA = ("poll_id long, base_asset string, quote_asset string, updated_at timestamp, "
                     "prices map<string,double>")
PAIR_STATE_SCHEMA = "base_asset string, quote_asset string, poll_id long, updated_at timestamp"

RUN_STATE_SCHEMA = "asset_id string, last_at timestamp, last_price double, group_id long, through_seq long"


def _dirs(spark: SparkSession, job: str, work_dir: str | None, *names: str) -> dict[str, str]:
    if work_dir is None:
        return job_dirs(spark, job, *names)
    return {n: f"{work_dir}/{n}" for n in names}


def _source(data_dir: str | None, source: str | None, name: str) -> str:
    return source or tables.table_path(data_dir, name)


# Run numbering -------------------------------------------------------------------------------

def run_number_writer(out: str, state_table: str):
    """``foreachBatch`` function: number the batch's runs on from the assets' saved state, then save the new state.

    The batch numbering splits a hot asset over tasks.  Ticks may come in any order within a
    batch, but a batch must not hold a ``seq`` at or below one already taken.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        name = f"{batch_id:012d}"
        state = sinks.read_version_before(spark, state_table, name, RUN_STATE_SCHEMA)
        taken, first = state.agg(F.max("through_seq")).first()[0], batch.agg(F.min("seq")).first()[0]
        if taken is not None and first is not None and first <= taken:
            raise ValueError(f"tick {first} arrived after tick {taken} had been numbered")
        sinks.write_batch_once(runs.segment_runs(batch, seed=state), out, batch_id)
        stamped = spark.read.parquet(sinks.batch_folder(out, batch_id))
        through = batch.agg(F.max("seq")).first()[0]
        sinks.write_named_version(runs.run_state(stamped, state).withColumn(
            "through_seq", F.lit(taken if through is None else through).cast("long")), state_table, name)

    return write


def start_segment_stream(spark: SparkSession, out: str, checkpoint: str, data_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None, once: bool = True,
                         max_bytes_per_trigger: int | None = None):
    ticks = parquet_stream(spark, _source(data_dir, source, "tick_log"), max_files_per_trigger,
                           max_bytes_per_trigger=max_bytes_per_trigger)
    writer = run_number_writer(out, f"{checkpoint}/runs")
    return run(ticks.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint), once)


def stream_segment_runs(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stamp each arriving tick with its run number and lateness, keeping per-asset state across restarts."""
    d = _dirs(spark, "stream_segment_runs", work_dir, "out", "checkpoint")
    start_segment_stream(spark, d["out"], d["checkpoint"], data_dir, source, max_files_per_trigger)
    return spark.read.parquet(d["out"]).select("seq", "asset_id", "updated_at", "price", "group_id", "is_late")


# Asset change feed ---------------------------------------------------------------------------

ASSET_STATE_SCHEMA = "asset_id string, updated_at string"


def against_last_record(rows: DataFrame, state: DataFrame, order: list) -> DataFrame:
    """``rows`` and each asset's last record of earlier batches, with ``changed`` and ``newest``.

    A row of this batch is ``changed`` if its ``updated_at`` text differs from the record before it in ``order``, null being equal
    to null; an asset's first record is.  ``newest`` marks the record that the next batch is compared with.
    """
    both = rows.withColumn("_known", F.lit(False)).unionByName(state.withColumn("_known", F.lit(True)), allowMissingColumns=True)
    w = Window.partitionBy("asset_id").orderBy(F.col("_known").desc(), *order)
    before = F.lag(F.struct("updated_at")).over(w)
    differs = before.isNull() | ~before["updated_at"].eqNullSafe(F.col("updated_at"))
    return both.select("*", (~F.col("_known") & differs).alias("changed"), F.lead(F.lit(False), 1, True).over(w).alias("newest")).drop("_known")


def asset_change_writer(out: str, state_table: str, order: list, records, published):
    """``foreachBatch`` function passing on the records of an asset whose update time text changed.

    ``records`` prepares the batch's snapshots, and ``published`` turns the changed ones into the rows of ``out``; both also
    get the batch itself.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        state = sinks.read_version_before(batch.sparkSession, state_table, name, ASSET_STATE_SCHEMA)
        with held(against_last_record(records(batch), state, order)) as rows:
            sinks.write_batch_once(published(batch, rows.where("changed").drop("changed", "newest")), out, batch_id)
            sinks.write_named_version(rows.where("newest").select("asset_id", "updated_at"), state_table, name)

    return write


def start_asset_changes(spark: SparkSession, out: str, checkpoint: str, data_dir: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None, once: bool = True,
                        max_bytes_per_trigger: int | None = None):
    snaps = parquet_stream(spark, _source(data_dir, source, "asset_snapshots"), max_files_per_trigger,
                           max_bytes_per_trigger=max_bytes_per_trigger)
    view = ["poll_id", "asset_id", "name", "price", "updated_at"]
    writer = asset_change_writer(out, f"{checkpoint}/last_records", ["poll_id", "updated_at", "name", "price"],
                                 lambda batch: batch.select(*view), lambda batch, rows: rows.select(*view))
    return run(snaps.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint), once)


def stream_asset_changes(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                         source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass an asset record only when its update time text differs from the last one seen for it."""
    d = _dirs(spark, "stream_asset_changes", work_dir, "out", "checkpoint")
    start_asset_changes(spark, d["out"], d["checkpoint"], data_dir, source, max_files_per_trigger)
    return sinks.read_or_empty(spark, d["out"], SNAPSHOT_SCHEMA)


# Pair change feed ----------------------------------------------------------------------------

def changed_against_state(rows: DataFrame, state: DataFrame) -> DataFrame:
    """Matrix rows whose ``updated_at`` differs from the previous row of the same pair.

    ``state`` holds each pair's last row from earlier batches; it is placed in
    front of the batch's rows as a marker row, so one window handles both.
    """
    marked = (state.select("base_asset", "quote_asset", "poll_id", "updated_at", F.lit(True).alias("_old"))
              .unionByName(rows.select("base_asset", "quote_asset", "poll_id", "updated_at",
                                       F.lit(False).alias("_old"))))
    w = Window.partitionBy("base_asset", "quote_asset").orderBy("poll_id", F.col("_old").desc())
    prev = marked.withColumn("_prev", F.lag(F.struct("updated_at")).over(w))
    keep = prev.where(~F.col("_old") & (F.col("_prev").isNull() | ~F.col("_prev.updated_at").eqNullSafe(
        F.col("updated_at")))).select("base_asset", "quote_asset", "poll_id")
    return rows.join(keep, ["base_asset", "quote_asset", "poll_id"])


def next_pair_state(state: DataFrame, rows: DataFrame) -> DataFrame:
    last = F.max_by(F.struct("poll_id", "updated_at"), F.col("poll_id"))
    both = state.unionByName(rows.select("base_asset", "quote_asset", "poll_id", "updated_at"))
    return both.groupBy("base_asset", "quote_asset").agg(last.alias("r")).select(
        "base_asset", "quote_asset", "r.poll_id", "r.updated_at")


def matrix_change_writer(exchanges_path: str, out: str, state_table: str, watch=None, messages: str | None = None):
    """``foreachBatch`` function: build the batch's pair rows, pass changed ones, advance the pair state.

    ``watch`` optionally restricts rows before the change test (a function of
    the batch's raw quotes and its matrix rows).  With ``messages``, the passing rows
    are also published as keyed JSON messages.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        exchanges = spark.read.parquet(exchanges_path)
        rows = M.price_matrix(batch, exchanges).select("poll_id", "base_asset", "quote_asset", "updated_at",
                                                       "prices")
        if watch is not None:
            rows = watch(batch, rows)
        name = f"{batch_id:012d}"
        state = sinks.read_version_before(spark, state_table, name, PAIR_STATE_SCHEMA)
        changed = changed_against_state(rows, state)
        if messages is not None:
            sinks.write_batch_once(matrix_messages(changed, exchanges), messages, batch_id)
        sinks.write_batch_once(changed, out, batch_id)
        sinks.write_named_version(next_pair_state(state, rows), state_table, name)

    return write


def matrix_messages(rows: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Pair rows as keyed messages: key base then quote, value JSON with one ``<EXCHANGE>_price`` per exchange."""
    key = F.encode(F.concat(F.col("base_asset"), F.col("quote_asset")), "UTF-8")
    head = F.to_json(F.struct("base_asset", "quote_asset", times.canonical_text("updated_at").alias("updated_at")))
    tail = F.to_json(F.transform_keys("prices", lambda k, v: F.concat(k, F.lit("_price"))))
    merged = F.concat(F.regexp_replace(head, r"\}$", ","), F.regexp_replace(tail, r"^\{", ""))
    value = F.when(F.size("prices") > 0, merged).otherwise(head)
    return rows.select("poll_id", "base_asset", "quote_asset", "updated_at", "prices", key.alias("msg_key"),
                       value.alias("value"))


def start_matrix_changes(spark: SparkSession, out: str, state_table: str, checkpoint: str,
                         data_dir: str | None = None, source: str | None = None,
                         exchanges_path: str | None = None, max_files_per_trigger: int | None = None,
                         once: bool = True, watch=None, messages: str | None = None):
    quotes = parquet_stream(spark, _source(data_dir, source, "quote_polls"), max_files_per_trigger)
    fn = matrix_change_writer(exchanges_path or tables.table_path(data_dir, "exchange_list"), out, state_table,
                              watch, messages)
    return run(quotes.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint), once)


def stream_matrix_changes(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Build each poll's pair rows from streamed quotes and pass a row only when its pair's update time changed."""
    d = _dirs(spark, "stream_matrix_changes", work_dir, "out", "state", "checkpoint")
    start_matrix_changes(spark, d["out"], d["state"], d["checkpoint"], data_dir, source,
                         max_files_per_trigger=max_files_per_trigger)
    return sinks.read_or_empty(spark, d["out"], MATRIX_ROW_SCHEMA)


# Warm-up backfill ----------------------------------------------------------------------------

WARMUP_SCHEMA = "poll_id long, asset_id string, lag_hours int, updated_at timestamp, price double"


def warmup_filter(ticks: DataFrame, start) -> DataFrame:
    """Keep live ticks always, 1 h ticks from polls under 30 minutes after ``start``, 24 h ticks under 12 hours."""
    age_ok_1h = F.col("polled_at") < start + F.expr("INTERVAL 30 MINUTES")
    age_ok_24h = F.col("polled_at") < start + F.expr("INTERVAL 12 HOURS")
    lag = F.col("lag_hours")
    return ticks.where((lag == 0) | ((lag == 1) & age_ok_1h) | ((lag == 24) & age_ok_24h))


def warmup_start(batch: DataFrame, start_table: str) -> Column:
    """When the first poll that a stream sees ran: the least ``polled_at`` of the least ``poll_id``.

    It is stored once, so later polls and restarts keep it instead of opening a new warm-up.
    """
    spark = batch.sparkSession
    if not sinks.committed_versions(spark, start_table):
        first = batch.agg(F.min(F.struct("poll_id", "polled_at"))["polled_at"].alias("start"))
        sinks.write_named_version(first, start_table, "start")
    micros = sinks.read_current(spark, start_table).agg(F.unix_micros(F.min("start"))).first()[0]
    return F.timestamp_micros(F.lit(micros).cast("long"))


def warmup_writer(out: str, start_table: str):
    """``foreachBatch`` function adding estimated past ticks while the feed's history is short."""

    def write(batch: DataFrame, batch_id: int) -> None:
        start = warmup_start(batch, start_table)
        ticks = A.backfill_ticks(A.scan_assets(batch), "plus")
        sinks.write_batch_once(warmup_filter(ticks, start).select(
            "poll_id", "asset_id", "lag_hours", "updated_at", "price"), out, batch_id)

    return write


def start_warmup_backfill(spark: SparkSession, out: str, start_table: str, checkpoint: str,
                          data_dir: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None, once: bool = True):
    snaps = parquet_stream(spark, _source(data_dir, source, "asset_snapshots"), max_files_per_trigger)
    writer = snaps.writeStream.foreachBatch(warmup_writer(out, start_table)).option("checkpointLocation", checkpoint)
    return run(writer, once)


def stream_warmup_backfill(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                           source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Add estimated past ticks to the live tick stream during the feed's warm-up."""
    d = _dirs(spark, "stream_warmup_backfill", work_dir, "out", "start", "checkpoint")
    start_warmup_backfill(spark, d["out"], d["start"], d["checkpoint"], data_dir, source, max_files_per_trigger)
    return sinks.read_or_empty(spark, d["out"], WARMUP_SCHEMA)


# Message producers ---------------------------------------------------------------------------

def watch_starts(ledger: DataFrame) -> DataFrame:
    """Each ledger currency key with the earliest time it was entered."""
    return (ledger.withColumn("asset_id", PF.currency_key("currency"))
            .groupBy("asset_id").agg(F.min("entered_at").alias("watched_from")))


TICK_MESSAGE_SCHEMA = ("poll_id long, asset_id string, name string, price double, updated_at timestamp, "
                       "lag_hours int, msg_key binary, value string")


def tick_messages(passed: DataFrame, start) -> DataFrame:
    """Passing records as tick messages, with warm-up ticks 1 h and 24 h back priced ``price + change``."""
    def tick(lag: int, price, ok):
        return F.when(ok, F.struct(F.lit(lag).alias("lag_hours"),
                                   (F.col("updated_at") - F.make_dt_interval(F.lit(0), F.lit(lag))).alias("ts"),
                                   price.alias("p")))

    under_30m = F.col("polled_at") < start + F.expr("INTERVAL 30 MINUTES")
    under_12h = F.col("polled_at") < start + F.expr("INTERVAL 12 HOURS")
    one_h = F.col("price") + F.col("change_1h")
    one_d = F.col("price") + F.col("change_24h")
    ticks = F.array(tick(0, F.col("price"), F.lit(True)), tick(1, one_h, under_30m & one_h.isNotNull()),
                    tick(24, one_d, under_12h & one_d.isNotNull()))
    t = passed.select("poll_id", "asset_id", "name", F.explode(F.filter(ticks, lambda x: x.isNotNull())).alias("t"))
    t = t.select("poll_id", "asset_id", "name", F.col("t.p").alias("price"), F.col("t.ts").alias("updated_at"),
                 F.col("t.lag_hours").cast("int").alias("lag_hours"))
    value = F.to_json(F.struct("asset_id", "name", "price", times.canonical_text("updated_at").alias("updated_at")),
                      {"ignoreNullFields": "false"})
    return t.select("poll_id", "asset_id", "name", "price", "updated_at", "lag_hours",
                    F.encode(F.col("asset_id"), "UTF-8").alias("msg_key"), value.alias("value"))


def start_tick_producer(spark: SparkSession, topic: str, checkpoint: str, data_dir: str,
                        source: str | None = None, max_files_per_trigger: int | None = None, once: bool = True,
                        max_bytes_per_trigger: int | None = None, all_assets: bool = False):
    """Publish tick messages into the folder ``topic``, for held assets or, with ``all_assets``, for every one."""
    ledger = tables.table_path(data_dir, "holding_ledger")

    def records(batch: DataFrame) -> DataFrame:
        rows = batch.where(times.iso_ok("updated_at")).select("poll_id", "polled_at", "asset_id", "name", "price", "updated_at",
                                                              "change_1h", "change_24h")
        if all_assets:
            return rows
        starts = watch_starts(spark.read.parquet(ledger))
        return rows.join(starts, "asset_id").where(F.col("polled_at") >= F.col("watched_from")).drop("watched_from")

    def messages(batch: DataFrame, rows: DataFrame) -> DataFrame:
        return tick_messages(rows.withColumn("updated_at", times.parse_iso_utc("updated_at")), warmup_start(batch, f"{checkpoint}/start"))

    snaps = parquet_stream(spark, _source(data_dir, source, "asset_snapshots"), max_files_per_trigger,
                           max_bytes_per_trigger=max_bytes_per_trigger)
    order = ["poll_id", "updated_at", F.col("price").asc_nulls_last(), "name", "change_1h", "change_24h"]
    writer = asset_change_writer(topic, f"{checkpoint}/last_records", order, records, messages)
    return run(snaps.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint), once)


def produce_tick_messages(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish keyed tick messages for held assets whenever their update time changes, with warm-up ticks."""
    d = _dirs(spark, "produce_tick_messages", work_dir, "topic", "checkpoint")
    start_tick_producer(spark, d["topic"], d["checkpoint"], data_dir, source, max_files_per_trigger)
    return sinks.read_or_empty(spark, d["topic"], TICK_MESSAGE_SCHEMA)


MATRIX_MESSAGE_SCHEMA = MATRIX_ROW_SCHEMA + ", msg_key binary, value string"


def held_pairs(ledger_path: str):
    """A ``watch`` function keeping pair rows of held base assets from their first poll at or after holding."""

    def watch(batch: DataFrame, rows: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        starts = watch_starts(spark.read.parquet(ledger_path)).withColumnRenamed("asset_id", "base_asset")
        poll_start = batch.groupBy("poll_id").agg(F.min("polled_at").alias("_poll_start"))
        kept = (rows.join(poll_start, "poll_id").join(starts, "base_asset")
                .where(F.col("_poll_start") >= F.col("watched_from")))
        return kept.select(*rows.columns)

    return watch


def produce_matrix_messages(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                            source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Publish keyed pair-row messages for held base assets whenever a pair's update time changes."""
    d = _dirs(spark, "produce_matrix_messages", work_dir, "out", "state", "topic", "checkpoint")
    start_matrix_changes(spark, d["out"], d["state"], d["checkpoint"], data_dir, source,
                         max_files_per_trigger=max_files_per_trigger,
                         watch=held_pairs(tables.table_path(data_dir, "holding_ledger")), messages=d["topic"])
    return sinks.read_or_empty(spark, d["topic"], MATRIX_MESSAGE_SCHEMA)


def publish_whole_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish keyed tick and pair messages for every asset, held or not, whenever an update time changes."""
    d = job_dirs(spark, "publish_whole_feed", "ticks", "tick_checkpoint", "pairs", "pair_changes", "pair_state", "pair_checkpoint")
    start_tick_producer(spark, d["ticks"], d["tick_checkpoint"], data_dir, all_assets=True)
    start_matrix_changes(spark, d["pair_changes"], d["pair_state"], d["pair_checkpoint"], data_dir, messages=d["pairs"])
    ticks = sinks.read_or_empty(spark, d["ticks"], TICK_MESSAGE_SCHEMA).withColumn("quote_asset", F.lit(None).cast("string"))
    pairs = sinks.read_or_empty(spark, d["pairs"], MATRIX_MESSAGE_SCHEMA).withColumnRenamed("base_asset", "asset_id").withColumns(
        {"lag_hours": F.lit(0), "price": F.lit(None).cast("double")})
    cols = ["poll_id", "asset_id", "quote_asset", "updated_at", "lag_hours", "price", "msg_key", "value"]
    return (ticks.select(F.lit(feed.TICK_TOPIC).alias("topic"), *cols)
            .unionByName(pairs.select(F.lit(feed.MATRIX_TOPIC).alias("topic"), *cols)))
