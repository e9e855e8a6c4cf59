"""Streaming ingestion of the keyed feed: decode, quarantine, store each new key once, raise alerts.

Each job is a ``foreachBatch`` writer over a Parquet file stream of feed
messages.  A batch keeps the first arrival per key, drops keys the history
already holds (an anti-join limited to the days the batch touches), and
appends.  Because the anti-join sees everything already stored, a batch
replayed after a restart adds nothing, and a batch that failed half-way is
completed by its replay: restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions import times
from marketpulse.functions.scans import DEFAULT_ROWS_PER_CHUNK
from marketpulse.operators import alarms as AL
from marketpulse.plans import run_history
from marketpulse.sources import feed, sinks, tables
from marketpulse.streaming.common import held, job_dirs, parquet_stream, run

TICK_SCHEMA = "seq long, asset_id string, name string, price double, updated_at timestamp, day date"
MATRIX_SCHEMA = ("seq long, base_asset string, quote_asset string, updated_at timestamp, "
                 "prices map<string,double>, day date")
QUARANTINE_SCHEMA = "seq long, topic string, msg_key binary, payload string, published_at timestamp, day date"
ALERT_SCHEMA = ("alarm_id long, seq long, asset_id string, market string, quote_asset string, "
                "updated_at timestamp, price double, day date")
ALERT_MESSAGE_SCHEMA = "alarm_id long, seq long, msg_key binary, value string, message string, day date"
TICK_KEYS = ["asset_id", "updated_at"]
PAIR_KEYS = ["base_asset", "quote_asset", "updated_at"]


def new_rows(decoded: DataFrame, keys: list[str], cols: list[str], history: str, schema: str) -> DataFrame:
    """The first arrivals among ``decoded`` that ``history`` doesn't hold yet, with their ``day``."""
    firsts = feed.first_arrivals(decoded, keys, cols).withColumn("day", times.utc_date("updated_at"))
    return sinks.unseen(firsts, history, keys, schema)


def set_aside(refused: DataFrame, quarantine: str) -> None:
    """Keep ``refused`` messages in the quarantine, each once, by the day they were published."""
    bad = refused.select("seq", "topic", "msg_key", "payload", "published_at", times.utc_date("published_at").alias("day"))
    sinks.append_unseen(bad, quarantine, ["seq"], QUARANTINE_SCHEMA)


def tick_batch_writer(history: str, quarantine: str):
    """``foreachBatch`` function storing new ticks and quarantining invalid tick messages."""

    def write(batch: DataFrame, batch_id: int) -> None:
        with held(feed.decode_ticks(batch)) as decoded:
            new = new_rows(decoded, TICK_KEYS, feed.TICK_COLUMNS, history, TICK_SCHEMA)
            sinks.append_table(new, history, partition_by=["day"])
            set_aside(decoded.where(~F.col("valid")), quarantine)

    return write


def tick_runs_batch_writer(history: str, quarantine: str, store: str,
                           rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK):
    """``foreachBatch`` function storing new ticks, as :func:`tick_batch_writer` does, and numbering runs.

    Every valid tick message of the batch, re-sent copies included (they are
    late), is added to a run-history store as one increment keyed by the batch
    id.  Both writes are safe to replay, so a restart repeats neither.
    """
    store_ticks = tick_batch_writer(history, quarantine)
    number = run_history.run_history_batch_writer(store, rows_per_chunk)

    def write(batch: DataFrame, batch_id: int) -> None:
        store_ticks(batch, batch_id)
        valid = feed.decode_ticks(batch).where(F.col("valid")).select(*feed.TICK_COLUMNS)
        number(valid, batch_id)

    return write


def matrix_batch_writer(history: str, quarantine: str, alarms_path: str | None = None,
                        alerts: str | None = None, alert_topic: str | None = None):
    """``foreachBatch`` function storing new pair rows; with alarms, raising their alerts first.

    Alerts (and their keyed messages) are written before the pair rows they
    come from, so a batch that stops between the two writes raises them again
    on replay, where the ``(alarm_id, seq)`` anti-join keeps them from repeating.
    Open alarms are re-read in every batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        with held(feed.decode_matrix(batch)) as decoded, held(
                new_rows(decoded, PAIR_KEYS, feed.MATRIX_COLUMNS, history, MATRIX_SCHEMA)) as new:
            if alarms_path is not None:
                raised = AL.match_alarms(new, batch.sparkSession.read.parquet(alarms_path)).withColumn("day", times.utc_date("updated_at"))
                sinks.append_unseen(raised, alerts, ["alarm_id", "seq"], ALERT_SCHEMA)
                if alert_topic is not None:
                    sinks.append_unseen(alert_envelopes(raised), alert_topic, ["alarm_id", "seq"], ALERT_MESSAGE_SCHEMA)
            sinks.append_table(new, history, partition_by=["day"])
            set_aside(decoded.where(~F.col("valid")), quarantine)

    return write


def alert_envelopes(raised: DataFrame) -> DataFrame:
    """Alert messages keyed by asset, with a nested ``alert`` JSON value and a readable line."""
    text = AL.alert_messages(raised.withColumn("day", times.utc_date("updated_at")), "day")
    value = F.to_json(F.struct(F.struct("asset_id", "market", "price").alias("alert")))
    return text.select("alarm_id", "seq", "msg_key", value.alias("value"), "message", "day")


def message_stream(spark: SparkSession, data_dir: str | None = None, source: str | None = None,
                   max_files_per_trigger: int | None = None, stream: DataFrame | None = None) -> DataFrame:
    """The feed's messages: ``stream`` if the caller has one of any source, else the Parquet files in ``source``."""
    if stream is not None:
        return stream.select(*tables.FEED_MESSAGES)
    return parquet_stream(spark, source or tables.table_path(data_dir, "feed_messages"), max_files_per_trigger)


def start_tick_ingest(spark: SparkSession, history: str, quarantine: str, checkpoint: str,
                      data_dir: str | None = None, source: str | None = None,
                      max_files_per_trigger: int | None = None, once: bool = True,
                      stream: DataFrame | None = None):
    messages = message_stream(spark, data_dir, source, max_files_per_trigger, stream).where(F.col("topic") == F.lit(feed.TICK_TOPIC))
    writer = messages.writeStream.foreachBatch(tick_batch_writer(history, quarantine)).option(
        "checkpointLocation", checkpoint)
    return run(writer, once)


def start_tick_run_ingest(spark: SparkSession, history: str, quarantine: str, store: str, checkpoint: str,
                          data_dir: str | None = None, source: str | None = None,
                          max_files_per_trigger: int | None = None, once: bool = True,
                      stream: DataFrame | None = None):
    messages = message_stream(spark, data_dir, source, max_files_per_trigger, stream).where(F.col("topic") == F.lit(feed.TICK_TOPIC))
    writer = messages.writeStream.foreachBatch(tick_runs_batch_writer(history, quarantine, store)).option(
        "checkpointLocation", checkpoint)
    return run(writer, once)


def start_matrix_ingest(spark: SparkSession, history: str, quarantine: str, checkpoint: str,
                        data_dir: str | None = None, source: str | None = None,
                        max_files_per_trigger: int | None = None, once: bool = True,
                        alarms_path: str | None = None, alerts: str | None = None,
                        alert_topic: str | None = None, stream: DataFrame | None = None):
    messages = message_stream(spark, data_dir, source, max_files_per_trigger, stream).where(F.col("topic") == F.lit(feed.MATRIX_TOPIC))
    fn = matrix_batch_writer(history, quarantine, alarms_path, alerts, alert_topic)
    writer = messages.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    return run(writer, once)


def ingest_tick_messages(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the tick messages into the tick history (one row per new asset and time) and a quarantine."""
    d = job_dirs(spark, "ingest_ticks", "history", "quarantine", "checkpoint") if work_dir is None else {
        n: f"{work_dir}/{n}" for n in ("history", "quarantine", "checkpoint")}
    start_tick_ingest(spark, d["history"], d["quarantine"], d["checkpoint"], data_dir=data_dir)
    return sinks.read_or_empty(spark, d["history"], TICK_SCHEMA).select(*feed.TICK_COLUMNS)


def tick_stream_dedupe(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream tick messages once into both the de-duplicated tick history and a run-history store.

    Returns the history (the first arrival per asset and time) with each
    tick's run number and late flag from the store.
    """
    names = ("history", "quarantine", "store", "checkpoint")
    d = job_dirs(spark, "tick_stream_dedupe", *names) if work_dir is None else {
        n: f"{work_dir}/{n}" for n in names}
    start_tick_run_ingest(spark, d["history"], d["quarantine"], d["store"], d["checkpoint"], data_dir=data_dir)
    return numbered_history(spark, d["history"], d["store"])


def numbered_history(spark: SparkSession, history: str, store: str) -> DataFrame:
    """The stored first-arrival ticks with their run number and late flag from the run-history store."""
    ticks = sinks.read_or_empty(spark, history, TICK_SCHEMA).select(*feed.TICK_COLUMNS)
    numbered = run_history.read_run_history(spark, store).select("seq", "group_id", "is_late")
    return ticks.join(numbered, "seq", "left")


def ingest_matrix_messages(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the pair messages into the matrix history (one row per new pair and time) and a quarantine."""
    d = job_dirs(spark, "ingest_matrix", "history", "quarantine", "checkpoint") if work_dir is None else {
        n: f"{work_dir}/{n}" for n in ("history", "quarantine", "checkpoint")}
    start_matrix_ingest(spark, d["history"], d["quarantine"], d["checkpoint"], data_dir=data_dir)
    return sinks.read_or_empty(spark, d["history"], MATRIX_SCHEMA).select(*feed.MATRIX_COLUMNS)


def stream_alarms(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the pair messages, raising an alert for every newly stored row that beats an open alarm."""
    names = ("history", "quarantine", "checkpoint", "alerts", "alert_topic")
    d = job_dirs(spark, "stream_alarms", *names) if work_dir is None else {n: f"{work_dir}/{n}" for n in names}
    start_matrix_ingest(spark, d["history"], d["quarantine"], d["checkpoint"], data_dir=data_dir,
                        alarms_path=tables.table_path(data_dir, "price_alarms"), alerts=d["alerts"],
                        alert_topic=d["alert_topic"])
    return sinks.read_or_empty(spark, d["alerts"], ALERT_SCHEMA).select(*AL.MATCH_COLUMNS)
