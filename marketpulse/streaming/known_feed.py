"""Ingestion of the whole feed in one pass, for assets known at start-up.

Every message gets an outcome: ``invalid``, ``unknown`` (its asset isn't known), ``repeat`` (its key was taken before) or
``stored``.  Ticks of known assets are also numbered by price run.  A batch writes its outcomes first, into a folder of its own, and
fills the histories from there, so a batch that is repeated after a stop decides nothing anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.functions import times
from marketpulse.operators import runs
from marketpulse.sources import feed, sinks, tables
from marketpulse.streaming.common import held, job_dirs, run
from marketpulse.streaming.ingest import MATRIX_SCHEMA, PAIR_KEYS, TICK_KEYS, TICK_SCHEMA, message_stream, set_aside
from marketpulse.streaming.stateful import RUN_STATE_SCHEMA

FOLDERS = ("outcomes", "ticks", "pairs", "refused", "runs", "known", "checkpoint")
_SENT = "seq long, topic string, msg_key binary, payload string, published_at timestamp"
OUTCOME_SCHEMA = (f"{_SENT}, asset_id string, outcome string, group_id long, name string, price double, quote_asset string, "
                  "updated_at timestamp, prices map<string,double>")
NUMBERED_TICK_SCHEMA = f"{TICK_SCHEMA}, group_id long"


def judged(decoded: DataFrame, keys: list[str], asset: str, known: DataFrame, history: str, schema: str) -> DataFrame:
    """``decoded`` messages of one topic with their ``outcome``."""
    day = times.utc_date("updated_at").alias("day")
    firsts = decoded.where("valid").groupBy(*keys).agg(F.min("seq").alias("_first")).select("*", day)
    new = sinks.unseen(firsts, history, keys, schema).drop("day")
    listed = known.select(F.col("asset_id").alias(asset), F.lit(True).alias("_known"))
    outcome = (F.when(~F.col("valid"), "invalid").when(F.col("_known").isNull(), "unknown")
               .when(F.col("seq") == F.col("_first"), "stored").otherwise("repeat"))
    return decoded.join(new, keys, "left").join(listed, asset, "left").select(*decoded.columns, outcome.alias("outcome"))


def known_feed_writer(dirs: dict[str, str]):
    """``foreachBatch`` function over feed messages in ``seq`` order; ``dirs`` names the folders ``FOLDERS``."""

    def decide(batch: DataFrame, name: str) -> DataFrame:
        spark = batch.sparkSession
        known = sinks.read_current(spark, dirs["known"])
        ticks = judged(feed.decode_ticks(batch), TICK_KEYS, "asset_id", known, dirs["ticks"], NUMBERED_TICK_SCHEMA)
        pairs = judged(feed.decode_matrix(batch), PAIR_KEYS, "base_asset", known, dirs["pairs"], MATRIX_SCHEMA)
        state = sinks.read_version_before(spark, dirs["runs"], name, RUN_STATE_SCHEMA)
        numbered = runs.segment_runs(ticks.where(F.col("outcome").isin("stored", "repeat")), seed=state)
        ticks = ticks.join(numbered.select("seq", "group_id"), "seq", "left")
        return (ticks.unionByName(pairs.withColumnRenamed("base_asset", "asset_id"), allowMissingColumns=True)
                .withColumn("asset_id", F.when(F.col("outcome") != "invalid", F.col("asset_id"))))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:012d}"
        folder = sinks.batch_folder(dirs["outcomes"], batch_id)
        if not sinks.path_exists(spark, f"{folder}/_SUCCESS"):
            with held(batch) as rows:
                sinks.write_batch_once(decide(rows, name), dirs["outcomes"], batch_id)
        rows = spark.read.schema(OUTCOME_SCHEMA).parquet(folder).withColumn("day", times.utc_date("updated_at"))
        is_tick, stored = F.col("topic") == feed.TICK_TOPIC, F.col("outcome") == "stored"
        state = sinks.read_version_before(spark, dirs["runs"], name, RUN_STATE_SCHEMA)
        sinks.write_named_version(runs.run_state(rows.where(is_tick & F.col("group_id").isNotNull()), state).withColumn(
            "through_seq", F.lit(None).cast("long")), dirs["runs"], name)
        sinks.append_unseen(rows.where(is_tick & stored).select(*feed.TICK_COLUMNS, "day", "group_id"), dirs["ticks"], TICK_KEYS, NUMBERED_TICK_SCHEMA)
        pairs = rows.where(~is_tick & stored).withColumnRenamed("asset_id", "base_asset")
        sinks.append_unseen(pairs.select(*feed.MATRIX_COLUMNS, "day"), dirs["pairs"], PAIR_KEYS, MATRIX_SCHEMA)
        set_aside(rows.where(F.col("outcome").isin("invalid", "unknown")), dirs["refused"])

    return write


def start_known_feed(spark: SparkSession, messages: DataFrame, known: DataFrame, dirs: dict[str, str], once: bool = True):
    """Ingest the stream ``messages``, from whatever source, for the assets ``known`` (``asset_id``) at the first start."""
    if not sinks.committed_versions(spark, dirs["known"]):
        sinks.write_named_version(known.select("asset_id").distinct(), dirs["known"], "start")
    sent = messages.select(*tables.FEED_MESSAGES).where(F.col("topic").isin(feed.TICK_TOPIC, feed.MATRIX_TOPIC))
    return run(sent.writeStream.foreachBatch(known_feed_writer(dirs)).option("checkpointLocation", dirs["checkpoint"]), once)


def first_polled(snapshots: DataFrame) -> DataFrame:
    """The assets of the first poll."""
    return snapshots.where(F.col("poll_id") == snapshots.agg(F.min("poll_id")).scalar()).select("asset_id")


def ingest_known_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each new tick and pair row of the assets known at start-up, and give every message's outcome and run number."""
    dirs = job_dirs(spark, "ingest_known_feed", *FOLDERS)
    start_known_feed(spark, message_stream(spark, data_dir), first_polled(tables.snapshots(spark, data_dir)), dirs)
    found = sinks.read_or_empty(spark, dirs["outcomes"], OUTCOME_SCHEMA)
    return found.select("seq", "topic", "asset_id", "outcome", F.when(F.col("outcome") == "stored", F.col("group_id")).alias("group_id"))
