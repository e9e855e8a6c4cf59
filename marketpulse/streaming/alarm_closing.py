"""Price alarms that close themselves: each fires once, at the first arriving pair row above its target.

A batch first notes what fired, then publishes the alerts and a new version of the alarm table, and stores its pair rows
last.  A batch that stops anywhere is repeated: its rows are still new then, and what it noted already stays as it is,
so no alert is lost or comes twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import alarms as AL
from marketpulse.sources import feed, sinks, tables
from marketpulse.streaming.common import held, job_dirs, run
from marketpulse.streaming.ingest import (MATRIX_SCHEMA, PAIR_KEYS, alert_envelopes, message_stream, new_rows, set_aside)

FIRED_SCHEMA = "alarm_id long, seq long, asset_id string, market string, quote_asset string, updated_at timestamp, price double"
ALARM_SCHEMA = ("alarm_id long, asset_id string, market string, target_price double, completed boolean, created_at timestamp")


def closing_writer(alarms_path: str, fired: str, alerts: str, alarm_table: str, history: str, quarantine: str):
    """``foreachBatch`` function over pair messages in ``seq`` order.

    The alarms in ``alarms_path`` are read anew for each batch, so alarms set meanwhile take part from then on.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id:012d}"
        alarms = spark.read.parquet(alarms_path).select(*tables.PRICE_ALARMS)
        closed = sinks.read_version_before(spark, alarm_table, name, ALARM_SCHEMA).where("completed").select("alarm_id")
        with held(feed.decode_matrix(batch)) as decoded, held(
                new_rows(decoded, PAIR_KEYS, feed.MATRIX_COLUMNS, history, MATRIX_SCHEMA)) as new:
            found = AL.first_matches(AL.match_alarms(new, alarms.join(closed, "alarm_id", "left_anti")))
            if not found.isEmpty():
                sinks.write_batch_once(found, fired, batch_id)
                now = spark.read.schema(FIRED_SCHEMA).parquet(sinks.batch_folder(fired, batch_id))
                sinks.write_batch_once(alert_envelopes(now), alerts, batch_id)
                done = closed.union(now.select("alarm_id")).distinct().withColumn("_done", F.lit(True))
                state = alarms.join(done, "alarm_id", "left").withColumn("completed", F.coalesce("_done", "completed", F.lit(False)))
                sinks.write_named_version(state.drop("_done"), alarm_table, name)
            sinks.append_table(new, history, partition_by=["day"])
            set_aside(decoded.where(~F.col("valid")), quarantine)

    return write


def start_alarm_closing(spark: SparkSession, dirs: dict[str, str], alarms_path: str, data_dir: str | None = None,
                        source: str | None = None, max_files_per_trigger: int | None = None, once: bool = True,
                        stream: DataFrame | None = None):
    """``dirs`` names the folders ``fired, alerts, alarm_table, history, quarantine`` and ``checkpoint``, which belong together."""
    messages = message_stream(spark, data_dir, source, max_files_per_trigger, stream).where(F.col("topic") == feed.MATRIX_TOPIC)
    write = closing_writer(alarms_path, *(dirs[n] for n in ("fired", "alerts", "alarm_table", "history", "quarantine")))
    return run(messages.writeStream.foreachBatch(write).option("checkpointLocation", dirs["checkpoint"]), once)


def fire_alarms_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise each open alarm at the first pair row above its target, close it, and list the alarms that fired."""
    dirs = job_dirs(spark, "fire_alarms_once", "fired", "alerts", "alarm_table", "history", "quarantine", "checkpoint")
    start_alarm_closing(spark, dirs, tables.table_path(data_dir, "price_alarms"), data_dir)
    return sinks.read_or_empty(spark, dirs["fired"], FIRED_SCHEMA)
