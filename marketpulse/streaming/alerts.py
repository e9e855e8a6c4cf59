"""Following the alert log: show each newly raised alert to a viewer as it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.sources import sinks
from marketpulse.streaming.common import parquet_stream, run
from marketpulse.streaming.ingest import ALERT_MESSAGE_SCHEMA

VIEW_SCHEMA = "seq long, alarm_id long, message string"


def current_end(spark: SparkSession, alert_topic: str) -> int:
    """The greatest feed ``seq`` already in the alert log (-1 when empty): the tail starts after it."""
    log = sinks.read_or_empty(spark, alert_topic, ALERT_MESSAGE_SCHEMA)
    end = log.agg(F.max("seq")).first()[0]
    return -1 if end is None else int(end)


def start_alert_tail(spark: SparkSession, alert_topic: str, view: str, checkpoint: str, after_seq: int,
                     once: bool = True):
    """Stream alert messages with ``seq`` beyond ``after_seq`` into the viewer table, one line each."""
    alerts = parquet_stream(spark, alert_topic, schema=ALERT_MESSAGE_SCHEMA).where(F.col("seq") > F.lit(after_seq))
    writer = (alerts.select("seq", "alarm_id", "message").writeStream.format("parquet")
              .option("path", view).option("checkpointLocation", checkpoint).outputMode("append"))
    return run(writer, once)


def shown_alerts(spark: SparkSession, view: str) -> DataFrame:
    return sinks.read_or_empty(spark, view, VIEW_SCHEMA)
