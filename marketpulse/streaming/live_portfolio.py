"""Balances and quotes kept current as ledger entries and pair rows arrive.

Two streams keep one small table each: the balance of every currency, and the newest USDT row of every asset.  A batch adds its
own rows to the last version and writes the next one, named by the batch, so a batch that is repeated starts from what was
before it.  The portfolio is the join of both, so it doesn't matter how the streams interleave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import markets as M
from marketpulse.operators import portfolio as PF
from marketpulse.sources import feed, sinks, tables
from marketpulse.streaming.common import job_dirs, parquet_stream, run
from marketpulse.streaming.ingest import message_stream

BALANCE_SCHEMA = "currency string, amount double, n_entries long, last_entered_at timestamp, through_id long"
QUOTE_SCHEMA = "base_asset string, seq long, updated_at timestamp, prices map<string,double>"


def balance_writer(balances: str):
    """``foreachBatch`` function adding ledger entries to the balances.

    Entries come by ``entry_id``: one at or below the greatest id taken has been delivered again and is passed over.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        state = sinks.read_version_before(batch.sparkSession, balances, name, BALANCE_SCHEMA)
        taken = state.agg(F.max("through_id")).first()[0]
        new = batch.select(*tables.HOLDING_LEDGER).dropDuplicates(["entry_id"])
        if taken is not None:
            new = new.where(F.col("entry_id") > taken)
        through = new.agg(F.max("entry_id")).first()[0]
        if through is None:
            return
        both = state.drop("through_id").unionByName(PF.fold_ledger(new))
        sinks.write_named_version(both.groupBy("currency").agg(
            F.sum("amount").alias("amount"), F.sum("n_entries").alias("n_entries"), F.max("last_entered_at").alias("last_entered_at"),
            F.lit(through).cast("long").alias("through_id")), balances, name)

    return write


def quote_writer(quotes: str, quote_asset: str = "USDT"):
    """``foreachBatch`` function keeping each asset's newest pair row against ``quote_asset``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:012d}"
        state = sinks.read_version_before(batch.sparkSession, quotes, name, QUOTE_SCHEMA)
        rows = feed.decode_matrix(batch).where("valid").select("quote_asset", *state.columns)
        both = rows.unionByName(state.withColumn("quote_asset", F.lit(quote_asset)))
        sinks.write_named_version(M.latest_rows(both, quote_asset), quotes, name)

    return write


def start_balances(spark: SparkSession, balances: str, checkpoint: str, entries: DataFrame, once: bool = True):
    """Keep ``balances`` current from the stream ``entries`` of ledger rows."""
    return run(entries.writeStream.foreachBatch(balance_writer(balances)).option("checkpointLocation", checkpoint), once)


def start_quotes(spark: SparkSession, quotes: str, checkpoint: str, messages: DataFrame, once: bool = True):
    """Keep ``quotes`` current from the stream ``messages`` of the feed."""
    pairs = messages.where(F.col("topic") == feed.MATRIX_TOPIC)
    return run(pairs.writeStream.foreachBatch(quote_writer(quotes)).option("checkpointLocation", checkpoint), once)


def current_portfolio(spark: SparkSession, balances: str, quotes: str, exchanges: DataFrame) -> DataFrame:
    """Every holding's balance, and its value at the best listed price of its newest USDT row."""
    held = _newest(spark, balances, BALANCE_SCHEMA)
    latest = _newest(spark, quotes, QUOTE_SCHEMA)
    valued = PF.value_holdings(held, latest, M.listed_ids(exchanges)).select("currency", "venue", "price", "value")
    quoted = latest.select(F.col("base_asset").alias("currency"), F.col("updated_at").alias("quoted_at"))
    return held.join(valued, "currency").join(quoted, "currency", "left").select(
        "currency", "amount", "n_entries", "last_entered_at", "quoted_at", "venue", "price", "value")


def _newest(spark: SparkSession, table: str, schema: str) -> DataFrame:
    return sinks.read_version_before(spark, table, "~", schema)  # every batch name is before it


def live_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ledger and the feed into the portfolio's balances and quotes, and value every holding."""
    d = job_dirs(spark, "live_portfolio", "balances", "balance_checkpoint", "quotes", "quote_checkpoint")
    start_balances(spark, d["balances"], d["balance_checkpoint"], parquet_stream(spark, tables.table_path(data_dir, "holding_ledger")))
    start_quotes(spark, d["quotes"], d["quote_checkpoint"], message_stream(spark, data_dir))
    return current_portfolio(spark, d["balances"], d["quotes"], tables.exchanges(spark, data_dir))
