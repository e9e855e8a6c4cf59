"""Exchange jobs: quote scans, the price matrix, best venues, spreads, rates and coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.operators import markets as M
from marketpulse.operators import routes
from marketpulse.sources import feed, tables


def _poll(quotes: DataFrame, poll_id: int | None) -> Column:
    """The requested poll, or the greatest poll id (a lazy scalar subquery)."""
    if poll_id is not None:
        return F.lit(poll_id).cast("long")
    return quotes.agg(F.max("poll_id")).scalar()


def scan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polled quotes as distinct typed rows with a cleaned pair symbol."""
    return M.clean_quotes(tables.quotes(spark, data_dir))


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per poll and pair: newest quote time and the price on every listed exchange (0 when none)."""
    return M.price_matrix(tables.quotes(spark, data_dir), tables.exchanges(spark, data_dir))


def best_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed exchange offering the highest positive price for every matrix row."""
    return M.best_exchange(price_matrix(spark, data_dir))


def cross_exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low and high listed prices per matrix row and the gap between them, in percent."""
    return M.cross_exchange_spread(price_matrix(spark, data_dir))


def exchange_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unconverted price of every quoted pair on every listed exchange."""
    return M.exchange_prices(tables.quotes(spark, data_dir), tables.exchanges(spark, data_dir))


def invert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reciprocal of each exchange price per matrix row (0 stays 0)."""
    return M.invert_prices(price_matrix(spark, data_dir))


def usd_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix rows quoted in a dollar-like asset (code contains USD)."""
    return M.usd_quoted(price_matrix(spark, data_dir))


def pair_rate(spark: SparkSession, data_dir: str, pairs: list[tuple[str, str]] | None = None,
              poll_id: int | None = None) -> DataFrame:
    """Prices of requested pairs in one poll, inverting the reverse pair when the pair is not quoted.

    Without ``pairs`` every pair of the poll is requested in both directions,
    which gives the poll's full rate table.
    """
    quotes = tables.quotes(spark, data_dir)
    matrix = M.price_matrix(quotes, tables.exchanges(spark, data_dir))
    poll_matrix = matrix.where(F.col("poll_id") == _poll(quotes, poll_id))
    if pairs is not None:
        requests = spark.createDataFrame(list(pairs), "base string, quote string")
    else:
        fwd = poll_matrix.select(F.col("base_asset").alias("base"), F.col("quote_asset").alias("quote"))
        requests = fwd.unionByName(fwd.select(F.col("quote").alias("base"), F.col("base").alias("quote")))
    return M.pair_rate(poll_matrix, requests)


def _poll_quotes(spark: SparkSession, data_dir: str, poll_id: int | None) -> DataFrame:
    quotes = tables.quotes(spark, data_dir)
    return quotes.where(F.col("poll_id") == _poll(quotes, poll_id)).dropDuplicates()


def _most_quoted(rows: DataFrame, cols: list[str]) -> Column:
    """The most frequent value (ties to the smallest) of ``cols``, as a lazy scalar."""
    top = (rows.groupBy(*cols).count().orderBy(F.col("count").desc(), *cols).limit(1)
           .select(F.struct(*cols).alias("v")))
    return top.scalar()


QUOTE_VIEW = ["exchange_id", "base_asset", "quote_asset", "price", "updated_at"]


def quotes_of_asset(spark: SparkSession, data_dir: str, asset: str | None = None,
                    poll_id: int | None = None) -> DataFrame:
    """Distinct quotes of one poll with ``asset`` on either side of the pair.

    Without ``asset``, the poll's most quoted base asset is used.
    """
    q = _poll_quotes(spark, data_dir, poll_id)
    a = F.lit(asset) if asset is not None else _most_quoted(q, ["base_asset"])["base_asset"]
    return q.where((F.col("base_asset") == a) | (F.col("quote_asset") == a)).select(*QUOTE_VIEW)


def _with_count(rows: DataFrame, cols: list[str]) -> DataFrame:
    n = rows.agg(F.count(F.lit(1))).scalar()
    return rows.select(*cols, n.alias("n_quotes"))


def quotes_by_base(spark: SparkSession, data_dir: str, base: str | None = None,
                   poll_id: int | None = None) -> DataFrame:
    """One poll's distinct quotes for a base asset, with their count (default: the most quoted base)."""
    q = _poll_quotes(spark, data_dir, poll_id)
    b = F.lit(base) if base is not None else _most_quoted(q, ["base_asset"])["base_asset"]
    return _with_count(q.where(F.col("base_asset") == b), QUOTE_VIEW)


def quotes_by_quote(spark: SparkSession, data_dir: str, quote: str | None = None,
                    poll_id: int | None = None) -> DataFrame:
    """One poll's distinct quotes for a quote asset, with their count (default: the most used quote)."""
    q = _poll_quotes(spark, data_dir, poll_id)
    c = F.lit(quote) if quote is not None else _most_quoted(q, ["quote_asset"])["quote_asset"]
    return _with_count(q.where(F.col("quote_asset") == c), QUOTE_VIEW)


def quotes_by_pair(spark: SparkSession, data_dir: str, base: str | None = None, quote: str | None = None,
                   poll_id: int | None = None) -> DataFrame:
    """One poll's distinct quotes for one pair, with their count.

    A side that is not given is that of the most quoted pair among those with the other side.
    """
    q = _poll_quotes(spark, data_dir, poll_id)
    for side, value in (("base_asset", base), ("quote_asset", quote)):
        if value is not None:
            q = q.where(F.col(side) == F.lit(value))
    if base is None or quote is None:
        top = _most_quoted(q, ["base_asset", "quote_asset"])
        q = q.where((F.col("base_asset") == top["base_asset"]) & (F.col("quote_asset") == top["quote_asset"]))
    return _with_count(q, ["exchange_id", "price", "updated_at"])


def exchange_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polls, pairs and quotes per exchange, flagging unlisted quoters and silent listed ones."""
    return M.exchange_coverage(tables.quotes(spark, data_dir), tables.exchanges(spark, data_dir))


def stored_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair rows as the ingestion job stores them: valid messages, first arrival per key."""
    return feed.stored_matrix(tables.messages(spark, data_dir))


def latest_quote(spark: SparkSession, data_dir: str, quote_asset: str = "USDT") -> DataFrame:
    """Newest stored pair row per base asset against USDT, however old."""
    return M.latest_rows(stored_matrix(spark, data_dir), quote_asset)


def seed_exchanges(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Fill the stored exchange dimension from the exchange list only when it is absent or empty.

    The stored column is ``market`` (the exchange id).  When the target already
    holds rows nothing is written, so running the job twice equals running it once.
    """
    from marketpulse import session
    from marketpulse.sources import sinks

    target = target or session.fresh_dir(spark, "exchanges")
    schema = "market string"
    has_rows = sinks.path_exists(spark, target) and not spark.read.schema(schema).parquet(target).isEmpty()
    if not has_rows:
        sinks.append_table(tables.exchanges(spark, data_dir).select(F.col("exchange_id").alias("market")), target)
    return spark.read.schema(schema).parquet(target)


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-step trades on one exchange, in every poll, that end with more of the starting asset; fees are left out."""
    return routes.gaining_loops(tables.quotes(spark, data_dir), tables.exchanges(spark, data_dir))


def conversion_rates(spark: SparkSession, data_dir: str, target: str = "USDT") -> DataFrame:
    """What every polled asset brings in ``target``, through other assets where no exchange trades the two directly."""
    return routes.conversion_rates(tables.quotes(spark, data_dir), tables.exchanges(spark, data_dir), target)
