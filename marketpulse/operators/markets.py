"""Exchange quotes: clean scans, the pair x exchange price matrix and what is derived from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.functions import prices as P

MATRIX_KEYS = ["poll_id", "base_asset", "quote_asset"]


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """Distinct quote rows with ``symbol_clean`` (trimmed, upper case) and ``symbol_ok``."""
    clean = F.upper(F.regexp_replace(F.col("symbol"), r"^\s+|\s+$", ""))
    expected = F.concat(F.col("base_asset"), F.lit("-"), F.col("quote_asset"))
    return (quotes.dropDuplicates()
            .withColumn("symbol_clean", clean)
            .withColumn("symbol_ok", F.coalesce(clean == expected, F.lit(False))))


def listed_ids(exchanges: DataFrame) -> Column:
    """Sorted array of listed exchange ids, as a lazily evaluated scalar subquery.

    Every matrix row carries one price per listed exchange, so the list is
    bounded by what a row holds; it is never brought to the driver.
    """
    return exchanges.agg(F.array_sort(F.collect_set("exchange_id")).alias("ids")).scalar()


def price_matrix(quotes: DataFrame, exchanges: DataFrame) -> DataFrame:
    """One row per ``(poll_id, base_asset, quote_asset)`` with the price on every listed exchange.

    Exact repeats count once.  ``updated_at`` is the newest quote time on any
    exchange, listed or not; ``prices`` maps every listed exchange to the sum of
    its non-null prices for the pair in the poll (several quotes are added), 0
    when it has none.  The quotes are shuffled once, on the pair key; the
    de-duplication and both aggregation levels reuse that partitioning.
    """
    listed = listed_ids(exchanges)
    q = quotes.repartition(*MATRIX_KEYS).dropDuplicates()
    per_exchange = (q.groupBy(*MATRIX_KEYS, "exchange_id")
                    .agg(F.max("updated_at").alias("u"), F.sum("price").alias("s"), F.count(F.lit(1)).alias("n"))
                    .withColumn("_is_listed", F.array_contains(listed, F.col("exchange_id"))))
    entry = F.when(F.col("_is_listed"),
                   F.struct(F.col("exchange_id").alias("key"), F.coalesce(F.col("s"), F.lit(0.0)).alias("value")))
    pairs = per_exchange.groupBy(*MATRIX_KEYS).agg(
        F.max("u").alias("updated_at"),
        F.sum("n").alias("n_quotes"),
        F.map_from_entries(F.collect_list(entry)).alias("sums"),
    )
    ids = F.col("_listed")
    filled = F.map_from_arrays(ids, F.transform(
        ids, lambda e: F.coalesce(F.try_element_at(F.col("sums"), e), F.lit(0.0))))
    return pairs.withColumn("_listed", listed).select(*MATRIX_KEYS, "updated_at", filled.alias("prices"), "n_quotes")


def best_exchange(matrix: DataFrame) -> DataFrame:
    """The listed exchange with the highest positive price per matrix row; ``("", 0)`` when none."""
    pos = P.positive_entries(F.col("prices"))
    best = P.best_price(pos)
    return matrix.select(
        *MATRIX_KEYS,
        F.coalesce(P.first_exchange_at(pos, best), F.lit("")).alias("best_exchange"),
        F.coalesce(best, F.lit(0.0)).alias("best_price"),
    )


def cross_exchange_spread(matrix: DataFrame) -> DataFrame:
    """How far apart the listed exchanges price each pair row (two or more positive prices)."""
    pos = P.positive_entries(F.col("prices"))
    low, high = P.low_price(pos), P.best_price(pos)
    out = matrix.select(
        *MATRIX_KEYS,
        F.size(pos).alias("n_venues"),
        P.first_exchange_at(pos, low).alias("low_exchange"),
        low.alias("low_price"),
        P.first_exchange_at(pos, high).alias("high_exchange"),
        high.alias("high_price"),
    )
    return (out.where(F.col("n_venues") >= 2)
            .withColumn("spread_pct", (F.col("high_price") - F.col("low_price")) * 100.0 / F.col("low_price")))


def exchange_prices(quotes: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Unconverted price of every distinct quote on a listed exchange, in long form."""
    q = quotes.dropDuplicates()
    return q.join(exchanges, "exchange_id").select(
        "poll_id", "exchange_id", "display_name", "base_asset", "quote_asset", "price_unconverted", "updated_at")


def price_columns(matrix: DataFrame, exchange_ids: list[str]) -> DataFrame:
    """Matrix rows with one ``<exchange>_price`` column per given exchange, 0 when it has no price.

    For consumers that want flat columns instead of the ``prices`` map.  Column
    names are fixed when the plan is built, so the exchanges are an explicit
    list (for example from configuration), not read from the data.
    """
    cols = [F.coalesce(F.try_element_at(F.col("prices"), F.lit(e)), F.lit(0.0)).alias(f"{e}_price")
            for e in exchange_ids]
    return matrix.select(*MATRIX_KEYS, "updated_at", *cols)


def invert_prices(matrix: DataFrame) -> DataFrame:
    """Reciprocal prices per matrix row, labels unchanged."""
    return matrix.select(*MATRIX_KEYS, "updated_at", P.inverted(F.col("prices")).alias("inverse_prices"))


def usd_quoted(matrix: DataFrame) -> DataFrame:
    """Matrix rows whose quote asset contains ``USD`` (case-sensitive)."""
    return matrix.where(F.col("quote_asset").contains("USD")).select(*MATRIX_KEYS, "updated_at", "prices")


def pair_rate(poll_matrix: DataFrame, requests: DataFrame) -> DataFrame:
    """Prices for requested ``(base, quote)`` pairs, from the reverse pair inverted when needed.

    ``requests`` has columns ``base`` and ``quote``; repeats count once.  Rows
    are labelled as requested.  Two equi-joins and an anti-join, all lazy.
    """
    req = requests.select("base", "quote").dropDuplicates()
    m = poll_matrix.select("base_asset", "quote_asset", "updated_at", "prices")
    direct = req.join(m, (req["base"] == m["base_asset"]) & (req["quote"] == m["quote_asset"]))
    direct = direct.select(F.col("base").alias("base_asset"), F.col("quote").alias("quote_asset"),
                           F.lit(False).alias("inverted"), "updated_at", "prices")
    missing = req.join(direct, (req["base"] == direct["base_asset"]) & (req["quote"] == direct["quote_asset"]),
                       "left_anti")
    rev = missing.join(m, (missing["base"] == m["quote_asset"]) & (missing["quote"] == m["base_asset"]))
    rev = rev.select(F.col("base").alias("base_asset"), F.col("quote").alias("quote_asset"),
                     F.lit(True).alias("inverted"), "updated_at", P.inverted(F.col("prices")).alias("prices"))
    return direct.unionByName(rev)


def exchange_coverage(quotes: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Per exchange: polls, pairs, quotes and priced quotes it sent, and whether it is listed."""
    q = quotes.dropDuplicates()
    stats = q.groupBy("exchange_id").agg(
        F.countDistinct("poll_id").alias("n_polls"),
        F.countDistinct("base_asset", "quote_asset").alias("n_pairs"),
        F.count(F.lit(1)).alias("n_quotes"),
        F.count(F.when(F.col("price") > 0, 1)).alias("n_priced"),
        F.max("updated_at").alias("last_updated_at"),
    )
    listed = exchanges.select("exchange_id", F.lit(True).alias("listed")).dropDuplicates(["exchange_id"])
    j = stats.join(listed, "exchange_id", "full_outer")
    zero = F.lit(0).cast("long")
    return j.select(
        "exchange_id",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("n_polls"), zero).alias("n_polls"),
        F.coalesce(F.col("n_pairs"), zero).alias("n_pairs"),
        F.coalesce(F.col("n_quotes"), zero).alias("n_quotes"),
        F.coalesce(F.col("n_priced"), zero).alias("n_priced"),
        "last_updated_at",
    )


def latest_rows(stored_matrix: DataFrame, quote_asset: str = "USDT") -> DataFrame:
    """Newest stored pair row per base asset against exactly ``quote_asset``, however old.

    A partial-then-final ``max_by`` aggregate, so a busy base asset is
    combined map-side instead of sorted in one task.
    """
    m = stored_matrix.where(F.col("quote_asset") == F.lit(quote_asset))
    newest = F.max_by(F.struct("seq", "updated_at", "prices"), F.struct(F.col("updated_at"), -F.col("seq")))
    return (m.groupBy("base_asset").agg(newest.alias("r"))
            .select("base_asset", "r.seq", "r.updated_at", "r.prices"))
