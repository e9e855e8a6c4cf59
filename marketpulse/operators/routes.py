"""Trades in several steps over the graph of quoted pairs: loops that gain, and the way from any asset to one currency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketpulse.session import fresh_dir
from marketpulse.sources import sinks


def traded_pairs(quotes: DataFrame, exchanges: DataFrame, place: list[str]) -> DataFrame:
    """``x, y`` (``x`` before ``y``) with the best rates ``x_to_y`` and ``y_to_x`` for each ``place``, such as a poll and exchange.

    A quote of base b at r in quote asset q turns b into r q, and q into 1/r b.  Only finite prices above 0 on listed
    exchanges count.
    """
    r, ordered = F.col("price_unconverted"), F.col("base_asset") < F.col("quote_asset")
    usable = quotes.where((r > 0) & (r < float("inf")) & (F.col("base_asset") != F.col("quote_asset")))
    listed = usable.join(exchanges.select("exchange_id"), "exchange_id", "left_semi")
    return listed.groupBy(*place, F.least("base_asset", "quote_asset").alias("x"), F.greatest("base_asset", "quote_asset").alias("y")).agg(
        F.max(F.when(ordered, r).otherwise(1 / r)).alias("x_to_y"), F.max(F.when(ordered, 1 / r).otherwise(r)).alias("y_to_x"))


def _loop(assets: list[str], gain: Column) -> Column:
    """The loop through three columns, turned so that it begins with the first code by alphabet."""
    a, b, c = map(F.col, assets)
    first = F.least(a, b, c)
    turned = F.when(first == a, F.array(a, b, c)).when(first == b, F.array(b, c, a)).otherwise(F.array(c, a, b))
    return F.struct(turned.alias("codes"), ((gain - 1) * 100).alias("gain_pct"))


def gaining_loops(quotes: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Three-step trades within a poll and exchange that end with more than they began with.

    Each triangle of pairs is found from its asset with the fewest partners: pairs point from the rarer asset to the other, two
    that leave one asset meet, and the third closes them.  So an asset that trades with all others doesn't bring all
    its partners together.
    """
    place = ["poll_id", "exchange_id"]
    pairs = traded_pairs(quotes, exchanges, place)
    partners = (pairs.select(*place, F.explode(F.array("x", "y")).alias("asset")).groupBy(*place, "asset").agg(F.count("*").alias("n")))
    counted = (pairs.join(partners.select(*place, F.col("asset").alias("x"), F.col("n").alias("nx")), [*place, "x"])
               .join(partners.select(*place, F.col("asset").alias("y"), F.col("n").alias("ny")), [*place, "y"]))
    rarer = F.col("nx") <= F.col("ny")
    pointed = counted.select(*place, F.when(rarer, F.col("x")).otherwise(F.col("y")).alias("a"), F.when(rarer, F.col("y")).otherwise(F.col("x")).alias("b"),
                             F.when(rarer, F.col("x_to_y")).otherwise(F.col("y_to_x")).alias("a_to_b"),
                             F.when(rarer, F.col("y_to_x")).otherwise(F.col("x_to_y")).alias("b_to_a"))
    other = pointed.select(*place, "a", F.col("b").alias("c"), F.col("a_to_b").alias("a_to_c"), F.col("b_to_a").alias("c_to_a"))
    closing = pairs.select(*place, F.col("x").alias("b"), F.col("y").alias("c"), F.col("x_to_y").alias("b_to_c"), F.col("y_to_x").alias("c_to_b"))
    triangles = pointed.join(other, [*place, "a"]).where("b < c").join(closing, [*place, "b", "c"])
    loops = F.array(_loop(["a", "b", "c"], F.col("a_to_b") * F.col("b_to_c") * F.col("c_to_a")),
                    _loop(["a", "c", "b"], F.col("a_to_c") * F.col("c_to_b") * F.col("b_to_a")))
    found = triangles.select(*place, F.explode(loops).alias("loop")).where("loop.gain_pct > 0")
    return found.select(*place, *[F.col("loop.codes")[i].alias(f"asset_{i + 1}") for i in range(3)], "loop.gain_pct")


def conversion_rates(quotes: DataFrame, exchanges: DataFrame, target: str) -> DataFrame:
    """``poll_id, asset_id, n_steps, rate, route``: what a unit of each asset brings in ``target`` by the fewest trades.

    Starting from the target, each round adds the assets one step further away, with their best rate.  Of equal rates the first
    route by alphabet counts.  Where the target can't be reached the last three are null.
    """
    spark = quotes.sparkSession
    folder = fresh_dir(spark, "conversion-rates")
    pairs = traded_pairs(quotes, exchanges, ["poll_id"])
    steps = pairs.select("poll_id", F.explode(F.array(
        F.struct(F.col("x").alias("asset_id"), F.col("y").alias("to"), F.col("x_to_y").alias("step")),
        F.struct(F.col("y").alias("asset_id"), F.col("x").alias("to"), F.col("y_to_x").alias("step")))).alias("s")).select("poll_id", "s.*")
    steps = spark.read.parquet(sinks.write_table(steps, f"{folder}/steps"))
    reached = last = steps.where(F.col("asset_id") == target).select(
        "poll_id", "asset_id", F.lit(0).alias("n_steps"), F.lit(1.0).alias("rate"), F.array("asset_id").alias("route")).distinct()
    n = 0
    while n == 0 or not last.isEmpty():
        n += 1
        onward = last.select("poll_id", F.col("asset_id").alias("to"), "rate", "route")
        ways = (steps.join(reached.select("poll_id", "asset_id"), ["poll_id", "asset_id"], "left_anti").join(onward, ["poll_id", "to"])
                .select("poll_id", "asset_id", (F.col("step") * F.col("rate")).alias("rate"), F.concat(F.array("asset_id"), "route").alias("route")))
        best = ways.groupBy("poll_id", "asset_id").agg(F.min(F.struct((-F.col("rate")).alias("r"), "route")).alias("w"))
        found = best.select("poll_id", "asset_id", F.lit(n).alias("n_steps"), (-F.col("w.r")).alias("rate"), "w.route")
        last = spark.read.schema(reached.schema).parquet(sinks.write_table(found, f"{folder}/step-{n}"))
        reached = reached.unionByName(last)
    assets = steps.where(F.col("asset_id") != target).select("poll_id", "asset_id").distinct()
    return assets.join(reached, ["poll_id", "asset_id"], "left")
