"""Polled asset snapshots: typed scans, leaderboards, change feeds, backfill and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.functions import times
from marketpulse.functions.scans import DEFAULT_ROWS_PER_CHUNK, previous_row

SNAPSHOT_VIEW = ["poll_id", "asset_id", "name", "price", "updated_at"]


def scan_assets(snapshots: DataFrame) -> DataFrame:
    """Distinct snapshot rows with feed time text typed as UTC timestamps.

    ``created_at`` and ``updated_at`` become null when unreadable;
    ``updated_at_raw`` keeps the text and ``time_ok`` says whether it parsed.
    """
    s = snapshots.dropDuplicates()
    upd = times.parse_iso_utc("updated_at")
    return s.select(
        "poll_id", "polled_at", "asset_id", "name", "price", "volume_24h", "change_1h", "change_24h",
        "change_7d", "status", times.parse_iso_utc("created_at").alias("created_at"), upd.alias("updated_at"),
        F.col("updated_at").alias("updated_at_raw"), upd.isNotNull().alias("time_ok"),
    )


def normalize_timestamps(snapshots: DataFrame) -> DataFrame:
    """Every distinct time text of the feed with its UTC timestamp and canonical text."""
    texts = (snapshots.select(F.col("created_at").alias("raw"))
             .unionAll(snapshots.select(F.col("updated_at").alias("raw")))
             .where(F.col("raw").isNotNull()).dropDuplicates())
    ts = times.parse_iso_utc("raw")
    return texts.select("raw", ts.alias("ts"), F.when(ts.isNotNull(), times.canonical_text(ts)).alias("canonical"))


BOARDS = {
    "top_volume": ("volume_24h", False),
    "bottom_volume": ("volume_24h", True),
    "top_change_1h": ("change_1h", False),
    "bottom_change_1h": ("change_1h", True),
}


def _board_order(measure: str, ascending: bool):
    m = F.col(measure).asc() if ascending else F.col(measure).desc()
    return [m, F.col("asset_id").asc(), F.col("price").asc_nulls_last()]


def leaderboard(poll_rows: DataFrame, board: str, k: int = 5) -> DataFrame:
    """Top ``k`` distinct rows of one poll for a board; ``rank, asset_id, name, <measure>``.

    Ties by ``asset_id``, then price ascending with nulls last; null measures are left out.
    """
    measure, ascending = BOARDS[board]
    order = _board_order(measure, ascending)
    top = poll_rows.dropDuplicates().where(F.col(measure).isNotNull()).orderBy(*order).limit(k)
    # At most k rows reach this window.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "asset_id", "name", measure)


def leaderboard_long(poll_rows: DataFrame, k: int = 5) -> DataFrame:
    """All four boards of one poll in one table ``board, rank, asset_id, name, value``."""
    out = None
    for board, (measure, _) in BOARDS.items():
        part = leaderboard(poll_rows, board, k).select(
            F.lit(board).alias("board"), "rank", "asset_id", "name", F.col(measure).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def leaderboard_history(snapshots: DataFrame, k: int = 5) -> DataFrame:
    """The four boards for every poll at once.

    ``row_number() <= k`` per ``(poll_id)`` lets Spark keep only a per-task
    top-k before the shuffle (a window group limit).
    """
    s = snapshots.dropDuplicates()
    out = None
    for board, (measure, ascending) in BOARDS.items():
        w = Window.partitionBy("poll_id").orderBy(*_board_order(measure, ascending))
        part = (s.where(F.col(measure).isNotNull())
                .withColumn("rank", F.row_number().over(w).cast("int"))
                .where(F.col("rank") <= k)
                .select("poll_id", "polled_at", F.lit(board).alias("board"), "rank", "asset_id",
                        F.col(measure).alias("value")))
        out = part if out is None else out.unionByName(part)
    return out


def newest_record(snapshots: DataFrame) -> DataFrame:
    """Each asset's record from its greatest poll (a partial-then-final ``max_by``)."""
    cols = ["poll_id", "asset_id", "name", "price", "volume_24h", "change_1h", "change_24h", "change_7d",
            "status", "updated_at"]
    newest = F.max_by(F.struct(*cols), F.col("poll_id"))
    return snapshots.groupBy("asset_id").agg(newest.alias("r")).select(*[F.col(f"r.{c}").alias(c) for c in cols])


def changed_rows(rows: DataFrame, keys: list[str], order_cols: list[str], compare: str,
                 rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Rows whose ``compare`` value differs (null-safe) from the key's previous row; first rows pass."""
    prev = previous_row(rows, keys, order_cols, F.struct(F.col(compare).alias("v")), F.col(order_cols[0]),
                        rows_per_chunk, out="_prev")
    passes = F.col("_prev").isNull() | ~F.col("_prev.v").eqNullSafe(F.col(compare))
    return prev.where(passes).drop("_prev")


def changed_snapshots(snapshots: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per asset in poll order, the rows whose ``updated_at`` text differs from the previous row's."""
    s = snapshots.dropDuplicates().select(*SNAPSHOT_VIEW)
    return changed_rows(s, ["asset_id"], ["poll_id", "updated_at", "name", "price"], "updated_at",
                        rows_per_chunk).select(*SNAPSHOT_VIEW)


def backfill_ticks(scanned: DataFrame, mode: str = "plus") -> DataFrame:
    """A live tick plus estimated ticks 1 h and 24 h earlier from each priced, readable record.

    ``mode="plus"`` prices a past tick at ``price + change``; ``mode="percent"``
    at ``price / (1 + change / 100)``.  A derived tick whose change is null is
    not made.  One generator over a three-element array: a single scan.
    """
    if mode not in ("plus", "percent"):
        raise ValueError("mode must be 'plus' or 'percent'")
    base = scanned.where(F.col("price").isNotNull() & F.col("time_ok"))

    def past(change: str):
        c = F.col(change)
        if mode == "plus":
            return F.col("price") + c
        return F.try_divide(F.col("price"), F.lit(1.0) + c / 100.0)

    def tick(lag: int, price):
        return F.struct(F.lit(lag).alias("lag_hours"),
                        (F.col("updated_at") - F.make_dt_interval(F.lit(0), F.lit(lag))).alias("updated_at"),
                        price.alias("price"))

    ticks = F.array(
        tick(0, F.col("price")),
        F.when(F.col("change_1h").isNotNull(), tick(1, past("change_1h"))),
        F.when(F.col("change_24h").isNotNull(), tick(24, past("change_24h"))),
    )
    out = base.select("poll_id", "polled_at", "asset_id", "name", F.explode(F.filter(ticks, lambda t: t.isNotNull()
                                                                                   & t["price"].isNotNull()))
                      .alias("t"))
    return out.select("poll_id", "polled_at", "asset_id", "name", F.col("t.lag_hours").cast("int").alias("lag_hours"),
                      "t.updated_at", "t.price")


def snapshot_quality(snapshots: DataFrame, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """Per poll: rows, exact repeats, assets, unpriced rows, unreadable times, and assets gone since the previous poll."""
    s = snapshots.repartition("poll_id")
    grouped = s.groupBy(*snapshots.columns).agg(F.count(F.lit(1)).alias("_n"))
    bad_time = times.parse_iso_utc("updated_at").isNull()
    per_poll = grouped.groupBy("poll_id").agg(
        F.min("polled_at").alias("polled_at"),
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("_n_distinct"),
        F.countDistinct("asset_id").alias("n_assets"),
        F.sum(F.when(F.col("price").isNull(), F.col("_n")).otherwise(0)).alias("n_null_price"),
        F.sum(F.when(bad_time, F.col("_n")).otherwise(0)).alias("n_bad_time"),
    )
    present = snapshots.select("poll_id", "asset_id").dropDuplicates()
    polls = previous_row(per_poll.select("poll_id"), [], ["poll_id"], F.col("poll_id"), F.col("poll_id"),
                         rows_per_chunk, out="prev_poll")
    links = polls.where(F.col("prev_poll").isNotNull()).select(F.col("poll_id").alias("_cur"), "prev_poll")
    expected = (present.withColumnRenamed("poll_id", "prev_poll").join(links, "prev_poll")
                .select(F.col("_cur").alias("poll_id"), "asset_id"))
    missing = (expected.join(present, ["poll_id", "asset_id"], "left_anti")
               .groupBy("poll_id").agg(F.count(F.lit(1)).alias("n_missing")))
    out = per_poll.join(missing, "poll_id", "left")
    return out.select(
        "poll_id", "polled_at", "n_rows", (F.col("n_rows") - F.col("_n_distinct")).alias("n_repeats"),
        "n_assets", "n_null_price", "n_bad_time",
        F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing"),
    )
