"""Keyed scans that stay parallel when one key holds a large share of the rows.

A window ``partitionBy(key).orderBy(...)`` puts a whole key in one task.  When
one small aggregate shows that every key fits in one chunk, the helpers use
that plain window; otherwise they cut each key's ordered rows into contiguous chunks of an order column,
compute inside each ``(key, chunk)`` with ordinary windows, and carry what a
chunk needs from the chunks before it through a small per-chunk summary table.
The summary has one row per non-empty chunk, so its windows are cheap even for
the hottest key, and the row side is shuffled once on ``(key, chunk)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

# Rows per chunk when the caller does not say; small data stays in one chunk.
DEFAULT_ROWS_PER_CHUNK = 4_000_000


def largest_key_rows(df: DataFrame, keys: Sequence[str]) -> int:
    """Rows of the largest key (all rows when there is no key), from one small aggregate job.

    Counts combine map-side, so only one row per key and task is shuffled.
    """
    if not keys:
        return int(df.count())
    top = df.groupBy(*keys).count().agg(F.max("count").alias("m")).first()["m"]
    return int(top or 0)


def fits_one_chunk(df: DataFrame, keys: Sequence[str], rows_per_chunk: int) -> bool:
    """True when no key holds more than ``rows_per_chunk`` rows, so a plain keyed window is safe."""
    return largest_key_rows(df, keys) <= rows_per_chunk


def chunk_width(df: DataFrame, order_value: Column, rows_per_chunk: int) -> int:
    """Width of ``order_value`` ranges that hold about ``rows_per_chunk`` rows on average.

    One small aggregate job (min, max and count of one column) returns a single
    number to the driver.  A literal width keeps every use of the chunked rows
    the same plan, so Spark can reuse their shuffle.
    """
    span = (F.max(order_value).cast("double") - F.min(order_value).cast("double") + F.lit(1.0))
    width = F.greatest(F.lit(1.0), F.ceil(F.try_divide(span * F.lit(float(rows_per_chunk)), F.count(F.lit(1)))))
    value = df.agg(width.cast("long").alias("w")).first()["w"]
    return int(value) if value is not None else 1


def with_chunk(df: DataFrame, order_value: Column, rows_per_chunk: int) -> DataFrame:
    """Add ``_chunk``: the contiguous range of ``order_value`` a row falls in."""
    width = chunk_width(df, order_value, rows_per_chunk)
    return df.withColumn(CHUNK, F.floor(order_value.cast("double") / F.lit(float(width))).cast("long"))


def _join_on(keys: Sequence[str], left: DataFrame, right: DataFrame) -> Column:
    cond = left[CHUNK] == right[CHUNK]
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def previous_row(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: Column,
                 order_value: Column, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                 out: str = "prev") -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same key in ``order_cols`` order.

    ``out`` is null only for a key's first row, so ``value`` should be a struct
    when its fields may be null.  ``order_value`` is a numeric column that grows
    with ``order_cols`` (for example the first order column itself); it decides
    the chunks.  ``order_cols`` must order a key's rows uniquely.
    """
    if fits_one_chunk(df, keys, rows_per_chunk):
        w = Window.partitionBy(*keys).orderBy(*order_cols)
        return df.withColumn(out, F.lag(value).over(w))
    chunked = with_chunk(df, order_value, rows_per_chunk).withColumn("_v", value)
    w = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
    local = chunked.withColumn("_local_prev", F.lag("_v").over(w)).withColumn(
        "_first", F.row_number().over(w) == 1)
    order_struct = F.struct(*[F.col(c) for c in order_cols])
    summary = chunked.groupBy(*keys, CHUNK).agg(F.max_by("_v", order_struct).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy(CHUNK)
    carry = summary.select(*[F.col(k).alias(k) for k in keys], F.col(CHUNK),
                           F.lag("_last").over(ws).alias("_carry"))
    joined = local.join(carry, _join_on(keys, local, carry), "left")
    result = joined.select(
        *[local[c] for c in df.columns],
        F.when(local["_first"], carry["_carry"]).otherwise(local["_local_prev"]).alias(out),
    )
    return result


def running_sum(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value: Column,
                order_value: Column, rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK,
                out: str = "running") -> DataFrame:
    """Add ``out``: the sum of non-null ``value`` over the key's rows up to and including this one."""
    if fits_one_chunk(df, keys, rows_per_chunk):
        w = (Window.partitionBy(*keys).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        return df.withColumn(out, F.coalesce(F.sum(value).over(w), F.lit(0.0)))
    chunked = with_chunk(df, order_value, rows_per_chunk).withColumn("_v", value)
    w = (Window.partitionBy(*keys, CHUNK).orderBy(*order_cols)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = chunked.withColumn("_local", F.coalesce(F.sum("_v").over(w), F.lit(0.0)))
    summary = chunked.groupBy(*keys, CHUNK).agg(F.coalesce(F.sum("_v"), F.lit(0.0)).alias("_total"))
    ws = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*[F.col(k) for k in keys], F.col(CHUNK),
                           F.coalesce(F.sum("_total").over(ws), F.lit(0.0)).alias("_carry"))
    joined = local.join(carry, _join_on(keys, local, carry), "left")
    return joined.select(*[local[c] for c in df.columns],
                         (F.coalesce(carry["_carry"], F.lit(0.0)) + local["_local"]).alias(out))


def carried_forward(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], values: Sequence[str], order_value: Column,
                    rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """``df`` with each column of ``values`` holding its last non-null value of the same key up to and including this row.

    ``keys`` and ``order_value``, which decides the chunks, must not be null.
    """
    chunked = with_chunk(df, order_value, rows_per_chunk)
    upto = Window.partitionBy(*keys, CHUNK).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = chunked.withColumns({v: F.last(v, ignorenulls=True).over(upto) for v in values})
    newest = [F.max_by(v, F.when(F.col(v).isNotNull(), F.struct(*order_cols))).alias(v) for v in values]
    before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = chunked.groupBy(*keys, CHUNK).agg(*newest).select(
        *keys, CHUNK, *[F.last(v, ignorenulls=True).over(before).alias(f"_carried_{v}") for v in values])
    filled = {v: F.coalesce(v, f"_carried_{v}") for v in values}
    return local.join(carry, [*keys, CHUNK]).select(*[filled.get(c, F.col(c)).alias(c) for c in df.columns])
