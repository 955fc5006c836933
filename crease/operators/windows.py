"""Per-key ordered windows that stay parallel when one key is huge.

A plain `Window.partitionBy(key).orderBy(t)` sends every row of a key to one
task. When one team or batter holds a large share of all rows, that task
holds the whole share. These helpers cut the order key into ranges
(`bucket = t div width`) and work in two levels:

1. a small table with one row per (key, range) carries what earlier ranges
   contribute: their totals, or their last few rows;
2. the row-level window runs per (key, range), so a key's rows are spread
   over as many tasks as it has ranges.

Both levels give exactly what the plain window gives: sums are integers, and
the last rows of earlier ranges are carried over exactly. The order key must
be unique within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default range width of the order key. Ids are season-prefixed (the season
# times 10^10 plus a running number), so a range is at most ~one million
# consecutive ids of one season.
DEFAULT_BUCKET_WIDTH = 1 << 20

BUCKET = "_range"


def _bucket(order_col: str, width: int | None) -> Column:
    w = int(width or DEFAULT_BUCKET_WIDTH)
    return F.floor(F.col(order_col) / F.lit(w)).cast("long")


def trailing_window(df: DataFrame, keys: list[str], order_col: str, value_col: str, size: int,
                    bucket_width: int | None = None) -> DataFrame:
    """Mean and count of `value_col` over this row and up to size-1 earlier rows.

    Adds `window_avg` (double) and `n_in_window` (long) to every row of df,
    ordering each key's rows by `order_col`.

    Rows are ranked inside their (key, range). The last size-1 rows of each
    range form a small carry table; a row near the start of its range adds
    the last few carried rows of the ranges before it to its own in-range
    window. The carry table joins the ranked rows on (key, range), which they
    are already partitioned by, so only the small side moves.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    back = size - 1
    own_frame = Window.partitionBy(*keys, BUCKET).orderBy(order_col).rowsBetween(-back, 0)
    ranked = df.withColumn(BUCKET, _bucket(order_col, bucket_width)).withColumns(
        {
            "_pos": F.row_number().over(Window.partitionBy(*keys, BUCKET).orderBy(order_col)),
            "_n": F.count(F.lit(1)).over(Window.partitionBy(*keys, BUCKET)),
            "_own_sum": F.sum(F.col(value_col).cast("double")).over(own_frame),
            "_own_cnt": F.count(F.col(value_col)).over(own_frame),
        }
    )
    if back == 0:
        out = ranked.withColumns({"window_avg": F.col("_own_sum") / F.col("_own_cnt"), "n_in_window": F.col("_own_cnt")})
        return out.drop(BUCKET, "_pos", "_n", "_own_sum", "_own_cnt")
    item = F.struct(F.col(order_col).alias("t"), F.col(value_col).cast("double").alias("v"))
    # Last `back` rows of each (key, range), as one small array per range.
    tails = (
        ranked.where(F.col("_pos") > F.col("_n") - F.lit(back))
        .groupBy(*keys, BUCKET)
        .agg(F.collect_list(item).alias("_tail"))
    )
    # Rows carried into a range: the last `back` rows of the ranges before
    # it. Each earlier range holds at least one row, so `back` ranges suffice.
    earlier = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(-back, -1)
    gathered = F.array_sort(F.flatten(F.collect_list("_tail").over(earlier)))
    carry = tails.select(
        *keys, BUCKET,
        F.slice(gathered, F.greatest(F.size(gathered) - F.lit(back - 1), F.lit(1)), F.lit(back)).alias("_carry"),
    )
    joined = ranked.join(carry, [*keys, BUCKET], "left")
    # A row at position p takes the last (back - p + 1) carried rows, if any.
    carried = F.coalesce(F.col("_carry"), F.array())
    need = F.greatest(F.lit(back + 1) - F.col("_pos"), F.lit(0))
    take = F.least(need, F.size(carried))
    used = F.slice(carried, F.greatest(F.size(carried) - take + 1, F.lit(1)), take)
    carry_sum = F.aggregate(used, F.lit(0.0), lambda acc, x: acc + x["v"])
    count = F.col("_own_cnt") + F.size(used)
    out = joined.withColumns(
        {
            "window_avg": (F.col("_own_sum") + carry_sum) / count,
            "n_in_window": count.cast("long"),
        }
    )
    return out.drop(BUCKET, "_pos", "_n", "_own_sum", "_own_cnt", "_carry")


def exclusive_running_totals(df: DataFrame, keys: list[str], order_cols: list[str], values: list[str],
                             bucket_col: str | None = None, bucket_width: int | None = None,
                             prefix: str = "prior_") -> DataFrame:
    """Per key, the sums of `values` over rows strictly before each row.

    Adds `<prefix><value>` (long) for each value column. Rows are ordered by
    `order_cols`; ranges are cut on the first order column, or on
    `bucket_col` when given.
    """
    first = order_cols[0]
    b = df.withColumn(BUCKET, F.col(bucket_col).cast("long") if bucket_col else _bucket(first, bucket_width))
    totals = b.groupBy(*keys, BUCKET).agg(*[F.sum(v).cast("long").alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys,
        BUCKET,
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).cast("long").alias(f"_o_{v}") for v in values],
    )
    joined = b.join(offsets, [*keys, BUCKET])
    inside = Window.partitionBy(*keys, BUCKET).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    out = joined.withColumns(
        {
            f"{prefix}{v}": (F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(inside), F.lit(0))).cast("long")
            for v in values
        }
    )
    return out.drop(BUCKET, *[f"_o_{v}" for v in values])
