"""Shards of near-equal bytes from sampled splitters.

Records are ordered by (hash of the text, doc_id), so equal texts stand together,
and cut into shards of equal size:

1. A sample in which a record's chance grows with its size gives the splitters:
   its quantiles cut the key space into ranges of about equal bytes.
2. Every record goes to its range. A range that turns out overfull, as under a
   text with very many copies, is given splitters of its own, until none is.
3. Records of over a 64th of a shard, of which there can be few, are dealt out
   first, each to the emptiest shard. The others fill the room that is left:
   running sums over the ranges' totals, then inside each range, give each one's
   place by bytes, which names the shard, and by count, which gives the slot.

Sizes are UTF-8 bytes of the text plus one; a null text counts as empty. Null
ids sort first. Records that are equal in text and id are interchangeable.
An empty table gives no rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.shared_files import stored
from crease.llm.workers import with_package

SHARDS = 16
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 40
OVERFULL = 2.0
LARGE = 64  # a record over this part of a shard is placed on its own


def records(docs: DataFrame) -> DataFrame:
    """The key, size and checksum of each row of `docs` (doc_id, text)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.xxhash64(text).alias("key"), F.col("doc_id").cast("long"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
    )


def _sample(rows: DataFrame, per_byte: float, seed: int) -> pd.DataFrame:
    """Keys drawn with a chance of `per_byte` for each byte, the same on every run."""
    draw = F.shiftrightunsigned(F.xxhash64("key", "doc_id", F.lit(seed)), 11) / F.lit(float(1 << 53))
    return rows.where(draw < F.col("size") * per_byte).select("key", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id")).toPandas()


def _range_of(splitters: pd.DataFrame):
    """A function from (key, doc_id) to the number of splitters at or below it."""
    keys, ids = splitters["key"].to_numpy(np.int64), splitters["doc_id"].to_numpy(np.int64)

    @F.pandas_udf("int")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for key, doc_id in batches:
            key, doc_id = key.to_numpy(np.int64), doc_id.to_numpy(np.int64)
            low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
            tied = np.flatnonzero(low < high)
            for value in np.unique(key[tied]):  # at most one for each splitter
                own = tied[key[tied] == value]
                a, b = low[own[0]], high[own[0]]
                low[own] = a + np.searchsorted(ids[a:b], doc_id[own], "right")
            yield pd.Series(low.astype(np.int32))

    return place("key", F.coalesce("doc_id", F.lit(-(1 << 63))))


def splitters(rows: DataFrame, total: int, ranges: int, seed: int = 0) -> pd.DataFrame:
    """Keys that cut `rows` into ranges of at most about `OVERFULL` times the mean size."""
    per_range = total / ranges
    drawn = _sample(rows, ranges * SAMPLES_PER_RANGE / total, seed).sort_values(["key", "doc_id"])
    chosen = drawn.iloc[SAMPLES_PER_RANGE // 2 :: SAMPLES_PER_RANGE].drop_duplicates()
    for again in itertools.count(1):
        place = _range_of(chosen)
        sizes = rows.groupBy(place.alias("range")).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        overfull = sizes.where((F.col("bytes") > OVERFULL * per_range) & (F.col("n") > 1)).toPandas()
        if overfull.empty:
            return chosen
        inside = rows.where(place.isin([int(x) for x in overfull["range"]]))
        more = _sample(inside, 4 * SAMPLES_PER_RANGE / per_range, seed + again).sort_values(["key", "doc_id"])
        before = len(chosen)
        chosen = pd.concat([chosen, more.iloc[:: SAMPLES_PER_RANGE * 2]]).drop_duplicates().sort_values(["key", "doc_id"])
        if len(chosen) == before:  # nothing left to part: what fills these ranges is equal in text and id
            return chosen


def deal(sizes: list[int], shards: int) -> tuple[list[int], np.ndarray]:
    """The shard of each of `sizes`, largest first to the emptiest shard, and the shards' loads."""
    load, chosen = np.zeros(shards, np.int64), []
    for size in sizes:
        chosen.append(int(load.argmin()))
        load[chosen[-1]] += size
    return chosen, load


def shard(rows: DataFrame, shards: int = SHARDS) -> DataFrame:
    """`rows` (key, doc_id, size and more) with their shard and their slot in it."""
    rows = stored(rows, "records").transform(with_package)
    total = rows.agg(F.sum("size")).first()[0]
    columns = [F.col(c) for c in rows.columns]
    if not total:
        return rows.select(*columns, F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    limit = total / (shards * LARGE)
    # Fewer than shards * LARGE records can be over the limit.
    own = Window.orderBy(F.desc("size"), "key", "doc_id")
    large = stored(rows.where(F.col("size") > limit).withColumn("number", F.row_number().over(own)), "large-records")
    chosen, load = deal([r["size"] for r in large.select("size", "number").orderBy("number").collect()], shards)
    held = np.bincount(chosen, minlength=shards) if chosen else np.zeros(shards, int)
    places = F.array(*[F.lit(x) for x in chosen]) if chosen else F.array(F.lit(0))
    by_shard = Window.partitionBy("shard").orderBy("number")
    first = large.withColumn("shard", F.get(places, F.col("number") - 1)).select(
        *columns, "shard", (F.row_number().over(by_shard) - 1).cast("long").alias("slot")
    )

    small = rows.where(F.col("size") <= limit)
    left = int(total - load.sum())
    if not left:
        return first
    # Room in each shard up to the common level; a shard above it gets nothing more.
    room = np.maximum(total / shards - load, 0)
    ends = np.cumsum(room * left / room.sum())
    ranged = stored(small.withColumn("range", _range_of(splitters(small, left, shards * RANGES_PER_SHARD))), "ranges")
    # One row a range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = ranged.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).select(
        "range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("rows_before"),
    )
    inside = Window.partitionBy("range").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumns(
        {"bytes_here": F.coalesce(F.sum("size").over(inside), F.lit(0)), "rows_here": F.count(F.lit(1)).over(inside)}
    ).join(ahead, "range")
    middle = F.col("bytes_before") + F.col("bytes_here") + F.col("size") / 2
    passed = F.size(F.filter(F.array(*[F.lit(float(x)) for x in ends[:-1]]), lambda end: end <= middle)) if shards > 1 else F.lit(0)
    ranked = stored(placed.select(*columns, passed.alias("shard"), (F.col("rows_before") + F.col("rows_here")).alias("rank")), "ranked")
    # One row a shard.
    starts = ranked.groupBy("shard").agg(F.min("rank").alias("start"))
    slot = F.col("rank") - F.col("start") + F.get(F.array(*[F.lit(int(x)) for x in held]), F.col("shard"))
    return first.unionByName(ranked.join(F.broadcast(starts), "shard").select(*columns, "shard", slot.cast("long").alias("slot")))
