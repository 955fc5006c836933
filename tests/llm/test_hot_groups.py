"""Groups that hold most of the rows: nodes with very many links, texts with very many copies."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from crease.llm import sharding, simhash
from crease.session import shared_dir


def test_components_with_a_hot_node(spark):
    shared_dir(spark)
    r = random.Random(5)
    star = [(i, 7) for i in range(100, 3100)]
    path = [(i + 1, i) for i in range(5000, 5040)]
    ring = [(i, r.randrange(9000, i)) for i in range(9001, 9300)]
    joined = [(3100, 3099), (3100, 50)]  # the star's smallest node is 7, reached through 3099
    edges = spark.createDataFrame([*star, *path, *ring, *joined], "node long, low long")
    got = {r["node"]: r["low"] for r in simhash.components(edges).collect()}
    expected = {n: 7 for n in [*range(100, 3101), 50]} | {n: 5000 for n in range(5001, 5041)} | {n: 9000 for n in range(9001, 9300)}
    assert got == expected


def test_ranges_are_split_until_none_is_overfull(spark):
    # Nine tenths of the rows have one key, and some of those are equal in id as well.
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 10 > 0, 5).otherwise(F.xxhash64("id")).alias("key"), F.greatest("id", F.lit(500)).alias("doc_id"), F.lit(10).cast("long").alias("size")
    ).checkpoint()
    chosen = sharding.splitters(rows, 200_000, 100)
    sizes = rows.groupBy(sharding._range_of(chosen).alias("range")).agg(F.sum("size").alias("bytes"), F.countDistinct("key", "doc_id").alias("kinds"))
    assert sizes.where(F.col("bytes") > sharding.OVERFULL * 2000).where("kinds > 1").count() <= 1
    assert len(chosen) < 1000
