"""Streams resume after a stop without losing or doubling rows.

The feed is cut into several Parquet files in stored order. Part of them is
consumed, the stream stops, the rest arrive, and a second run resumes from
the same checkpoint. Replays that straddle two files must still count once.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import duckdb_over, rows_of_duckdb, rows_of_spark
from crease.schema import DELIVERY_FEED_SCHEMA
from crease.sources.tables import Tables
from crease.streaming import feed

PIECES = 4


def write_pieces(df, order_col, folder, pieces=PIECES):
    """Cut df into `pieces` files by position in stored order."""
    n = df.count()
    numbered = df.withColumn("_pos", F.monotonically_increasing_id())
    numbered = numbered.withColumn("_rank", F.percent_rank().over(Window.orderBy("_pos")))
    paths = []
    for k in range(pieces):
        part = numbered.where((F.col("_rank") >= k / pieces) & ((F.col("_rank") < (k + 1) / pieces) | F.lit(k == pieces - 1)))
        path = f"{folder}/piece-{k}"
        part.drop("_pos", "_rank").coalesce(1).write.parquet(path)
        paths.append(path)
    assert n > 0
    return paths


def move_in(spark, piece_dir, source_dir, k):
    spark.read.parquet(piece_dir).coalesce(1).write.parquet(f"{source_dir}/batch-{k}")


@pytest.fixture(scope="module")
def feed_pieces(spark, sf001, tmp_path_factory):
    root = tmp_path_factory.mktemp("feed")
    deliveries = Tables(spark, sf001).deliveries
    return write_pieces(deliveries, "_pos", str(root / "pieces"))


@pytest.mark.parametrize(
    "total,sql",
    [
        (feed.LIVE_INNINGS, feed.LIVE_INNINGS_SCORES_SQL),
        (feed.BATTING_TOTALS, feed.STREAMING_BATTING_TOTALS_SQL),
        (feed.BOWLING_TOTALS, feed.STREAMING_BOWLING_TOTALS_SQL),
    ],
    ids=["innings", "batting", "bowling"],
)
def test_running_totals_survive_a_restart(spark, sf001, feed_pieces, tmp_path, total, sql):
    source = str(tmp_path / "source")
    work = str(tmp_path / "work")
    for k in range(2):
        move_in(spark, feed_pieces[k], source, k)
    first = feed.keep_running_total(spark, f"{source}/*", total, work, max_files_per_trigger=1)
    assert first.count() > 0
    for k in range(2, PIECES):
        move_in(spark, feed_pieces[k], source, k)
    final = feed.keep_running_total(spark, f"{source}/*", total, work, max_files_per_trigger=1)
    names, expected = rows_of_duckdb(duckdb_over(sf001), sql)
    assert rows_of_spark(final.select(*names)) == expected
    # A third run with nothing new changes nothing.
    again = feed.keep_running_total(spark, f"{source}/*", total, work, max_files_per_trigger=1)
    assert rows_of_spark(again.select(*names)) == expected
    # Compacting into a snapshot changes no total, before or after more batches.
    feed.compact_running_total(spark, total, f"{work}/state")
    assert rows_of_spark(feed.read_running_total(spark, total, f"{work}/state").select(*names)) == expected


def test_compaction_between_batches_counts_everything_once(spark, sf001, feed_pieces, tmp_path):
    source = str(tmp_path / "source")
    work = str(tmp_path / "work")
    for k in range(PIECES):
        move_in(spark, feed_pieces[k], source, k)
        feed.keep_running_total(spark, f"{source}/*", feed.BATTING_TOTALS, work, max_files_per_trigger=1)
        if k % 2 == 0:
            feed.compact_running_total(spark, feed.BATTING_TOTALS, f"{work}/state")
    final = feed.read_running_total(spark, feed.BATTING_TOTALS, f"{work}/state")
    names, expected = rows_of_duckdb(duckdb_over(sf001), feed.STREAMING_BATTING_TOTALS_SQL)
    assert rows_of_spark(final.select(*names)) == expected


def test_feed_appends_every_row_once_across_restarts(spark, sf001, feed_pieces, tmp_path):
    t = Tables(spark, sf001)
    source = str(tmp_path / "source")
    table = str(tmp_path / "table")
    check = str(tmp_path / "checkpoint")
    move_in(spark, feed_pieces[0], source, 0)
    feed.start_delivery_feed(spark, f"{source}/*", t.matches, table, check, max_files_per_trigger=1).awaitTermination()
    for k in range(1, PIECES):
        move_in(spark, feed_pieces[k], source, k)
    feed.start_delivery_feed(spark, f"{source}/*", t.matches, table, check, max_files_per_trigger=1).awaitTermination()
    got = feed.read_delivery_table(spark, table)
    names, expected = rows_of_duckdb(duckdb_over(sf001), feed.SEASONED_DELIVERIES_SQL)
    assert rows_of_spark(got.select(*names)) == expected


def test_feed_uses_matches_added_before_a_restart(spark, sf001, feed_pieces, tmp_path):
    t = Tables(spark, sf001)
    source = str(tmp_path / "source")
    lookup = str(tmp_path / "matches")
    table = str(tmp_path / "table")
    check = str(tmp_path / "checkpoint")
    # The match table starts empty; its rows arrive after the first batch.
    t.matches.limit(0).write.parquet(f"{lookup}/part-0")
    move_in(spark, feed_pieces[0], source, 0)
    def live():
        return spark.read.schema(t.matches.schema).option("recursiveFileLookup", "true").parquet(lookup)

    feed.start_delivery_feed(spark, f"{source}/*", live(), table, check, max_files_per_trigger=1).awaitTermination()
    t.matches.write.parquet(f"{lookup}/part-1")
    move_in(spark, feed_pieces[1], source, 1)
    feed.start_delivery_feed(spark, f"{source}/*", live(), table, check, max_files_per_trigger=1).awaitTermination()
    got = feed.read_delivery_table(spark, table)
    first = spark.read.parquet(feed_pieces[0]).count()
    second = spark.read.parquet(feed_pieces[1]).count()
    assert got.count() == first + second
    # The first piece met an empty lookup; the second met the full one.
    assert got.where(F.col("season").isNull()).count() >= first
    assert got.where(F.col("season").isNotNull()).count() > 0


def test_replay_long_after_its_original_counts_once(spark, tmp_path):
    """A copy that a later run delivers, after a restart, changes no total."""
    rows = [(1, 1, ball, f"batter {ball % 2}", "bowler", 4, ball) for ball in range(1, 7)]
    names = ["match_id", "inning", "ball", "batsman", "bowler", "total_runs", "over"]
    from crease.schema import DELIVERY_FEED_SCHEMA

    def deliver(name, part):
        full = [tuple(dict(zip(names, r)).get(f.name, "" if f.dataType.simpleString() == "string" else None) for f in DELIVERY_FEED_SCHEMA) for r in part]
        spark.createDataFrame(full, DELIVERY_FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed/{name}")

    def score():
        total = feed.keep_running_total(spark, f"{tmp_path}/feed/*", feed.LIVE_INNINGS, f"{tmp_path}/work")
        return [r["runs"] for r in total.collect()]

    deliver("a", rows[:4])
    assert score() == [16]
    deliver("b", rows[2:] + rows[5:])
    assert score() == [24]


def test_a_batch_reads_only_digests_near_its_matches(spark):
    matches = lambda ids: spark.createDataFrame([(i,) for i in ids], "match_id long")
    stored = matches(range(0, 100_000, 10))
    for ids in ([50, 99_990], [70], [10, 20, 30, 50_000], range(0, 100_000, 500)):
        read = {r[0] for r in stored.where(feed.touched(matches(ids))).collect()}
        assert set(ids) <= read and (len(ids) > 4 or len(read) <= len(ids) + 1)
    assert stored.where(feed.touched(matches([]))).isEmpty()


def test_replays_of_compacted_batches_count_once(spark, sf001, feed_pieces, tmp_path):
    source, work = str(tmp_path / "source"), str(tmp_path / "work")
    keep = lambda: feed.keep_running_total(spark, f"{source}/*", feed.LIVE_INNINGS, work, max_files_per_trigger=1)
    move_in(spark, feed_pieces[0], source, 0)
    before = rows_of_spark(keep())
    feed.compact_running_total(spark, feed.LIVE_INNINGS, f"{work}/state")
    move_in(spark, feed_pieces[0], source, 1)  # the whole first piece again
    assert rows_of_spark(keep()) == before


def test_waiting_balls_are_shared_by_tasks(spark, sf001, tmp_path, monkeypatch):
    t = Tables(spark, sf001)
    t.deliveries.coalesce(1).write.parquet(f"{tmp_path}/source")
    monkeypatch.setattr(feed, "FED_EACH", 10_000)
    feed.start_delivery_feed(spark, f"{tmp_path}/source", t.matches, f"{tmp_path}/table", f"{tmp_path}/checkpoint").awaitTermination()
    table = feed.read_delivery_table(spark, f"{tmp_path}/table")
    assert table.count() == t.deliveries.count()
    assert table.select(F.regexp_extract(F.input_file_name(), "part-([0-9]+)", 1)).distinct().count() == 7


def deliver_balls(spark, path, balls):
    """Store `balls`, dicts of columns; columns left out are NULL."""
    rows = [tuple(ball.get(c) for c in DELIVERY_FEED_SCHEMA.names) for ball in balls]
    spark.createDataFrame(rows, DELIVERY_FEED_SCHEMA).coalesce(1).write.parquet(path)


def test_each_batch_is_read_once(spark, tmp_path):
    balls = [{"match_id": n // 10, "ball": n, "total_runs": 1} for n in range(60)]
    deliver_balls(spark, f"{tmp_path}/feed/a", balls[:40])
    deliver_balls(spark, f"{tmp_path}/feed/b", balls[30:])
    read = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def counted(ball):
        read.add(1)
        return ball

    stream = feed.read_delivery_stream(spark, f"{tmp_path}/feed/*", 1).withColumn("ball", counted("ball"))
    feed.start_running_total(stream, feed.LIVE_INNINGS, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
    assert read.value == 40 + 30
    assert feed.read_running_total(spark, feed.LIVE_INNINGS, f"{tmp_path}/state").agg(F.sum("runs")).first()[0] == 60


@pytest.mark.parametrize("total", [feed.LIVE_INNINGS, feed.BATTING_TOTALS, feed.BOWLING_TOTALS], ids=["innings", "batting", "bowling"])
def test_rows_with_missing_values_count_once(spark, tmp_path, total):
    ball = {"match_id": 1, "inning": 1, "batsman": "A", "bowler": "B", "total_runs": 4, "batsman_runs": 4, "wide_runs": 0, "noball_runs": 0}
    without = [{k: v for k, v in ball.items() if k != gone} for gone in ball]
    # Rows that differ only in a column that no total uses are different balls.
    others = [ball | {"fielder": ""}, ball | {"fielder": "C"}, ball | {"batsman": ""}, {}]
    deliver_balls(spark, f"{tmp_path}/balls", 2 * [ball, *without, *others])
    got = feed.keep_running_total(spark, f"{tmp_path}/balls", total, f"{tmp_path}/work")
    distinct = spark.read.parquet(f"{tmp_path}/balls").distinct()
    assert rows_of_spark(got) == rows_of_spark(total.fold(total.partial(distinct)))
