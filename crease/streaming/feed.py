"""Structured Streaming over the ball-by-ball feed and the upload drop.

Replays: the feed re-sends exact copies of rows, sometimes long after the
original and across restarts. Every batch therefore stores a digest of each row
that it counted, and drops rows whose digest an earlier batch has stored. A copy
shares its original's match_id, and digests are stored sorted by it, so a batch only
reads those near the matches that it touches (see `touched`), however old these are.
Nothing is kept in the stream's own state.

Running totals: each micro-batch's new rows are reduced to partial
aggregates that `foreachBatch` writes into a fresh attempt folder for that
batch, then commits (see `crease.plans.attempts`). The current totals are
the fold of the committed partials, one attempt per batch. This is
exactly-once (a batch re-run after a failure writes a new attempt, and only
one attempt per batch is read), it keeps distinct counts exact (partials
keep the (player, match) grain), and the fold reads partials, far fewer rows
than the feed. `compact_running_total` merges everything committed into a
snapshot at the same grain, and all digests into one sorted run; readers then take
the latest snapshot plus what later batches wrote, so reads stay cheap however long
the stream runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.functions.expr import count_when, cricket_overs, is_bowler_wicket, is_legal, non_empty, sum_long
from crease.functions.parts import dealt, parts_for
from crease.operators.cleaning import clean_deliveries, match_seasons
from crease.plans import attempts
from crease.schema import DELIVERY_FEED_COLUMNS, DELIVERY_FEED_SCHEMA, UPLOAD_SCHEMA
from crease.session import shared_dir

SEEN = "match_id long, row_digest binary"
DIGEST_BYTES = 16
SLICES = 64
FED_EACH = 500_000  # balls that one task sorts by season


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file; file streams read folders or patterns."""
    return path[:-1] + "[" + path[-1] + "]"


def read_delivery_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ball-by-ball feed as a stream of Parquet files (a folder or a glob)."""
    reader = spark.readStream.schema(DELIVERY_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_upload_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def touched(batch: DataFrame, slices: int = SLICES) -> Column:
    """A condition on match_id that holds for every match of `batch` and for few others.

    The span of its ids is cut into equal slices, and each slice with a match gives the
    range between its first and last. A batch with one old and one new match thus
    gives two single ids, not all that lie between. Parquet skips what is in no range.
    """
    first, last = batch.agg(F.min("match_id"), F.max("match_id")).first()
    if first is None:
        return F.lit(False)
    width = (last - first) // slices + 1
    per_slice = batch.groupBy(F.floor((F.col("match_id") - first) / width)).agg(F.min("match_id").alias("low"), F.max("match_id").alias("high"))
    ranges = per_slice.where("low is not null").collect()  # at most `slices` rows
    return reduce(or_, [F.col("match_id").between(r["low"], r["high"]) for r in ranges])


def _seen(spark: SparkSession, state_dir: str, upto: int | None) -> DataFrame | None:
    """The stored digests of all batches up to number `upto`, or None if no batch has stored any."""
    if attempts.committed(spark, state_dir) is None:
        return None
    snapshots = f"{state_dir}/snapshots"
    covered = attempts.latest_step(spark, snapshots)
    rows = attempts.read_committed(spark, state_dir, "seen", SEEN, after_step=covered, upto_step=upto)
    if covered is not None:
        rows = spark.read.schema(SEEN).parquet(attempts.latest_committed_path(spark, snapshots, "seen")).unionByName(rows)
    return rows


def _write_digests(rows: DataFrame, path: str) -> None:
    rows.select("match_id", "row_digest").repartitionByRange("match_id").sortWithinPartitions("match_id").write.parquet(path)


def with_digest(batch: DataFrame, *kept: str) -> DataFrame:
    """The columns `kept` of `batch`, and as row_digest a digest of each whole row."""
    columns = [c for c in DELIVERY_FEED_COLUMNS if c in batch.columns]
    # Microseconds as a number: the JSON form of a timestamp is shorter than the timestamp.
    exact = [F.unix_micros(c).alias(c) if c == "received_at" else F.col(c) for c in columns]
    digest = F.substring(F.unhex(F.sha2(F.to_json(F.struct(*exact)), 256)), 1, DIGEST_BYTES)
    return batch.select(*kept, digest.alias("row_digest"))


def new_rows(batch: DataFrame, state_dir: str, batch_id: int) -> DataFrame:
    """The distinct rows of `batch` that no batch before `batch_id` has counted, with their row_digest.

    Rows that come with a row_digest (see `with_digest`) need no other columns than match_id and those wanted.
    """
    if "row_digest" not in batch.columns:
        batch = with_digest(batch, *batch.columns)
    rows = dealt(batch, "match_id").dropDuplicates(["match_id", "row_digest"])
    seen = _seen(batch.sparkSession, state_dir, batch_id - 1)
    if seen is None:
        return rows
    return rows.join(seen.where(touched(batch)).select("row_digest"), "row_digest", "left_anti")


@dataclass(frozen=True)
class RunningTotal:
    """A total kept from a stream: per-batch partials and their fold.

    `merge` combines partials into fewer rows of the same grain and schema
    (used to compact many batches into one snapshot); `fold` turns rows of
    that grain into the totals. `columns` are the feed's columns that `partial` uses.
    """

    partial: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame]
    partial_schema: str
    columns: tuple[str, ...]


def start_running_total(stream: DataFrame, total: RunningTotal, state_dir: str, checkpoint_dir: str,
                        available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping `total` over `stream`; partials go to state_dir.

    Every pass over a batch reads its files again, with all their columns. So one pass
    keeps what the total needs, and the rest works on that.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = attempts.new_attempt()
        balls = with_digest(batch, *total.columns).persist()
        rows = new_rows(balls, state_dir, batch_id).persist()
        total.partial(rows).write.parquet(attempts.attempt_path(state_dir, "partials", batch_id, attempt))
        balls.unpersist()
        _write_digests(rows, attempts.attempt_path(state_dir, "seen", batch_id, attempt))
        attempts.commit(batch.sparkSession, state_dir, batch_id, attempt)
        rows.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _current_rows(spark: SparkSession, total: RunningTotal, state_dir: str) -> tuple[DataFrame, int | None]:
    """Rows at the partial grain covering every committed batch, and the last batch."""
    # Pin the batches covered before reading anything, so batches that
    # commit meanwhile are neither missed by the bound nor read twice.
    last = attempts.latest_step(spark, state_dir)
    snapshots = f"{state_dir}/snapshots"
    covered = attempts.latest_step(spark, snapshots)
    rows = attempts.read_committed(
        spark, state_dir, "partials", total.partial_schema, after_step=covered, upto_step=last
    )
    if covered is not None:
        snapshot = spark.read.parquet(attempts.latest_committed_path(spark, snapshots, "rows"))
        rows = snapshot.unionByName(rows)
    return rows, last


def read_running_total(spark: SparkSession, total: RunningTotal, state_dir: str) -> DataFrame:
    """The current totals: the latest snapshot plus the partials of later batches."""
    rows, _ = _current_rows(spark, total, state_dir)
    return total.fold(rows)


def compact_running_total(spark: SparkSession, total: RunningTotal, state_dir: str) -> None:
    """Merge everything committed so far into one snapshot: the totals, and the digests of the rows counted.

    Readers then read the snapshot and only what later batches wrote,
    so reading stays cheap however many batches have run. The snapshot is a
    new committed attempt; nothing already written is changed.
    """
    rows, last = _current_rows(spark, total, state_dir)
    if last is None:
        return
    snapshots = f"{state_dir}/snapshots"
    attempt = attempts.new_attempt()
    total.merge(rows).write.parquet(attempts.attempt_path(snapshots, "rows", last, attempt))
    _write_digests(_seen(spark, state_dir, last), attempts.attempt_path(snapshots, "seen", last, attempt))
    attempts.commit(spark, snapshots, last, attempt)


# Live innings score -------------------------------------------------------------

def _innings_partial(batch: DataFrame) -> DataFrame:
    return batch.groupBy("match_id", "inning").agg(
        sum_long("total_runs").alias("runs"),
        count_when(non_empty("player_dismissed")).alias("wickets"),
        count_when(is_legal()).alias("legal_balls"),
        sum_long("extra_runs").alias("extras"),
        F.max("received_at").alias("last_received_at"),
    )


def _innings_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("match_id", "inning").agg(
        sum_long("runs").alias("runs"),
        sum_long("wickets").alias("wickets"),
        sum_long("legal_balls").alias("legal_balls"),
        sum_long("extras").alias("extras"),
        F.max("last_received_at").alias("last_received_at"),
    )


def _innings_fold(partials: DataFrame) -> DataFrame:
    agg = _innings_merge(partials)
    return agg.select(
        "match_id", "inning", "runs", "wickets", "legal_balls",
        cricket_overs("legal_balls").alias("overs"), "extras", "last_received_at",
    )


LIVE_INNINGS = RunningTotal(
    _innings_partial,
    _innings_merge,
    _innings_fold,
    "match_id long, inning int, runs long, wickets long, legal_balls long, extras long, last_received_at timestamp",
    ("match_id", "inning", "total_runs", "player_dismissed", "wide_runs", "noball_runs", "extra_runs", "received_at"),
)


# Career batting and bowling totals ------------------------------------------------

def _batting_partial(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("batsman").isNotNull()).groupBy("batsman", "match_id").agg(
        sum_long("batsman_runs").alias("runs"),
        count_when(F.col("wide_runs") == 0).alias("balls_faced"),
        count_when(F.col("batsman_runs") == 4).alias("fours"),
        count_when(F.col("batsman_runs") == 6).alias("sixes"),
    )


def _batting_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("batsman", "match_id").agg(
        *[sum_long(c).alias(c) for c in ("runs", "balls_faced", "fours", "sixes")]
    )


def _batting_fold(partials: DataFrame) -> DataFrame:
    per_match = _batting_merge(partials)
    return per_match.groupBy("batsman").agg(
        *[sum_long(c).alias(c) for c in ("runs", "balls_faced", "fours", "sixes")],
        F.count(F.lit(1)).alias("innings"),
    )


BATTING_TOTALS = RunningTotal(
    _batting_partial,
    _batting_merge,
    _batting_fold,
    "batsman string, match_id long, runs long, balls_faced long, fours long, sixes long",
    ("match_id", "batsman", "batsman_runs", "wide_runs"),
)


def _bowling_partial(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("bowler").isNotNull()).groupBy("bowler", "match_id").agg(
        count_when(is_legal()).alias("legal_balls"),
        sum_long("total_runs").alias("runs_conceded"),
        count_when(is_bowler_wicket()).alias("wickets"),
    )


def _bowling_merge(partials: DataFrame) -> DataFrame:
    return partials.groupBy("bowler", "match_id").agg(
        *[sum_long(c).alias(c) for c in ("legal_balls", "runs_conceded", "wickets")]
    )


def _bowling_fold(partials: DataFrame) -> DataFrame:
    per_match = _bowling_merge(partials)
    return per_match.groupBy("bowler").agg(
        *[sum_long(c).alias(c) for c in ("legal_balls", "runs_conceded", "wickets")],
        F.count(F.lit(1)).alias("matches"),
    )


BOWLING_TOTALS = RunningTotal(
    _bowling_partial,
    _bowling_merge,
    _bowling_fold,
    "bowler string, match_id long, legal_balls long, runs_conceded long, wickets long",
    ("match_id", "bowler", "total_runs", "wide_runs", "noball_runs", "dismissal_kind"),
)


def keep_running_total(spark: SparkSession, source: str, total: RunningTotal, work_dir: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> DataFrame:
    """Consume the feed at `source` into `total` and return the current totals.

    work_dir keeps the checkpoint and partials; calling again with the same
    work_dir resumes where the last run stopped and counts nothing twice.
    """
    stream = read_delivery_stream(spark, source, max_files_per_trigger)
    query = start_running_total(stream, total, f"{work_dir}/state", f"{work_dir}/checkpoint", available_now)
    if available_now:
        query.awaitTermination()
    return read_running_total(spark, total, f"{work_dir}/state")


# Feed into season partitions ------------------------------------------------------

def start_delivery_feed(spark: SparkSession, source: str, matches: DataFrame, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Clean each fed row, attach its season, append to season partitions.

    Every input row is written once, replays included. The file sink's
    commit log and the checkpoint make a restart resume exactly where the
    last committed batch ended. The match table is a static lookup joined
    to each micro-batch (one row per id, so no row is multiplied).

    The lookup is reduced to one row per id once, at start, and kept in the
    shared folder, so no batch re-reads the match table. Matches added while
    the stream runs get a NULL season until the next start, which reads the
    match table again.

    A task sorts its balls by season to write them. The balls waiting at the start
    decide how many tasks share them, so that none sorts more as the feed grows.
    """
    stream = clean_deliveries(read_delivery_stream(spark, source, max_files_per_trigger))
    parts = parts_for(spark.read.schema(DELIVERY_FEED_SCHEMA).parquet(source).count(), FED_EACH)
    shared_dir(spark)
    seasons = match_seasons(matches).withColumnRenamed("id", "_id").checkpoint(eager=True)
    # Hashing the few matches of a part spares sorting its balls once more.
    fed = stream.join(seasons.hint("shuffle_hash"), stream["match_id"] == seasons["_id"], "left").select(*DELIVERY_FEED_COLUMNS, "season")
    if parts > 1:  # after the join, for which Spark may choose another number
        fed = fed.repartition(parts, "match_id")
    writer = (
        fed.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("season")
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(table_dir)


def read_delivery_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The fed table; only files of committed batches are visible."""
    return spark.read.parquet(table_dir).select(*DELIVERY_FEED_COLUMNS, "season")


# Reference SQL (DuckDB dialect): what each stream holds once it has consumed
# the whole table, stated as batch queries (replays counted once).

_DISTINCT_ROWS = "(SELECT DISTINCT * FROM deliveries)"

LIVE_INNINGS_SCORES_SQL = f"""
WITH a AS (
  SELECT match_id, inning, COALESCE(SUM(total_runs), 0)::BIGINT AS runs,
         COUNT(*) FILTER (WHERE player_dismissed IS NOT NULL AND player_dismissed <> '') AS wickets,
         COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS legal_balls,
         COALESCE(SUM(extra_runs), 0)::BIGINT AS extras, MAX(received_at) AS last_received_at
  FROM {_DISTINCT_ROWS} GROUP BY 1, 2)
SELECT match_id, inning, runs, wickets, legal_balls,
       (legal_balls // 6)::VARCHAR || '.' || (legal_balls % 6)::VARCHAR AS overs, extras, last_received_at
FROM a
"""

STREAMING_BATTING_TOTALS_SQL = f"""
SELECT batsman, COALESCE(SUM(batsman_runs), 0)::BIGINT AS runs, COUNT(*) FILTER (WHERE wide_runs = 0) AS balls_faced,
       COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes,
       COUNT(DISTINCT match_id) AS innings
FROM {_DISTINCT_ROWS} WHERE batsman IS NOT NULL GROUP BY 1
"""

STREAMING_BOWLING_TOTALS_SQL = f"""
SELECT bowler, COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS legal_balls,
       COALESCE(SUM(total_runs), 0)::BIGINT AS runs_conceded,
       COUNT(*) FILTER (WHERE dismissal_kind IN ('caught', 'bowled', 'lbw', 'caught and bowled', 'stumped', 'hit wicket')) AS wickets,
       COUNT(DISTINCT match_id) AS matches
FROM {_DISTINCT_ROWS} WHERE bowler IS NOT NULL GROUP BY 1
"""

SEASONED_DELIVERIES_SQL = """
WITH s AS (SELECT id, ANY_VALUE(season) AS season FROM match_info GROUP BY id)
SELECT d.match_id, d.inning, d.batting_team, d.bowling_team, d."over", d.ball, d.batsman, d.non_striker, d.bowler,
       d.is_super_over, d.wide_runs, d.bye_runs, d.legbye_runs, d.noball_runs, d.penalty_runs, d.batsman_runs,
       d.extra_runs, d.total_runs, COALESCE(d.player_dismissed, '') AS player_dismissed,
       COALESCE(d.dismissal_kind, '') AS dismissal_kind, COALESCE(d.fielder, '') AS fielder, d.received_at, s.season
FROM deliveries d LEFT JOIN s ON d.match_id = s.id
"""

REFERENCE_SQL = {
    "live_innings_scores": LIVE_INNINGS_SCORES_SQL,
    "streaming_batting_totals": STREAMING_BATTING_TOTALS_SQL,
    "streaming_bowling_totals": STREAMING_BOWLING_TOTALS_SQL,
    "stream_delivery_feed": SEASONED_DELIVERIES_SQL,
    "clean_and_store_tables": SEASONED_DELIVERIES_SQL,
}
