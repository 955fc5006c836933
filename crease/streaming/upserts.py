"""Apply uploaded match files to the match table as they arrive.

Each micro-batch of upload lines is parsed (headers of files seen in earlier
batches are kept, so a file split across batches still parses; lines that
arrive before their header wait until it comes). The batch's outputs
(parsed rows for the upload log, malformed lines for the quarantine, header
lines and waiting lines) go into a fresh attempt folder and are committed
together (see `crease.plans.attempts`), so a batch re-run after a failure
neither skips nor reapplies a file, and nothing is overwritten.

The current match table is the stored table merged with the committed log:
an id takes its latest uploaded row by (uploaded_at, line_id), whatever
order the files were processed in. Commits are atomic appends, so the table
is readable between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crease.operators.cleaning import clean_matches, distinct_matches
from crease.plans import attempts
from crease.plans.ingest import merge_match_uploads, parsed_match_uploads
from crease.schema import MATCH_COLUMNS, UPLOAD_SCHEMA, UPLOADED_MATCH_SCHEMA
from crease.sources.uploads import MATCH_FILES
from crease.streaming.feed import read_upload_stream

UPLOAD_DDL = "line_id long, file_name string, line_no int, line string, uploaded_at timestamp"
QUARANTINE_DDL = (
    "line_id long, file_name string, line_no int, uploaded_at timestamp, line string, reason string"
)


def start_match_upserts(spark: SparkSession, source: str, state_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start applying match files from the upload drop at `source`."""
    stream = read_upload_stream(spark, source, max_files_per_trigger).where(
        F.col("file_name").contains(MATCH_FILES.marker)
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # Headers of earlier batches, for files whose lines continue here.
        known = attempts.read_committed(session, state_dir, "headers", UPLOAD_DDL)
        earlier = known.join(batch.select("file_name").distinct(), "file_name", "left_semi")
        # Lines that came before their header wait until a batch brings it;
        # they are parsed once, in that batch.
        headers_now = batch.where(F.col("line_no") == 1).select("file_name")
        waiting_before = attempts.read_committed(session, state_dir, "pending", UPLOAD_DDL)
        released = waiting_before.join(headers_now, "file_name", "left_semi")
        lines = batch.unionByName(earlier).unionByName(released).dropDuplicates(["line_id"])
        rows, rejects = parsed_match_uploads(lines)
        no_header = F.col("reason") == F.lit("no header line")
        attempt = attempts.new_attempt()

        def out(name: str) -> str:
            return attempts.attempt_path(state_dir, name, batch_id, attempt)

        batch.where(F.col("line_no") == 1).write.parquet(out("headers"))
        rows.select(UPLOADED_MATCH_SCHEMA.fieldNames()).write.parquet(out("log"))
        rejects.where(no_header).select(*UPLOAD_SCHEMA.fieldNames()).write.parquet(out("pending"))
        rejects.where(~no_header).write.parquet(out("quarantine"))
        attempts.commit(session, state_dir, batch_id, attempt)

    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _upload_log(spark: SparkSession, state_dir: str) -> tuple[DataFrame, int | None]:
    """Uploaded rows of every committed batch (latest snapshot plus later batches), and the last batch."""
    last = attempts.latest_step(spark, state_dir)
    snapshots = f"{state_dir}/snapshots"
    covered = attempts.latest_step(spark, snapshots)
    log = attempts.read_committed(spark, state_dir, "log", UPLOADED_MATCH_SCHEMA, after_step=covered, upto_step=last)
    if covered is not None:
        log = spark.read.parquet(attempts.latest_committed_path(spark, snapshots, "log")).unionByName(log)
    return log, last


def current_match_table(spark: SparkSession, matches: DataFrame, state_dir: str) -> DataFrame:
    """The stored match table with every committed upload applied."""
    if attempts.committed(spark, state_dir) is None:
        return clean_matches(distinct_matches(matches)).select(*MATCH_COLUMNS)
    log, _ = _upload_log(spark, state_dir)
    return merge_match_uploads(matches, log).select(*MATCH_COLUMNS)


def compact_match_uploads(spark: SparkSession, state_dir: str) -> None:
    """Keep only the latest uploaded row per id in a new snapshot of the log.

    The merge only ever uses the latest upload of an id, so the snapshot
    gives the same table while later reads skip every older upload.
    """
    log, last = _upload_log(spark, state_dir)
    if last is None:
        return
    log = log.where(F.col("id").isNotNull())
    latest = log.groupBy("id").agg(
        F.max_by(F.struct(*log.columns), F.struct("uploaded_at", "line_id")).alias("_row")
    ).select("_row.*")
    snapshots = f"{state_dir}/snapshots"
    attempt = attempts.new_attempt()
    latest.write.parquet(attempts.attempt_path(snapshots, "log", last, attempt))
    attempts.commit(spark, snapshots, last, attempt)


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Malformed upload lines of every committed batch, with the reason."""
    return attempts.read_committed(spark, state_dir, "quarantine", QUARANTINE_DDL)


def waiting_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    """Lines set aside until their file's header arrives (released ones included)."""
    return attempts.read_committed(spark, state_dir, "pending", UPLOAD_DDL)
