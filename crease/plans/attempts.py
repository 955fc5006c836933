"""Write-once outputs with commit records, for jobs that may be re-run.

A step that can run again (a re-run micro-batch after a failure, a new
version of a table, a model fit) writes its output into a fresh attempt
folder that nothing else uses, then appends one row to a commit table
beside it. Readers take, per step, the committed attempt with the largest
name. A failed attempt is never read, and a completed re-run never counts
twice, so no output folder ever has to be deleted or overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

COMMITS = "_commits"


def new_attempt() -> str:
    """A fresh attempt name; the letter prefix keeps it a string on discovery."""
    return "a" + uuid.uuid4().hex


def attempt_path(root: str, name: str, step: int, attempt: str) -> str:
    return f"{root}/{name}/step={step}/attempt={attempt}"


def commit(spark: SparkSession, root: str, step: int, attempt: str) -> None:
    """Record that `attempt` completed `step`; written after its outputs."""
    spark.createDataFrame([(int(step), attempt)], "step long, attempt string").coalesce(1).write.mode(
        "append"
    ).parquet(f"{root}/{COMMITS}")


def _read(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame | None:
    """The Parquet folder at `path`, or None if there is none; any other failure is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """One row per committed step with its chosen attempt, or None if none."""
    commits = _read(spark, f"{root}/{COMMITS}", "step long, attempt string")
    if commits is None:
        return None
    return commits.groupBy("step").agg(F.max("attempt").alias("attempt"))


def read_committed(spark: SparkSession, root: str, name: str, schema: str | StructType, after_step: int | None = None,
                   upto_step: int | None = None) -> DataFrame:
    """The outputs `name` of every committed step (chosen attempts only).

    With `after_step` / `upto_step`, only steps above / up to those numbers
    are read, so a reader can pin the steps it covers while others commit.
    """
    empty = spark.createDataFrame([], schema)
    chosen = committed(spark, root)
    if chosen is None:
        return empty
    if after_step is not None:
        chosen = chosen.where(F.col("step") > F.lit(int(after_step)))
    if upto_step is not None:
        chosen = chosen.where(F.col("step") <= F.lit(int(upto_step)))
    data = _read(spark, f"{root}/{name}", StructType([*empty.schema]).add("step", "long").add("attempt", "string"))
    if data is None:
        return empty
    return data.join(chosen, ["step", "attempt"], "left_semi").drop("step", "attempt")


def latest_committed_path(spark: SparkSession, root: str, name: str) -> str | None:
    """The folder of `name` written by the latest committed step, or None."""
    chosen = committed(spark, root)
    if chosen is None:
        return None
    row = chosen.orderBy(F.desc("step")).first()
    return None if row is None else attempt_path(root, name, row["step"], row["attempt"])


def latest_step(spark: SparkSession, root: str) -> int | None:
    chosen = committed(spark, root)
    if chosen is None:
        return None
    row = chosen.agg(F.max("step")).first()
    return None if row is None else row[0]
