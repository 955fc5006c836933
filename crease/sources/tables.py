"""Readers for the match, ball-by-ball, fixture and upload tables.

Columns are bound by name and cast to the declared schema, so a file with
extra or reordered columns reads the same, and a missing required column fails
before any job starts. Parquet scans keep predicate pushdown and column
pruning: the casts are no-ops when the stored types already match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.schema import (
    DELIVERY_FEED_SCHEMA,
    DELIVERY_REQUIRED,
    FIXTURE_SCHEMA,
    MATCH_REQUIRED,
    MATCH_SCHEMA,
    UPLOAD_SCHEMA,
)


class MissingColumnError(ValueError):
    """A table lacks a column that the queries need."""


def conform(df: DataFrame, schema: T.StructType, required: list[str], table: str,
            renames: dict[str, str] | None = None) -> DataFrame:
    """Select `schema`'s columns by name, cast to its types.

    `renames` maps an alternative input name to a schema name and is applied
    only when the schema name is absent. Required columns must be present;
    optional ones that are absent become NULL.
    """
    present = set(df.columns)
    for alt, name in (renames or {}).items():
        if name not in present and alt in present:
            df = df.withColumnRenamed(alt, name)
            present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(f"`{field.name}`")
            if df.schema[field.name].dataType != field.dataType:
                c = c.cast(field.dataType)
            cols.append(c.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """match_info as stored: one row per match, exact repeats possible."""
    return conform(spark.read.parquet(path), MATCH_SCHEMA, MATCH_REQUIRED, "match_info")


def read_deliveries(spark: SparkSession, path: str) -> DataFrame:
    """The ball-by-ball table, one row per delivery as the feed sent it."""
    return conform(spark.read.parquet(path), DELIVERY_FEED_SCHEMA, DELIVERY_REQUIRED, "deliveries",
                   renames={"id": "match_id"})


def read_fixtures(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), FIXTURE_SCHEMA, ["fixture_id", "team1", "team2"],
                   "upcoming_fixtures")


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    return conform(spark.read.parquet(path), UPLOAD_SCHEMA,
                   ["line_id", "file_name", "line_no", "line", "uploaded_at"], "csv_uploads")


class StoredTables:
    """The cleaned tables written by `clean_and_store_tables`.

    `deliveries` carries each ball's season and is laid out in season
    folders, so season filters on it prune whole folders at the scan.
    """

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark = spark
        self.store_dir = store_dir.rstrip("/")

    @property
    def matches(self) -> DataFrame:
        return read_matches(self.spark, f"{self.store_dir}/matches")

    @property
    def deliveries(self) -> DataFrame:
        schema = T.StructType(DELIVERY_FEED_SCHEMA.fields + [T.StructField("season", T.IntegerType())])
        df = self.spark.read.parquet(f"{self.store_dir}/deliveries")
        return conform(df, schema, DELIVERY_REQUIRED + ["season"], "deliveries")


class Tables:
    """Lazy handles on the tables of one data folder (`<dir>/<name>.parquet`)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    @property
    def matches(self) -> DataFrame:
        return read_matches(self.spark, self.path("match_info"))

    @property
    def deliveries(self) -> DataFrame:
        return read_deliveries(self.spark, self.path("deliveries"))

    @property
    def fixtures(self) -> DataFrame:
        return read_fixtures(self.spark, self.path("upcoming_fixtures"))

    @property
    def uploads(self) -> DataFrame:
        return read_uploads(self.spark, self.path("csv_uploads"))
