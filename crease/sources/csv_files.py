"""Read the two raw CSV files (matches, deliveries) and clean them.

Columns are read as text by header name and typed by the same rules as
uploaded files: empty, NA, None and NaN are NULL, integers may be written
'12.0', anything else in an integer column is NULL. A deliveries file keyed
by `id` is renamed to `match_id` when `match_id` is absent; a missing
required column fails before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crease.operators.cleaning import clean_deliveries, clean_matches
from crease.schema import DELIVERY_REQUIRED, DELIVERY_SCHEMA, MATCH_REQUIRED, MATCH_SCHEMA
from crease.sources.tables import MissingColumnError
from crease.sources.uploads import integer_value, text_value


def _typed(raw: DataFrame, schema: T.StructType, required: list[str], table: str,
           renames: dict[str, str] | None = None) -> DataFrame:
    df = raw
    for alt, name in (renames or {}).items():
        if name not in df.columns and alt in df.columns:
            df = df.withColumnRenamed(alt, name)
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    cols = []
    for f in schema.fields:
        if f.name not in df.columns:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
            continue
        v = text_value(F.col(f"`{f.name}`"))
        cols.append((v if isinstance(f.dataType, T.StringType) else integer_value(v).try_cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def _read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "\u0000")
        .option("escape", '"')  # a quote inside a quoted field is doubled
        .option("multiLine", "true")  # and such a field may hold line breaks
        .csv(path)
    )


def read_csv_tables(spark: SparkSession, matches_path: str, deliveries_path: str) -> tuple[DataFrame, DataFrame]:
    """(cleaned matches, cleaned deliveries) from one CSV file or folder each."""
    m = _typed(_read_text_csv(spark, matches_path), MATCH_SCHEMA, MATCH_REQUIRED, "matches")
    d = _typed(_read_text_csv(spark, deliveries_path), DELIVERY_SCHEMA, DELIVERY_REQUIRED, "deliveries",
               renames={"id": "match_id"})
    return clean_matches(m), clean_deliveries(d)
