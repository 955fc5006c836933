"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. All but the
last return the columns of `documents`. `run` writes every stage's result as
Parquet to the session's shared folder, and the next one reads it from there, so
a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.llm import decontamination, line_quality, packing, personal_data, simhash
from crease.llm.shared_files import stored
from crease.llm.token_ids import default_vocabulary
from crease.session import fresh_dir


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out lines of page furniture, and documents that are junk or lose too much by it."""
    return line_quality.clean(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out documents that contain passages of the benchmark."""
    return decontamination.without_benchmarks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def personal_details(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind."""
    return personal_data.redact(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences; a row for each piece, with its ids."""
    return packing.pack(docs, fresh_dir(spark, "packing"), default_vocabulary())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("personal data", personal_details),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` of `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
