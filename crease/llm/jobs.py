"""Ready-to-run jobs: each applies one operator to a whole table of a data folder.

Every function takes (spark, data_dir), where data_dir holds `documents`,
`pages`, `benchmark` and `labels` as Parquet. Token ids come from the vocabulary
file in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm import (
    centroids, decontamination, language_id, line_quality, packing, personal_data, phrases, secret_scan, sequence_files, sharding,
    simhash, toxicity, web_archive,
)
from crease.llm.token_ids import default_vocabulary
from crease.session import fresh_dir

# Of the remainders of crc32(doc_id) by FOLDS, this one is held out from training.
FOLDS, HELD_OUT = 4, 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def token_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as sequence files and report each one's place and checksum as read back."""
    folder = fresh_dir(spark, "token-sequences")
    sequence_files.write_sequences(_table(spark, data_dir, "documents"), folder, default_vocabulary())
    return sequence_files.read_digests(spark, folder)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and checksum of the basic spans, and all spans."""
    found = personal_data.find_spans(_table(spark, data_dir, "documents").select("doc_id", "text"))
    rank = lambda s: F.array_position(F.array(*map(F.lit, personal_data.KINDS)), s["kind"])
    ordered = F.transform(
        F.array_sort(F.transform(F.concat("base", "added"), lambda s: F.struct(rank(s).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))),
        lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")),
    )
    return found.select(
        "doc_id", *[_count(F.col("base"), kind) for kind in personal_data.KINDS],
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(ordered).alias("spans"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 ids; one row for each piece."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), fresh_dir(spark, "packing"), default_vocabulary())
    return pieces.drop("ids")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component it is linked into."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the line-first rules keep it."""
    measured = line_quality.measure(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return measured.select("row.doc_id", *[c for c in line_quality.MEASURES if c != "clean_text"])


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold of each, in order of URL and time."""
    runs = web_archive.write_archives(_table(spark, data_dir, "pages"), fresh_dir(spark, "archive"))
    return web_archive.read_captures(web_archive.capture_history(runs))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in passages of the benchmark, and of which items."""
    found = decontamination.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["begin"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, from models of the documents that are not held out."""
    docs = _table(spark, data_dir, "documents")
    rows = docs.select("doc_id", _held_out().alias("held_out"), "text")
    return language_id.identify(rows, docs.where(~_held_out()).select("text", "lang"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels that are not held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs.where(~_held_out()), _table(spark, data_dir, "labels").select("doc_id", "toxic"))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, in 16 shards of near-equal bytes."""
    placed = sharding.shard(sharding.records(_table(spark, data_dir, "documents")))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts and checksum of the spans in known formats, and all spans."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    rank = lambda s: F.array_position(F.array(*map(F.lit, secret_scan.KINDS)), s["kind"])
    keyed = F.transform(F.concat("base", "added"), lambda s: F.struct(s["start"].alias("start"), rank(s).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    every = F.array_sort(keyed)
    return found.select(
        "doc_id", *[_count(F.col("base"), kind) for kind in secret_scan.KINDS[:3]],
        F.sha2(_joined(F.col("base")), 256).alias("base_sha256"), _joined(every).alias("spans"),
    )


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language of the documents."""
    return phrases.collocations(_table(spark, data_dir, "documents").select("text", "lang"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every usable vector after five rounds of k-means with 40 clusters."""
    placed = centroids.cluster(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    return placed.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
