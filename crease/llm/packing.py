"""Packs documents into sequences of one length by concatenating and cutting.

All documents are laid end to end and cut every `length` ids, so only the very
last sequence is short. Two passes do this without a shuffle:

1. Every task encodes its documents once, stores the ids, and notes where each
   document begins among the ids of that task.
2. A running sum over the tasks' totals (one row a task) turns those places into
   offsets in the whole stream. An offset says which sequence an id falls into,
   so every document is cut on its own.

A sequence whose pieces come from two tasks is marked `boundary`: its pieces
must be brought together, while every other sequence lies within one task.

A null text is an empty document, which still has its end id. Repeated rows are
packed as often as they occur. An empty table gives no pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.shared_files import stored
from crease.llm.token_ids import encoded_batches, id_type
from crease.llm.workers import with_package

SEQUENCE_LENGTH = 4096
ROWS = 2000

ENCODED = "part int, doc_id long, begin long, n_tokens long, ids binary"
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, boundary boolean, ids binary"
)


def encode_documents(docs: DataFrame, folder: str, vocabulary: str) -> DataFrame:
    """Store the ids of `docs` (doc_id, text) under `folder`, with each one's place in its task."""
    size = id_type(vocabulary).itemsize

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, begin, rows = TaskContext.get().partitionId(), 0, []

        def batch() -> pa.RecordBatch:
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            return pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "begin", "n_tokens", "ids"])

        for doc_id, ids in encoded_batches(batches, vocabulary):
            rows.append((part, doc_id, begin, len(ids) // size, ids))
            begin += len(ids) // size
            if len(rows) == ROWS:
                yield batch()
                rows = []
        if rows:
            yield batch()

    docs.select("doc_id", "text").transform(with_package).mapInArrow(encode, ENCODED).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.schema(ENCODED).parquet(folder)


def cut(encoded: DataFrame, dtype: np.dtype, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces of the encoded documents, each in its place of its sequence."""
    # One row a task that encoded documents: the window sees nothing larger. Stored, so that
    # Spark knows how small it is and leaves the ids where they are.
    totals = encoded.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    places = stored(totals.select("part", "tokens", before.alias("before")), "places")
    placed = encoded.join(places, "part").select(
        "doc_id", "n_tokens", "ids", (F.col("before") + F.col("begin")).alias("at"), "before",
        (F.col("before") + F.col("tokens")).alias("after"),
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, n, ids, at, before, after in zip(*(c.to_pylist() for c in batch.columns)):
                stops = [at, *range(at // length * length + length, at + n, length), at + n]
                for a, b in zip(stops, stops[1:]):
                    own = ids[(a - at) * dtype.itemsize : (b - at) * dtype.itemsize]
                    crc = zlib.crc32(np.frombuffer(own, dtype).astype("<u4").tobytes())
                    window = a // length
                    shared = window * length < before or (window + 1) * length > after
                    rows.append((doc_id, a - at, b - a, crc, n, window, a % length, shared, own))
            kinds = [pa.int64()] * 7 + [pa.bool_(), pa.binary()]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] or [pa.array([], kind) for kind in kinds]
            yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in PIECES.split(", ")])

    return placed.transform(with_package).mapInArrow(pieces, PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """Whole sequences from their pieces: (sequence_id, ids, document ids, where each piece begins)."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("own")).select(
        "sequence_id",
        F.aggregate("own", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"),
        F.col("own.doc_id").alias("doc_ids"),
        F.col("own.offset").alias("offsets"),
    )


def pack(docs: DataFrame, folder: str, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode `docs` into `folder` and return the pieces of the packed sequences."""
    return cut(encode_documents(docs, folder, vocabulary), id_type(vocabulary), length)
