"""Token ids in Arrow files of equal-length sequences.

Documents are laid end to end in ascending `doc_id` order and cut into
sequences of one length. A file holds the sequences of one range of ids, as
record batches with two fixed-size-list columns:

    ids   fixed_size_list<uint16 or uint32>[length]
    mask  fixed_size_list<bool>[length]              false on the padding

Fixed sizes make every sequence's place in the file a multiplication, so a
training loader maps the file and reads any sequence without copying it. Only
the last sequence of a file is padded. A second Arrow file beside it says where
each document begins. The folder's `manifest` (Parquet) lists the files that
count; leftovers of failed tasks are not in it.

A null text is an empty document. Documents that share an id stand in the order
of their texts. An empty table gives a manifest without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm import shared_files
from crease.llm.token_ids import encoded_batches, id_type
from crease.llm.workers import with_package

SEQUENCE_LENGTH = 2048
# Sequences in a record batch; a writer or reader holds about one batch.
BATCH_SEQUENCES = 256

MANIFEST = "file string, first_doc long, documents long, tokens long, length int"
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def _fixed(values: pa.Array, length: int) -> pa.FixedSizeListArray:
    return pa.FixedSizeListArray.from_arrays(values, length)


class SequenceWriter:
    """Cuts a stream of ids into sequences; holds one record batch at most."""

    def __init__(self, sink, dtype: np.dtype, length: int, batch_sequences: int = BATCH_SEQUENCES):
        self.dtype, self.length, self.room = dtype, length, length * batch_sequences
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting, self.tokens = bytearray(), 0

    def add(self, ids: bytes) -> None:
        self.waiting += ids
        self.tokens += len(ids) // self.dtype.itemsize
        size = self.room * self.dtype.itemsize
        while len(self.waiting) >= size:
            self._write(bytes(self.waiting[:size]))
            del self.waiting[:size]

    def _write(self, data: bytes) -> None:
        ids = np.frombuffer(data, self.dtype)
        padded = np.zeros(-(-len(ids) // self.length) * self.length, self.dtype)
        padded[: len(ids)] = ids
        columns = [_fixed(pa.array(padded), self.length), _fixed(pa.array(np.arange(len(padded)) < len(ids)), self.length)]
        self.writer.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(bytes(self.waiting))
        self.writer.close()


def write_sequences(docs: DataFrame, folder: str, vocabulary: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode `docs` (doc_id, text) into sequence files under `folder`; returns the manifest."""
    dtype = id_type(vocabulary)
    shared_files.make_dir(f"{folder}/files")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = encoded_batches(batches, vocabulary)
        first = next(rows, None)
        if first is None:
            return
        name = shared_files.new_name(f"{folder}/files", ".arrow")
        ids, sizes = [first[0]], [len(first[1]) // dtype.itemsize]
        with shared_files.open_output(name) as sink:
            out = SequenceWriter(sink, dtype, length)
            out.add(first[1])
            for doc_id, data in rows:
                ids.append(doc_id)
                sizes.append(len(data) // dtype.itemsize)
                out.add(data)
            out.close()
        ends = np.cumsum(sizes)
        with shared_files.open_output(f"{name}.documents") as sink, pa.ipc.new_file(sink, DOCUMENTS) as index:
            index.write(pa.table([pa.array(ids, pa.int64()), pa.array(ends - sizes), pa.array(sizes, pa.int64())], schema=DOCUMENTS))
        yield pa.RecordBatch.from_pydict(
            {"file": [name], "first_doc": pa.array([ids[0]], pa.int64()), "documents": [len(ids)], "tokens": [int(ends[-1])], "length": pa.array([length], pa.int32())}
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.transform(with_package).mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def document_ids(name: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(doc_id, start in the file, ids) of every document of a file, read batch by batch."""
    with shared_files.open_input(f"{name}.documents") as source:
        index = pa.ipc.open_file(source).read_all().to_pydict()
    with shared_files.open_input(name) as source:
        reader = pa.ipc.open_file(source)
        held, at, batch = [np.zeros(0, np.uint16)], 0, 0  # ids from position `at` of the file on
        have = 0
        for doc_id, start, n in zip(index["doc_id"], index["start"], index["n_tokens"]):
            while at + have < start + n:
                held.append(reader.get_batch(batch).column(0).flatten().to_numpy())
                have, batch = have + len(held[-1]), batch + 1
            if len(held) > 1:
                held = [np.concatenate(held) if len(held[0]) else np.concatenate(held[1:])]
            yield doc_id, start, held[0][start - at : start - at + n]
            if start + n - at > 1 << 20:
                held, have, at = [held[0][start + n - at :]], have - (start + n - at), start + n


def read_sequence(name: str, number: int, batch_sequences: int = BATCH_SEQUENCES) -> tuple[np.ndarray, np.ndarray]:
    """Sequence `number` of a file and its mask: one batch is mapped, the ids are not copied."""
    with shared_files.open_input(name) as source:
        batch = pa.ipc.open_file(source).get_batch(number // batch_sequences)
        ids, mask = (batch.column(k)[number % batch_sequences].values for k in (0, 1))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


DIGESTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


def read_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document begins in the whole stream, its length and its ids' CRC-32, from the files."""
    # One row a file: the window holds as many rows as there were write tasks.
    before = Window.orderBy(F.col("first_doc").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    files = manifest.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, base in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = ([], [], [], [])
                for doc_id, start, ids in document_ids(name):
                    for column, value in zip(rows, (doc_id, base + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))):
                        column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.repartition(spark.sparkContext.defaultParallelism * 2, "file").transform(with_package).mapInArrow(read, DIGESTS)
