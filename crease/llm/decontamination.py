"""Benchmark decontamination: documents that contain passages of benchmark items.

An item is cut into windows of ten consecutive words; a shorter item is one
window. A document word is hit if it lies in any occurrence of any window.
A prefix-filtered join finds them all without looking up every window:

1. The words of the items are ordered by how rare they are in all documents.
   A window can only occur where its rarest word does, so that word is the
   prefix that is joined on.
2. The word's place in the window and the window's length bound where the
   window would begin and end; places outside the document are passed over.
3. What is left is compared word for word.

The windows are matched in blocks of bounded size, so an item table of any size
can be used; one block is in a task's memory at a time.

Letters A-Z count as lower case; words are runs of ASCII letters and digits and
of anything outside ASCII. Null texts have no words and items without words
match nothing. Repeated documents are each returned; repeated items count once
for each id.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.shared_files import stored
from crease.llm.workers import with_package

WINDOW_WORDS = 10
BLOCK_WINDOWS = 200_000

WORD_BYTES = bytes(range(ord("0"), ord("9") + 1)) + bytes(range(ord("a"), ord("z") + 1)) + bytes(range(128, 256))
TO_WORDS = bytes(
    c + 32 if ord("A") <= c <= ord("Z") else c if c in WORD_BYTES else 32 for c in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return (text or "").encode("utf-8").translate(TO_WORDS).split()


def windows_of(words: list[bytes], size: int = WINDOW_WORDS) -> list[tuple[bytes, ...]]:
    """Every `size` consecutive words; all of them if there are fewer; none of none."""
    return [tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []


def item_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window): the distinct windows of `items` (item_id, text), words joined by spaces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = sorted({b" ".join(w).decode() for w in windows_of(words_of(text), size)})
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(own), pa.string()), pa.array(own, pa.string())], ["item_id", "window"])

    return items.select(F.col("item_id").cast("string"), "text").transform(with_package).mapInArrow(cut, "item_id string, window string").distinct()


def word_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """How often each word of `vocabulary` occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(filter(vocabulary.__contains__, words_of(text)))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in seen], pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    # No more rows than the vocabulary has words.
    counts = docs.select("text").transform(with_package).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n"))
    return {word.encode(): n for word, n in counts.collect()}


class WindowIndex:
    """The windows of a block by their rarest word."""

    def __init__(self, windows: dict[tuple[bytes, ...], list[str]], counts: dict[bytes, int]):
        self.items = windows
        # The joined word: for each place that it can have in a window and each length, the windows.
        self.places: dict[bytes, dict[tuple[int, int], set[tuple[bytes, ...]]]] = defaultdict(lambda: defaultdict(set))
        for window in windows:
            at = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
            self.places[window[at]][at, len(window)].add(window)
        self.places = {word: {k: frozenset(v) for k, v in own.items()} for word, own in self.places.items()}

    def hits(self, words: list[bytes]) -> Iterator[tuple[int, int, tuple[bytes, ...]]]:
        """(begin, end, window) for every occurrence of a window."""
        places = self.places
        for i in [i for i, word in enumerate(words) if word in places]:
            for (at, size), windows in places[words[i]].items():
                begin = i - at
                if begin >= 0 and begin + size <= len(words) and (window := tuple(words[begin : begin + size])) in windows:
                    yield begin, begin + size, window


def _merged(hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching stretches made one, in order."""
    out: list[list[int]] = []
    for begin, end in sorted(set(hits)):
        if out and begin <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([begin, end])
    return [tuple(x) for x in out]


def _blocks(items: DataFrame, size: int, block_windows: int) -> list[DataFrame]:
    """The windows of `items` in blocks of about `block_windows`."""
    windows = stored(item_windows(items, size), "windows")
    blocks = max(1, math.ceil(windows.count() / block_windows))
    return [windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k) for k in range(blocks)]


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """(doc_id, n_words, hits, items) for every row of `docs` (doc_id, text).

    hits are the stretches of words inside windows of `items` (item_id, text), as
    ordered, disjoint (begin, end) pairs; items the ids, as strings, whose windows occur.
    Windows of an item without an id are hits too, but name no item.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    found = [_match(rows, block) for block in _blocks(items, size, block_windows)]
    blocks = len(found)
    if blocks == 1:
        return found[0].drop("text_hash")
    # Each block has seen every row once: the hits of a row are brought together, copies stay apart by count.
    together = stored(found[0], "hits")
    for one in found[1:]:
        together = together.union(stored(one, "hits"))
    merged = together.groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("hits")))).alias("all_hits"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        (F.count("*") / blocks).cast("int").alias("copies"),
    )
    disjoint = F.udf(lambda x: _merged([tuple(h) for h in x]), "array<struct<begin: long, end: long>>")
    copies = merged.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return copies.select("doc_id", "n_words", disjoint("all_hits").alias("hits"), "items")


def _index(rows: DataFrame, windows: DataFrame) -> Broadcast[WindowIndex]:
    """One block of windows, by the word of each that is rarest in `rows`."""
    block: dict[tuple[bytes, ...], list[str]] = defaultdict(list)
    known: dict = {}  # neighbouring windows share their words, so each is kept once
    for item, window in windows.toLocalIterator():  # bounded by the block's size
        block[tuple(known.setdefault(w, w) for w in window.encode().split(b" "))].append(known.setdefault(item, item))
    counts = word_counts(rows, frozenset(word for window in block for word in window))
    return rows.sparkSession.sparkContext.broadcast(WindowIndex(dict(block), counts))


def _match(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """The hits of one block of windows in every row."""
    index = _index(rows, windows)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                words = words_of(text)
                hits = list(own.hits(words))
                ids = sorted({item for window in {w for _, _, w in hits} for item in own.items[window] if item is not None})
                out.append((len(words), [{"begin": a, "end": b} for a, b in _merged([h[:2] for h in hits])], ids))
            n, hits, ids = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(n, pa.int64()),
                 pa.array(hits, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(ids, pa.list_(pa.string()))],
                ["doc_id", "text_hash", "n_words", "hits", "items"],
            )

    schema = "doc_id long, text_hash long, n_words long, hits array<struct<begin: long, end: long>>, items array<string>"
    return rows.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).transform(with_package).mapInArrow(match, schema)


def without_benchmarks(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """`docs` without the rows whose text contains a window of `items`; each row is judged by its own text."""
    kept = docs
    for block in _blocks(items, size, block_windows):
        index = _index(docs, block)

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            own = index.value
            for batch in batches:
                yield batch.filter(pa.array([next(own.hits(words_of(x)), None) is None for x in batch.column("text").to_pylist()], pa.bool_()))

        kept = kept.transform(with_package).mapInArrow(clean, docs.schema)
    return kept
