"""Phrases whose words occur together far more often than apart.

Counting every phrase of a large corpus as text would move the corpus many times
over. Phrases are therefore counted by fingerprint first:

1. Every chunk of text becomes an array of word numbers. Prefix sums of a
   polynomial over them give the Rabin-Karp fingerprint of every run of words
   with a few array operations. Single words and pairs are counted this way,
   then longer phrases, but only those whose pairs are all frequent.
2. The frequent fingerprints are marked in a bit table of bounded size, which
   tasks read from the shared folder. A table that is too full lets more through
   and changes no result.
3. A last pass groups the occurrences that the table lets through by fingerprint,
   each group with a pointer to its first occurrence. All others are compared with
   the pointer's words, so that a collision never counts. Only the text at the
   pointers is written out, and the counts are added up by that text.

Texts are lower-cased (A-Z only) and cut into pieces at `.,;:!?` and line breaks;
phrases never cross a piece. Everything is counted by language; a null language
is `und`. Null and empty texts have no words, repeated rows count again, and a
text of any length is handled in chunks that end where a piece ends.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.dataset import dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.llm.shared_files import resolve, stored
from crease.llm.workers import with_package
from crease.session import fresh_dir

MAX_WORDS = 4
UNKNOWN = "und"
CHUNK_BYTES = 2 << 20
# Bits for each frequent fingerprint, and the largest table (64 MB).
BITS_EACH, MAX_BITS = 16, 1 << 29
SALTS = 64
# Fingerprints are added up in 2^SLICE_BITS slices, by their leading bits.
SLICE_BITS = 10

SPACE, LETTER, BREAK = 0, 1, 2
CLASSES = np.full(256, LETTER, np.uint8)
CLASSES[[0x20, 0x09]] = SPACE
CLASSES[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Odd, so that each has an inverse modulo 2^64.
LETTER_BASE, WORD_BASE = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


@functools.lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i below `size`."""
    up, down = (np.full(size, x, np.uint64) for x in (base, pow(base, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def polynomials(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """The polynomial of values[start:end] for each pair, by one prefix sum modulo 2^64."""
    size = 1 << int(len(values)).bit_length()  # few sizes, so that the powers are kept
    up, down = _powers(base, size)
    prefix = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=prefix[1:])
    return (prefix[ends] - prefix[starts]) * down[starts]


def mixed(x: np.ndarray) -> np.ndarray:
    """A reversible scrambling of 64 bits: polynomials alone leave the low bits poor."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def string_values(strings: pa.Array) -> np.ndarray:
    """A 64-bit value for each string."""
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset : strings.offset + len(strings) + 1].astype(np.int64)
    data = strings.buffers()[2]
    letters = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    return mixed(polynomials(letters.astype(np.uint64) + np.uint64(1), offsets[:-1], offsets[1:], LETTER_BASE))


class Chunk:
    """The words of a stretch of text as arrays."""

    def __init__(self, data: np.ndarray, doc_ends: np.ndarray, langs: np.ndarray, lang_values: np.ndarray):
        """`data` ends with a break; `doc_ends` and `langs` belong to the documents it touches."""
        kinds = CLASSES[data]
        inside = kinds == LETTER
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0], edges]) if inside[0] else edges
        starts, ends = edges[::2], edges[1::2]
        offsets = np.zeros(len(starts) + 1, np.int32)
        np.cumsum(ends - starts, out=offsets[1:])
        letters = np.ascontiguousarray(LOWER[data[inside]])
        words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(letters)).dictionary_encode()
        self.words = words.dictionary
        self.ids = words.indices.to_numpy()
        self.piece = np.searchsorted(np.flatnonzero(kinds == BREAK), starts)
        self.lang = langs[np.searchsorted(doc_ends, starts, "right")]
        self.values = string_values(self.words)[self.ids]
        self.seeds = lang_values

    def prints(self, at: np.ndarray, n: int) -> np.ndarray:
        """The fingerprints of the runs of n words that start at `at`."""
        own = polynomials(self.values, at, at + n, WORD_BASE)
        return mixed(own + self.seeds[self.lang[at]] * np.uint64(2 * n + 1))

    def runs(self, n: int) -> np.ndarray:
        """Where runs of n words within one piece start."""
        return np.flatnonzero(self.piece[n - 1 :] == self.piece[: max(0, len(self.piece) - n + 1)])

    def phrases(self, at: np.ndarray, n: int) -> pa.Array:
        parts = [self.words.take(pa.array(self.ids[at + k])) for k in range(n)]
        return pc.binary_join_element_wise(*parts, " ") if n > 1 else parts[0]


def chunks(batch: pa.RecordBatch, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[Chunk, pa.Array]]:
    """(chunk, names of its languages) over a batch of (text, lang)."""
    langs = batch.column(1).dictionary_encode()
    names, lang = langs.dictionary, langs.indices.to_numpy()
    # Each text ends with a line break, which no phrase crosses.
    large = pa.large_string()
    texts = pc.binary_join_element_wise(batch.column(0).cast(large), pa.scalar("", large), pa.scalar("\n", large), null_handling="replace")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[: offsets[-1]]
    values, begin = string_values(names), 0
    while begin < len(data):
        end = begin + chunk_bytes
        if end < len(data):
            window = 1 << 16
            while end < len(data):  # on to the end of this piece
                found = np.flatnonzero(CLASSES[data[end - 1 : end - 1 + window]] == BREAK)
                end += int(found[0]) if len(found) else window
                if len(found):
                    break
        end = min(end, len(data))
        first, last = np.searchsorted(offsets[1:], [begin, end - 1], "right")
        part = Chunk(data[begin:end], offsets[first + 1 : last + 2] - begin, lang[first : last + 1], values)
        if len(part.ids):
            yield part, names
        begin = end


@functools.lru_cache(maxsize=2)
def _marks(folder: str, bits: int) -> np.ndarray:
    fs, path = resolve(folder)
    schema = pa.schema([("at", pa.int64()), ("marks", pa.int64())])
    rows = dataset(path, schema, format="parquet", filesystem=fs).to_table()
    marks = np.zeros(bits >> 6, np.uint64)
    marks[rows["at"].to_numpy()] = rows["marks"].to_numpy().view(np.uint64)
    return marks


class Sieve:
    """A bit table of fingerprints in the shared folder: passes all of them, and few others."""

    def __init__(self, prints: DataFrame, max_bits: int = MAX_BITS):
        wanted = max(1 << 16, prints.count() * BITS_EACH)
        self.bits = min(max_bits, 1 << (wanted - 1).bit_length())
        self.shift = 65 - self.bits.bit_length()
        at = F.shiftrightunsigned("print", self.shift)
        marks = prints.select(F.shiftright(at, 6).alias("at"), at.bitwiseAND(63).cast("int").alias("bit"))
        self.folder = fresh_dir(prints.sparkSession, "phrase-marks")
        marks.groupBy("at").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("marks")).write.parquet(self.folder)

    def passes(self, prints: np.ndarray) -> np.ndarray:
        at = prints >> np.uint64(self.shift)
        return (_marks(self.folder, self.bits)[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def sliced(prints: np.ndarray, counts: np.ndarray, texts: pa.StringArray | None = None) -> pa.RecordBatch:
    """(slice, prints, counts) of ascending fingerprints: those with the same leading bits packed into one row.

    With `texts`, (slice, texts, lengths, counts): their bytes in place of the fingerprints.
    """
    starts = np.arange(1 << SLICE_BITS, dtype=np.uint64) << np.uint64(64 - SLICE_BITS)
    edges = np.append(np.searchsorted(prints, starts), len(prints))
    packed = lambda data, ends: pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), data])
    numbers = lambda values: packed(pa.py_buffer(values), edges * values.itemsize)
    columns = {"slice": pa.array(np.arange(len(starts), dtype=np.int32))}
    if texts is None:
        columns["prints"] = numbers(prints)
    else:
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1]
        columns |= {"texts": packed(texts.buffers()[2], offsets[edges]), "lengths": numbers(np.diff(offsets))}
    columns["counts"] = numbers(counts.astype(np.uint32))
    return pa.RecordBatch.from_pydict(columns).filter(pa.array(np.diff(edges) > 0))


def unpacked(column: pa.Array | pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all rows of a packed column."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def frequent_fingerprints(docs: DataFrame, sizes: tuple[int, ...], min_count: int, pairs: Sieve | None = None) -> DataFrame:
    """(print) of the runs of so many words with `min_count` or more occurrences.

    With `pairs`, only runs whose pairs of neighbours all pass it are counted.
    Fingerprints travel packed by slice and are added up as arrays: there are too
    many of them, most of them rare, for a row each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in chunks(batch):
                found = []
                if pairs:
                    passing = np.zeros(len(part.ids), bool)
                    at = part.runs(2)
                    passing[at[pairs.passes(part.prints(at, 2))]] = True
                for n in sizes:
                    at = part.runs(n)
                    if pairs:
                        at = at[np.logical_and.reduce([passing[at + k] for k in range(n - 1)])]
                    found.append(part.prints(at, n))
                yield sliced(*np.unique(np.concatenate(found), return_counts=True))

    def add_up(rows: pa.Table) -> pa.Table:
        prints, counts = unpacked(rows["prints"], np.uint64), unpacked(rows["counts"], np.uint32)
        order = np.argsort(prints)
        prints = prints[order]
        first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
        frequent = np.add.reduceat(counts[order], first, dtype=np.int64) >= min_count
        return pa.table({"print": prints[first[frequent]].view(np.int64)})

    counted = docs.transform(with_package).mapInArrow(count, "slice int, prints binary, counts binary")
    return counted.groupBy("slice").applyInArrow(add_up, "print long")


def verified_groups(part: Chunk, at: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(pointers, counts): the runs of n words at `at` grouped by fingerprint, each compared with its pointer's words."""
    while len(at):
        _, first, group = np.unique(part.prints(at, n), return_index=True, return_inverse=True)
        pointer = at[first]
        own = pointer[group]
        same = part.lang[at] == part.lang[own]
        for k in range(n):
            same &= part.ids[at + k] == part.ids[own + k]
        yield pointer, np.bincount(group[same], minlength=len(pointer))
        at = at[~same]  # other words with the same fingerprint: grouped among themselves


def phrase_counts(docs: DataFrame, frequent: Sieve, min_count: int) -> DataFrame:
    """(lang, size, phrase, n) of all phrases with `min_count` or more occurrences; size 0 counts all words.

    Texts travel as fingerprints do, packed by slice, and are compared in full where they are added up.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, names in chunks(batch):
                # An empty phrase stands for all words of its language.
                found = [(part.seeds, np.arange(len(names)), pa.array([""] * len(names)), np.bincount(part.lang, minlength=len(names)))]
                for n in range(1, MAX_WORDS + 1):
                    at = part.runs(n)
                    at = at[frequent.passes(part.prints(at, n))]
                    for pointer, counts in verified_groups(part, at, n):
                        found.append((part.prints(pointer, n), part.lang[pointer], part.phrases(pointer, n), counts))
                prints, lang, phrases, counts = zip(*found)
                prints = np.concatenate(prints)
                order = np.argsort(prints)
                # No phrase holds a line break, so the last one ends the language.
                texts = pc.binary_join_element_wise(names.take(pa.array(np.concatenate(lang)[order])), pa.concat_arrays(phrases).take(pa.array(order)), "\n")
                yield sliced(prints[order], np.concatenate(counts)[order], texts)

    def add_up(rows: pa.Table) -> pa.Table:
        offsets = np.append(0, np.cumsum(unpacked(rows["lengths"], np.int32), dtype=np.int64))
        data = pa.py_buffer(b"".join(rows["texts"].to_pylist()))
        texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), data).dictionary_encode()
        # Sums of doubles are exact up to 2^53.
        n = np.bincount(texts.indices.to_numpy(), unpacked(rows["counts"], np.uint32)).astype(np.int64)
        total = pc.ends_with(texts.dictionary, "\n").to_numpy(zero_copy_only=False)
        kept = np.flatnonzero(total | (n >= min_count))
        both = pc.split_pattern(texts.dictionary.take(pa.array(kept)), "\n", max_splits=1, reverse=True)
        lang, phrase = (pc.list_element(both, i).cast(pa.string()) for i in (0, 1))
        size = np.where(total[kept], 0, pc.count_substring(phrase, " ").to_numpy() + 1)
        return pa.table({"lang": lang, "size": pa.array(size.astype(np.int32)), "phrase": phrase, "n": n[kept]})

    found = docs.transform(with_package).mapInArrow(write, "slice int, texts binary, lengths binary, counts binary")
    return found.groupBy("slice").applyInArrow(add_up, "lang string, size int, phrase string, n long")


def _part(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def scored(counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score) of every phrase of `counts` with two or more words, by its lowest-scoring cut."""
    words = F.split("phrase", " ")
    cuts = counts.where("size > 1").select("lang", "phrase", F.col("n").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(words, 1, F.col("k")).alias("left"), _part(words, F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    side = lambda name, n: counts.where("size > 0").select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"])
    # As decimals: the product may not fit 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(19, 0))) div (cast(l as decimal(19, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def longer_phrases(counts: DataFrame) -> DataFrame:
    """(lang, phrase, longer): how often the most frequent longer phrase occurs that holds `phrase`."""
    words = F.split("phrase", " ")
    long = counts.where("size > 2").select("lang", "phrase", "n", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    long = long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    return long.groupBy("lang", _part(words, F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("longer"))


def collocations(docs: DataFrame, min_count: int = 30, top: int = 2000, covered_pct: int = 80) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `top` phrases of each language of `docs` (text, lang).

    A phrase of a occurrences, cut in two parts of l and r occurrences, scores
    2,000,000 * a / (l + r), rounded down, at its lowest-scoring cut. Phrases that
    a longer one covers, with `covered_pct` percent of their occurrences or more, are left out.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    short = stored(frequent_fingerprints(docs, (1, 2), min_count), "short-phrases")
    long = stored(frequent_fingerprints(docs, tuple(range(3, MAX_WORDS + 1)), min_count, Sieve(short)), "long-phrases")
    counts = stored(phrase_counts(docs, Sieve(short.union(long)), min_count), "phrases")
    totals = counts.where("size = 0").select("lang", F.col("n"))
    kept = scored(counts).join(longer_phrases(counts), ["lang", "phrase"], "left")
    kept = kept.where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_pct)).drop("longer")
    best = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of each salt first: no task ranks all phrases of a language.
    salted = kept.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    salted = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*best))).where(F.col("rank") <= top)
    ranked = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
