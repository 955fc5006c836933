"""Language identification with interpolated Kneser-Ney character models.

Each language has a character trigram model. Trigrams are counted over every
training document; the lower orders use continuation counts (in how many
different contexts a character or pair was seen), as Kneser-Ney smoothing asks.
The n-grams of all languages stand in one sorted array of packed code points
with their log probabilities in every language beside them, so one search per
character scores a text in all languages.

The language with the lowest cross-entropy per character wins. `accepted` tells
whether that figure is usual for the language: within `MAX_DEVIATIONS` standard
deviations of the mean over all training documents of the language. A language
with few of them borrows from the deviation that all languages have in common.

Letters are compared in lower case and everything else counts as a space. A null
text, or one without letters, is `und` with score 0. Without any training
document, every text is `und`.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from crease.llm.workers import with_package

ORDER = 3
BITS = np.int64(21)  # of a code point
CHUNK_CHARS = 1 << 20
MAX_DEVIATIONS = 6.0
UNKNOWN = "und"
SPACE = 32


@functools.cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _keys(text: str) -> np.ndarray:
    """The packed trigrams of a text, one for each character of it; none without letters."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[points]
    keep = letter.copy()
    keep[1:] |= letter[:-1]  # of other characters, the first behind a letter stays as a space
    points = np.where(letter, points, SPACE)[keep].astype(np.int64)
    if not len(points):
        return points
    points = np.concatenate([[SPACE, SPACE], points])
    return points[:-2] << (2 * BITS) | points[1:-1] << BITS | points[2:]


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """(first row, keys of each text) for runs of texts of bounded length."""
    at, held, size = 0, [], 0
    for i, text in enumerate(texts):
        held.append(_keys(text or ""))
        size += len(held[-1])
        if size >= CHUNK_CHARS:
            yield at, held
            at, held, size = i + 1, [], 0
    if held:
        yield at, held


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def trigram_counts(docs: DataFrame) -> DataFrame:
    """(lang, gram, n) over all rows of `docs` (text, lang)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for at, keys in _chunks(batch.column(0).to_pylist()):
                own: dict[str, list[np.ndarray]] = {}
                for lang, one in zip(langs[at:], keys):
                    own.setdefault(lang, []).append(one)
                for lang, grams in own.items():
                    new = np.unique(np.concatenate(grams), return_counts=True)
                    both = [np.concatenate(x) for x in zip(held[lang], new)] if lang in held else new
                    held[lang] = _summed(*both) if len(both[0]) else both
        for lang, (grams, n) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(n.astype(np.int64))], ["lang", "gram", "n"])

    return docs.where("lang is not null").select("text", "lang").transform(with_package).mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


class KneserNey:
    """Interpolated models of several languages over one set of n-grams."""

    def __init__(self, langs: list[str], grams: np.ndarray, counts: np.ndarray):
        """`counts` has a row for each of the sorted `grams` and a column for each language."""
        self.langs = langs
        levels = [(grams, counts.astype(np.float64))]
        for order in range(ORDER - 1, 0, -1):
            longer, seen = levels[-1]
            keys, at = np.unique(longer & ((np.int64(1) << (BITS * order)) - 1), return_inverse=True)
            contexts = np.zeros((len(keys), len(langs)))
            np.add.at(contexts, at, seen > 0)
            levels.append((keys, contexts))
        self.uniform = -np.log(len(levels[-1][0]) + 1)
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []  # shortest first
        for keys, seen in reversed(levels):
            once, twice = (seen == 1).sum(0), (seen == 2).sum(0)
            discount = np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5)
            contexts, at = np.unique(keys >> BITS, return_inverse=True)
            total, kinds = np.zeros((len(contexts), len(langs))), np.zeros((len(contexts), len(langs)))
            np.add.at(total, at, seen)
            np.add.at(kinds, at, seen > 0)
            known = total > 0
            left = np.where(known, np.maximum(discount * kinds, 1e-9) / np.maximum(total, 1), 1.0)
            lower = np.exp(self.log_probabilities(keys & ((np.int64(1) << (BITS * len(self.levels))) - 1)))
            own = np.maximum(seen - discount, 0) / np.maximum(total, 1)[at]
            self.levels.append((keys, np.log(own + left[at] * lower), contexts, np.log(left)))

    def log_probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Of each key's last character given the others: a row a key, a column a language."""
        return self._at(len(self.levels), keys)

    def _at(self, order: int, keys: np.ndarray) -> np.ndarray:
        if not order:
            return np.full((len(keys), len(self.langs)), self.uniform)
        known, logs, contexts, left = self.levels[order - 1]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        out = logs[at]
        new = np.flatnonzero(known[at] != keys)
        if len(new):
            context = keys[new] >> BITS
            place = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where((contexts[place] == context)[:, None], left[place], 0.0)
            out[new] = weight + self._at(order - 1, keys[new] & ((np.int64(1) << (BITS * (order - 1))) - 1))
        return out

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Mean negative log probability per character, a row a text; nan without letters."""
        out = np.full((len(texts), len(self.langs)), np.nan)
        for at, keys in _chunks(texts):
            sizes = np.array([len(k) for k in keys])
            full = np.flatnonzero(sizes)
            if len(full):
                sums = np.add.reduceat(self.log_probabilities(np.concatenate(keys)), (np.cumsum(sizes) - sizes)[full])
                out[at + full] = -sums / sizes[full][:, None]
        return out


def train(docs: DataFrame) -> KneserNey | None:
    """Models of every non-null `lang` of `docs` (text, lang), from all its rows."""
    # Bounded by the alphabets: at most the cube of their letters for a language.
    counts = trigram_counts(docs).toPandas()
    if counts.empty:
        return None
    langs = sorted(counts["lang"].unique())
    grams, at = np.unique(counts["gram"].to_numpy(np.int64), return_inverse=True)
    table = np.zeros((len(grams), len(langs)))
    table[at, np.searchsorted(langs, counts["lang"].to_numpy(str))] = counts["n"]
    return KneserNey(langs, grams, table)


PREDICTED = [StructField("lang_pred", StringType()), StructField("score", DoubleType()), StructField("entropy", DoubleType())]


def _predict(docs: DataFrame, model: KneserNey) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.drop("text").schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            entropy = own.entropies(batch.column("text").to_pylist())
            none = np.isnan(entropy[:, 0])
            best = np.where(none[:, None], np.inf, entropy)
            low = best.min(1, initial=np.inf)
            # How the languages share one nat-per-character scale: 1 for a clear winner.
            weight = np.exp(-20 * np.where(none[:, None], 0.0, best - np.where(none, 0.0, low)[:, None]))
            names = [UNKNOWN if no else own.langs[k] for no, k in zip(none, best.argmin(1) if len(best) else [])]
            others = [batch.column(name) for name in schema.names]
            yield pa.RecordBatch.from_arrays(
                [*others, pa.array(names, pa.string()), pa.array(np.where(none, 0.0, 1 / weight.sum(1))), pa.array(np.where(none, None, low), pa.float64())],
                [*schema.names, "lang_pred", "score", "entropy"],
            )

    return docs.transform(with_package).mapInArrow(score, StructType([*schema, *PREDICTED]))


def usual_limits(training: DataFrame, model: KneserNey) -> dict[str, float]:
    """The highest usual entropy of each language, from every row of `training` (text, lang) under its own language's model."""
    shared = training.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        place = {lang: k for k, lang in enumerate(own.langs)}
        for batch in batches:
            # A language without any letter has no model, and its texts no entropy.
            at = np.array([place.get(lang, 0) for lang in batch.column(1).to_pylist()], np.int64)
            entropy = own.entropies(batch.column(0).to_pylist())[np.arange(len(at)), at]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(entropy, from_pandas=True)], ["lang", "entropy"])

    measured = training.where("lang is not null").select("text", "lang").transform(with_package).mapInArrow(measure, "lang string, entropy double")
    usual = measured.where("entropy is not null").groupBy("lang").agg(F.count("*"), F.avg("entropy"), F.var_pop("entropy")).collect()
    # One imagined document with the common variance: it decides for a single document and hardly counts among many.
    common = sum(n * variance for _, n, _, variance in usual) / max(1, sum(n - 1 for _, n, _, _ in usual))
    deviations = {lang: np.sqrt(variance + common / n) for lang, n, _, variance in usual}
    # Where no two documents differ, nothing is known to be unusual.
    return {lang: float(mean + MAX_DEVIATIONS * deviations[lang]) if deviations[lang] > 0 else float("inf") for lang, _, mean, _ in usual}


def identify(docs: DataFrame, training: DataFrame) -> DataFrame:
    """`docs` (text and other columns) without the text, with lang_pred, score, entropy and accepted.

    Columns that already have one of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score", "entropy", "accepted")
    model = train(training)
    if model is None:
        return docs.drop("text").select("*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("entropy"), F.lit(False).alias("accepted"))
    limits = usual_limits(training, model)
    limit = F.lit(None).cast("double")
    for lang, most in limits.items():
        limit = F.when(F.col("lang_pred") == lang, most).otherwise(limit)
    return _predict(docs, model).withColumn("accepted", F.coalesce(F.col("entropy") <= limit, F.lit(False)))
