"""Toxicity scores from a counterfactually regularised linear classifier.

A classifier trained on comments learns that group names go with abuse, and then
marks neutral mentions. Here every labelled text has a twin in which each
identity term is swapped for another of its kind, and training penalises any
difference between the scores of the two, so such terms end up without weight of
their own.

Features are the beginnings of words (four and five letters, and whole short
words). How often each occurs in toxic and in other texts is counted over all
labelled training documents; the `MAX_FEATURES` that separate them best are kept. The
weights are then fitted on a sample of at most `SAMPLE_DOCS` of these documents.
Toxic and other texts are drawn separately, so that rare ones are not missed, and
the bias is then set right for their shares in all labels.

A null or empty text scores as one without any feature. Without labels of both
kinds every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.workers import with_package

SAMPLE_DOCS = 20_000
MAX_FEATURES = 5000
MIN_DOCS = 5
PREFIXES = (4, 5)
COUNTERFACTUAL = 1.0
RIDGE = 1e-4
STEPS = 300
# Label rows that Spark may send to every task; more are joined by a shuffle.
BROADCAST_LABELS = 2_000_000

# Terms of one line are exchanged for one another.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("female", "male"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("immigrants", "refugees", "citizens"), ("africans", "europeans", "americans", "asians"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
SWAPPED = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}
WORD = re.compile(r"[^\W\d_]+")


def features(words: set[str]) -> set[str]:
    """Beginnings of the words; a word no longer than the longest beginning also counts whole."""
    found = {w + "$" for w in words if len(w) <= PREFIXES[-1]}
    for n in PREFIXES:
        found.update(w[:n] for w in words if len(w) >= n)
    return found


def words_of(text: str | None) -> set[str]:
    return set(WORD.findall((text or "").lower()))


def swapped(words: set[str]) -> set[str]:
    """The words with each identity term exchanged for another of its kind."""
    return {SWAPPED.get(w, w) for w in words}


def separating_features(labelled: DataFrame, n: dict[int, int], most: int = MAX_FEATURES) -> list[str]:
    """The features that best tell toxic texts of `labelled` (text, toxic) from others; `n` rows have each label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                seen[toxic].update(features(words_of(text)))
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), *(pa.array([seen[k][x] for x in names], pa.int64()) for k in (0, 1))], ["feature", "clean", "toxic"]
        )

    counts = labelled.transform(with_package).mapInArrow(count, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    p, q = F.col("toxic") / n[1], F.col("clean") / n[0]
    both = (F.col("toxic") + F.col("clean")) / (n[0] + n[1])
    spread = F.sqrt(both * (1 - both) * (1 / n[0] + 1 / n[1]) + 1e-12)
    best = counts.where(F.col("toxic") + F.col("clean") >= MIN_DOCS).withColumn("z", F.abs(p - q) / spread)
    return [row["feature"] for row in best.where("z > 4").orderBy(F.desc("z"), "feature").limit(most).select("feature").collect()]


class ToxicityModel:
    """Logistic regression on the presence of features."""

    def __init__(self, names: list[str]):
        self.names, self.places = names, {name: i for i, name in enumerate(names)}
        self.weights, self.bias = np.zeros(len(names)), 0.0

    def present(self, words: set[str]) -> list[int]:
        return sorted(self.places[x] for x in features(words) & self.places.keys())

    def fit(self, toxic: np.ndarray, own: list[list[int]], twins: list[list[int]], steps: int = STEPS) -> None:
        """Minimise the log loss plus the squared score changes between texts and their twins."""
        flat = lambda rows: (np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.fromiter((i for r in rows for i in r), np.int64))
        (row, column), changed = flat(own), [i for i, (a, b) in enumerate(zip(own, twins)) if a != b]
        (row_a, column_a), (row_b, column_b) = flat([own[i] for i in changed]), flat([twins[i] for i in changed])
        n, size = len(own), len(self.names)
        share = toxic.mean()
        self.bias = np.log(share / (1 - share))
        theta, m, v = np.append(self.weights, self.bias), np.zeros(size + 1), np.zeros(size + 1)
        for step in range(1, steps + 1):
            w = theta[:-1]
            score = np.bincount(row, w[column], n) + theta[-1]
            error = (1 / (1 + np.exp(-score)) - toxic) / n
            grad = np.append(np.bincount(column, error[row], size) + RIDGE * w, error.sum())
            if changed:
                gap = 2 * COUNTERFACTUAL / len(changed) * (np.bincount(row_a, w[column_a], len(changed)) - np.bincount(row_b, w[column_b], len(changed)))
                grad[:-1] += np.bincount(column_a, gap[row_a], size) - np.bincount(column_b, gap[row_b], size)
            m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
            theta = theta - 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        self.weights, self.bias = theta[:-1], theta[-1]

    def score(self, text: str | None) -> float:
        total = self.bias + self.weights[self.present(words_of(text))].sum()
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCS) -> ToxicityModel | None:
    """A model from `docs` (doc_id, text) with a 0 or 1 in `labels` (doc_id, toxic); None without both kinds."""
    labels = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    small = labels.count() <= BROADCAST_LABELS
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels) if small else labels, "doc_id")
    n = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return None
    model = ToxicityModel(separating_features(labelled.select("text", "toxic"), n))
    if not model.names:
        return None
    for term in SWAPPED:  # so that the penalty can act on them
        for name in features({term}) - model.places.keys():
            model.places[name] = len(model.names)
            model.names.append(name)
    model.weights = np.zeros(len(model.names))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            words = [words_of(x) for x in batch.column(0).to_pylist()]
            lists = [pa.array([own.present(f(w)) for w in words], pa.list_(pa.int32())) for f in (set, swapped)]
            yield pa.RecordBatch.from_arrays([*lists, batch.column(1)], ["own", "twin", "toxic"])

    # Half the sample for each label; what one does not fill goes to the other.
    most = {k: max(sample // 2, sample - n[1 - k]) for k in n}
    part = {k: 1.0 if n[k] <= most[k] else 0.9 * most[k] / n[k] for k in n}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.when(F.col("toxic") == 1, part[1]).otherwise(part[0]) * (1 << 40)
    chosen = labelled.where(drawn).select("text", "toxic").transform(with_package).mapInArrow(vectors, "own array<int>, twin array<int>, toxic int")
    # The limit gathers its rows in one task: by now short lists, whatever the length of the texts.
    rows = chosen.limit(sample).toArrow().to_pydict()
    toxic = np.array(rows["toxic"], float)
    if not 0 < toxic.mean() < 1:
        return None
    model.fit(toxic, rows["own"], rows["twin"])
    model.bias += np.log(n[1] / n[0]) - np.log(toxic.sum() / (1 - toxic).sum())
    return model


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """(doc_id, score) for each row of `docs` (doc_id, text)."""
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    if model is None:
        return rows.select("doc_id", F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([own.score(x) for x in batch.column(1).to_pylist()], pa.float64())], ["doc_id", "score"])

    return rows.transform(with_package).mapInArrow(apply, "doc_id long, score double")
