"""When a batter's scoring level changed: careers cut into spells with a steady average."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.expr import sum_long

# Tasks get this module's functions by value, so that workers need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def spell_lengths(scores: np.ndarray) -> list[int]:
    """The lengths of the spells that explain a career at the least cost.

    A spell costs its squared differences from its mean, and 2 * v * ln(n) for
    being one more, v being the variance of all n scores. The best cutting from
    each match on is found from the last match backwards, so time grows with the
    square of a career and memory with its length. Among equally good cuttings,
    the one with fewest spells counts, then the one with the shorter first spell.
    """
    n = len(scores)
    sums = np.concatenate([[0], np.cumsum(scores)])
    squares = np.concatenate([[0], np.cumsum(scores * scores)])
    penalty = 2 * (squares[n] / n - (sums[n] / n) ** 2) * np.log(n)
    rounding = 1e-12 * (squares[n] + 1)
    cost, spells, length = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n, int)
    for i in range(n - 1, -1, -1):
        total = sums[i + 1 :] - sums[i]
        whole = squares[i + 1 :] - squares[i] - total * total / np.arange(1, n - i + 1) + penalty + cost[i + 1 :]
        best = np.flatnonzero(whole <= whole.min() + rounding) + 1
        length[i] = best[np.argmin(spells[i + best])]
        cost[i], spells[i] = whole[length[i] - 1], spells[i + length[i]] + 1
    out, at = [], 0
    while at < n:
        out.append(int(length[at]))
        at += out[-1]
    return out


def batter_form_changes(deliveries: DataFrame) -> DataFrame:
    """(batsman, spell, first_match_id, last_match_id, matches, avg_runs) for every spell of every batter.

    Balls are added up by match first, so a batter's row holds one score a match.
    """
    runs = deliveries.where("batsman is not null").groupBy("batsman", "match_id").agg(sum_long("batsman_runs").alias("runs"))
    careers = runs.groupBy("batsman").agg(F.array_sort(F.collect_list(F.struct("match_id", "runs"))).alias("scores"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["batsman", "spell", "first_match_id", "last_match_id", "matches", "avg_runs"]
        for batch in batches:
            rows = []
            for batter, career in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                scores, at = np.array([x["runs"] for x in career], np.int64), 0
                for number, size in enumerate(spell_lengths(scores), 1):
                    rows.append((batter, number, career[at]["match_id"], career[at + size - 1]["match_id"], size, int(scores[at : at + size].sum()) / size))
                    at += size
            types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    return careers.mapInArrow(cut, "batsman string, spell int, first_match_id long, last_match_id long, matches long, avg_runs double")
