"""Range-cut windows equal plain windows; the split and the features keep their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import rows_of_spark
from crease.operators import batting, history
from crease.operators.windows import exclusive_running_totals, trailing_window
from crease.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


@pytest.mark.parametrize("width", [1, 3, 10**10, None])
def test_trailing_window_equals_plain_window(t, width):
    runs = t.deliveries.groupBy("batsman", "match_id").agg(F.sum("batsman_runs").cast("long").alias("runs"))
    got = trailing_window(runs, ["batsman"], "match_id", "runs", 10, bucket_width=width).select(
        "batsman", "match_id", "runs", "n_in_window", "window_avg"
    )
    w = Window.partitionBy("batsman").orderBy("match_id").rowsBetween(-9, 0)
    plain = runs.select(
        "batsman", "match_id", "runs", F.count(F.lit(1)).over(w).alias("n_in_window"),
        F.avg(F.col("runs").cast("double")).over(w).alias("window_avg"),
    )
    assert rows_of_spark(got) == rows_of_spark(plain)


@pytest.mark.parametrize("width", [1, 7, None])
def test_exclusive_running_totals_equal_plain_window(t, width):
    sides = (
        history.labelled_matches(t.matches)
        .select("id", F.explode(F.array("team1", "team2")).alias("team"), "label")
        .withColumn("won", F.col("label").cast("long"))
    )
    got = exclusive_running_totals(sides, ["team"], ["id"], ["won"], bucket_width=width).select("id", "team", "prior_won")
    w = Window.partitionBy("team").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    plain = sides.select("id", "team", F.coalesce(F.sum("won").over(w), F.lit(0)).cast("long").alias("prior_won"))
    assert rows_of_spark(got) == rows_of_spark(plain)


def test_prior_rates_do_not_depend_on_range_width(t):
    a = history.training_features(t.matches, bucket_width=1)
    b = history.training_features(t.matches)
    assert rows_of_spark(a) == rows_of_spark(b)


def test_stratified_split_is_exact_and_stable(spark, t):
    labelled = history.labelled_matches(t.matches).select("id", "label")
    split = history.stratified_split(labelled, 0.2, 42)
    per_label = {r.label: (r.n, r.k) for r in split.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_test").alias("k")).collect()}
    for n, k in per_label.values():
        assert k == -(-n * 2 // 10)  # ceil(0.2 * n)
    again = history.stratified_split(labelled.repartition(7).orderBy(F.rand(3)), 0.2, 42)
    assert rows_of_spark(split) == rows_of_spark(again)
    other = history.stratified_split(labelled, 0.2, 7)
    assert rows_of_spark(split) != rows_of_spark(other)


def test_changing_a_winner_changes_nothing_up_to_that_match(t):
    matches = t.matches
    target = history.labelled_matches(matches).orderBy("id").limit(200).agg(F.max("id")).first()[0]
    flipped = matches.withColumn(
        "winner", F.when(F.col("id") == target, F.when(F.col("winner") == F.col("team1"), F.col("team2")).otherwise(F.col("team1"))).otherwise(F.col("winner"))
    )
    cols = ["id", "team", "prior_played", "prior_wins", "prior_win_rate"]
    before = history.prior_team_win_rate(matches).where(F.col("id") <= target).select(*cols)
    after = history.prior_team_win_rate(flipped).where(F.col("id") <= target).select(*cols)
    assert rows_of_spark(before) == rows_of_spark(after)


def test_phase_runs_add_up_to_career_runs(t):
    phases = batting.phase_analysis(t.deliveries).groupBy("batsman").agg(F.sum("runs").alias("r"))
    career = t.deliveries.where(F.col("batsman").isNotNull()).groupBy("batsman").agg(F.sum("batsman_runs").alias("r"))
    assert rows_of_spark(phases) == rows_of_spark(career)
