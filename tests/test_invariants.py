"""Laws that hold whatever the data: record totals, and independence from layout."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from crease.operators import batting, bowling, quality
from crease.sources.tables import Tables


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_dismissal_shares_add_up_to_100(t):
    sums = bowling.dismissal_breakdown(t.deliveries).groupBy("bowler").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r.s - 100.0) < 1e-9 for r in sums)


def test_season_runs_add_up_to_career_runs_of_known_matches(t):
    by_season = batting.batting_scorecard_by_season(t.deliveries, t.matches).groupBy("batsman").agg(F.sum("runs").alias("r"))
    known = t.deliveries.join(t.matches.select(F.col("id").alias("match_id")).distinct(), "match_id", "left_semi")
    career = known.where(F.col("batsman").isNotNull()).groupBy("batsman").agg(F.sum("batsman_runs").alias("r"))
    assert rows_of_spark(by_season) == rows_of_spark(career.where(F.col("r").isNotNull()))


def test_replay_copies_add_up_to_rows(t):
    copies = quality.dedupe_delivery_replays(t.deliveries).agg(F.sum("copies")).first()[0]
    assert copies == t.deliveries.count()
