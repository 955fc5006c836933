"""Scorecards from the stored per-(player, match) lines equal those from the balls."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import rows_of_spark
from crease.operators import batting, bowling
from crease.operators.filters import filter_deliveries, filter_seasons
from crease.plans import summaries
from crease.sources.tables import Tables


def test_scorecards_from_lines_equal_scorecards_from_balls(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    out = str(tmp_path / "lines")
    summaries.write_player_match_lines(spark, t.matches, t.deliveries, out)
    assert rows_of_spark(summaries.batting_scorecard_from_lines(summaries.read_batting_lines(spark, out))) == (
        rows_of_spark(batting.batting_scorecard(t.deliveries))
    )
    assert rows_of_spark(summaries.bowling_scorecard_from_lines(summaries.read_bowling_lines(spark, out))) == (
        rows_of_spark(bowling.bowling_scorecard(t.deliveries))
    )
    # A season range prunes folders and gives the same figures as filtering balls.
    lines = summaries.read_batting_lines(spark, out, 2010, 2015)
    balls = filter_deliveries(t.deliveries, filter_seasons(t.matches, 2010, 2015))
    assert rows_of_spark(summaries.batting_scorecard_from_lines(lines, 1)) == rows_of_spark(
        batting.batting_scorecard(balls, 1)
    )
    assert lines.where(F.col("season").isNull()).count() == 0
