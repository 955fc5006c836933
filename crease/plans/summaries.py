"""Per-(player, match) summary tables, written once and read by every page.

A page view over the raw ball-by-ball table rescans every ball. The career
figures only need one row per (player, match), roughly a tenth of the balls,
so these jobs store:

    <dir>/batting/season=<s>/   batsman, match_id, runs, balls_faced, fours,
                                sixes, faced, outs
    <dir>/bowling/season=<s>/   bowler, match_id, legal_balls, runs_conceded,
                                wickets

Scorecards built from them equal the ones built from the balls (they use the
same second-level aggregate). Season filters prune folders; team filters are
a semi join on match ids against these smaller tables. Balls of matches
without a match row are kept under a NULL season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import batting, bowling
from crease.operators.cleaning import match_seasons
from crease.operators.filters import filter_seasons


def _with_season(lines: DataFrame, matches: DataFrame) -> DataFrame:
    seasons = match_seasons(matches).withColumnRenamed("id", "match_id")
    return lines.join(seasons, "match_id", "left")


def write_player_match_lines(spark: SparkSession, matches: DataFrame, deliveries: DataFrame, out_dir: str) -> None:
    """Write the batting and bowling summary tables under out_dir (which must be new)."""
    mode = "errorifexists"
    bat = _with_season(batting.batter_match_lines(deliveries), matches)
    bowl = _with_season(bowling.bowler_match_lines(deliveries), matches)
    for name, df in (("batting", bat), ("bowling", bowl)):
        (
            df.repartitionByRange("season", "match_id")
            .write.mode(mode)
            .partitionBy("season")
            .parquet(f"{out_dir}/{name}")
        )


def read_batting_lines(spark: SparkSession, out_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    lines = spark.read.parquet(f"{out_dir}/batting")
    return lines if lo is None and hi is None else filter_seasons(lines, lo, hi)


def read_bowling_lines(spark: SparkSession, out_dir: str, lo: int | None = None, hi: int | None = None) -> DataFrame:
    lines = spark.read.parquet(f"{out_dir}/bowling")
    return lines if lo is None and hi is None else filter_seasons(lines, lo, hi)


def batting_scorecard_from_lines(lines: DataFrame, min_innings: int = 5) -> DataFrame:
    """The career batting scorecard from stored batting lines."""
    return batting.scorecard_from_lines(lines, min_innings)


def bowling_scorecard_from_lines(lines: DataFrame, min_overs: float = 10) -> DataFrame:
    """The career bowling scorecard from stored bowling lines."""
    return bowling.scorecard_from_lines(lines, min_overs)
