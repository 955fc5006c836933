"""Points tables: as they stand, and projected with the remaining fixtures played out many times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expr import NO_RESULT
from crease.functions.parts import dealt

WIN_POINTS, NO_RESULT_POINTS = 2, 1
FIXTURES_EACH = 100  # that one task plays out, 10,000 times each


def _sides(rows: DataFrame, points1, points2) -> DataFrame:
    """(season, team, points) for both sides of each row; sides without a name are left out."""
    side = lambda team, points: F.struct(F.col(team).alias("team"), points.cast("long").alias("points"))
    return rows.select("*", F.inline(F.array(side("team1", points1), side("team2", points2)))).where("team is not null")


def current_points(matches: DataFrame, fixtures: DataFrame) -> DataFrame:
    """(season, team, points, to_play) of every team in the seasons of `fixtures`."""
    won = lambda team: F.when(F.col("winner") == F.col(team), WIN_POINTS).when(F.col("winner") == NO_RESULT, NO_RESULT_POINTS).otherwise(0)
    played = matches.join(fixtures.select("season").distinct(), "season", "left_semi")
    both = _sides(played, won("team1"), won("team2")).select("season", "team", "points", F.lit(0).alias("left"))
    ahead = _sides(fixtures, F.lit(0), F.lit(0)).select("season", "team", "points", F.lit(1).alias("left"))
    return both.unionByName(ahead).groupBy("season", "team").agg(F.sum("points").alias("points"), F.sum("left").alias("to_play"))


def points_table(matches: DataFrame) -> DataFrame:
    """(season, team, played, won, lost, no_results, points, position) from `matches`, one row per id.

    A match of a team against itself counts once. Teams level on points share a position.
    """
    teams = F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team")
    each = matches.where("season is not null").select("season", "winner", teams).where("team is not null")
    count = lambda condition: F.count_if(F.coalesce(condition, F.lit(False)))
    table = each.groupBy("season", "team").agg(
        F.count("*").alias("played"), count(F.col("winner") == F.col("team")).alias("won"), count(F.col("winner") == NO_RESULT).alias("no_results")
    )
    table = table.withColumn("points", F.col("won") * WIN_POINTS + F.col("no_results") * NO_RESULT_POINTS)
    position = F.rank().over(Window.partitionBy("season").orderBy(F.desc("points")))
    lost = F.col("played") - F.col("won") - F.col("no_results")
    return table.select("season", "team", "played", "won", lost.alias("lost"), "no_results", "points", position.alias("position"))


def simulate_points_table(matches: DataFrame, fixtures: DataFrame, runs: int = 10_000, seed: int = 42) -> DataFrame:
    """Expected points and chance of finishing first, for each team of the coming seasons.

    `fixtures` (fixture_id, season, team1, team2, team1_win_pct) are each won by
    one side in every run. Outcomes come from a hash of seed, fixture and run, so
    they are the same however the work is split. Teams level on top share a run.
    """
    fixtures = fixtures.where("season is not null")
    table = current_points(matches, fixtures)
    every_run = F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "fixture_id", "run"), 11) / F.lit(float(1 << 53))
    # Few rows become many here. Spark would join parts of so few bytes into one again, had they no set number.
    spread = dealt(fixtures, "fixture_id", rows_each=FIXTURES_EACH)
    winner = F.when(draw * 100 < F.col("team1_win_pct"), F.col("team1")).when(F.col("team1_win_pct").isNotNull(), F.col("team2"))
    played = spread.select("season", "fixture_id", "team1", "team2", "team1_win_pct", every_run)
    # Losers gain nothing, and every team has a row for each run below.
    won = played.select("season", "run", winner.alias("team"), F.lit(WIN_POINTS).cast("long").alias("points")).where("team is not null")
    start = table.select("season", every_run, "team", "points")
    final = won.unionByName(start).groupBy("season", "run", "team").agg(F.sum("points").alias("points"))
    one_run = Window.partitionBy("season", "run")  # a row a team
    placed = final.withColumn("top", F.col("points") == F.max("points").over(one_run))
    shares = placed.withColumn("share", F.when(F.col("top"), 1 / F.count_if("top").over(one_run)).otherwise(0.0))
    projected = shares.groupBy("season", "team").agg(
        (F.sum("points") / runs).alias("expected_points"), (F.sum("share") * 100 / runs).alias("first_pct")
    )
    return table.join(projected, ["season", "team"]).select("season", "team", "points", "to_play", "expected_points", "first_pct")
