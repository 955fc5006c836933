"""Global filters of the dashboard and the value domains of its pickers.

The team filter selects matches, so opponents' players and balls stay in
every downstream result. Deliveries follow the surviving matches through a
semi join, which Catalyst can turn into a broadcast or, at run time, a bloom
filter on the ball-by-ball scan; the match ids never pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expr import is_decided


def filter_seasons(matches: DataFrame, lo: int | None = None, hi: int | None = None) -> DataFrame:
    """Matches with lo <= season <= hi; a missing bound is open."""
    cond = F.col("season").isNotNull()
    if lo is not None:
        cond &= F.col("season") >= F.lit(lo)
    if hi is not None:
        cond &= F.col("season") <= F.lit(hi)
    return matches.where(cond)


def filter_teams(matches: DataFrame, teams: Sequence[str] | None = None) -> DataFrame:
    """Matches where either side is listed (exact text); empty keeps all."""
    teams = list(teams or [])
    if not teams:
        return matches
    return matches.where(F.col("team1").isin(teams) | F.col("team2").isin(teams))


def filter_matches(matches: DataFrame, lo: int | None = None, hi: int | None = None,
                   teams: Sequence[str] | None = None) -> DataFrame:
    """Both global filters: a season range and a team selection."""
    return filter_teams(filter_seasons(matches, lo, hi), teams)


def filter_deliveries(deliveries: DataFrame, matches: DataFrame, lo: int | None = None,
                      hi: int | None = None) -> DataFrame:
    """Balls of the given matches, each stored row once (a semi join).

    When the balls carry their season (the stored, season-partitioned
    layout) and a season range is given, the range is also applied to the
    balls directly, so the scan skips whole season folders before the join.
    """
    if "season" in deliveries.columns and (lo is not None or hi is not None):
        deliveries = filter_seasons(deliveries, lo, hi)
    ids = matches.select(F.col("id").alias("match_id"))
    return deliveries.join(ids, "match_id", "left_semi")


def decided_matches(matches: DataFrame) -> DataFrame:
    """Matches whose winner is neither NULL nor 'No Result'."""
    return matches.where(is_decided())


def season_domain(matches: DataFrame) -> DataFrame:
    """Distinct seasons, flagging the first and last as the default range.

    The window spans the distinct seasons only, a handful of rows.
    """
    seasons = matches.where(F.col("season").isNotNull()).select("season").distinct()
    everything = Window.partitionBy()
    return seasons.select(
        "season",
        (F.col("season") == F.min("season").over(everything)).alias("is_first"),
        (F.col("season") == F.max("season").over(everything)).alias("is_last"),
    )


def team_domain(matches: DataFrame) -> DataFrame:
    """Every team name that is either side of a match, with its match count."""
    per_match = matches.where(F.col("id").isNotNull()).select(
        "id", F.explode(F.array_distinct(F.array("team1", "team2"))).alias("team")
    )
    return (
        per_match.where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(F.count_distinct("id").alias("matches"))
    )


def batter_domain(deliveries: DataFrame) -> DataFrame:
    """Every distinct striker name, exactly as stored."""
    return deliveries.where(F.col("batsman").isNotNull()).select("batsman").distinct()


# Reference SQL (DuckDB dialect), stating each result independently of the
# Spark plan above.

FILTER_SEASONS_SQL = "SELECT * FROM match_info WHERE season BETWEEN 2010 AND 2015"

FILTER_TEAMS_SQL = """
SELECT * FROM match_info WHERE team1 IN ('Velmora Tuskers') OR team2 IN ('Velmora Tuskers')
"""

FILTER_DELIVERIES_SQL = """
SELECT * FROM deliveries WHERE match_id IN (
  SELECT id FROM match_info WHERE season BETWEEN 2010 AND 2015
    AND (team1 IN ('Velmora Tuskers') OR team2 IN ('Velmora Tuskers')))
"""

DECIDED_MATCHES_SQL = "SELECT * FROM match_info WHERE winner IS NOT NULL AND winner <> 'No Result'"

SEASON_DOMAIN_SQL = """
SELECT season, season = MIN(season) OVER () AS is_first, season = MAX(season) OVER () AS is_last
FROM (SELECT DISTINCT season FROM match_info WHERE season IS NOT NULL)
"""

TEAM_DOMAIN_SQL = """
SELECT team, COUNT(DISTINCT id) AS matches FROM
  (SELECT id, team1 AS team FROM match_info UNION ALL SELECT id, team2 FROM match_info)
WHERE team IS NOT NULL GROUP BY 1
"""

BATTER_DOMAIN_SQL = "SELECT DISTINCT batsman FROM deliveries WHERE batsman IS NOT NULL"
