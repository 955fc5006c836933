"""Bowling: career scorecard with best figures, leaders, deep-dive, dismissals.

One aggregate per (bowler, match) feeds everything. The best match is the
maximum of a (wickets, -runs, -match_id) struct, an ordinary aggregate with a
partial step, so the best figures need neither a join nor a window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expr import (
    count_when,
    decimal_overs,
    is_bowler_wicket,
    is_legal,
    non_empty,
    pct,
    phase,
    phase_order,
    ratio,
    rnd,
    sum_long,
)
from crease.operators.batting import top_by
from crease.operators.cleaning import match_seasons

PLAYER = "bowler"


def bowler_match_lines(deliveries: DataFrame) -> DataFrame:
    """Per (bowler, match_id): legal balls, runs conceded (all total_runs), wickets."""
    return (
        deliveries.where(F.col(PLAYER).isNotNull())
        .groupBy(PLAYER, "match_id")
        .agg(
            count_when(is_legal()).alias("legal_balls"),
            sum_long("total_runs").alias("runs_conceded"),
            count_when(is_bowler_wicket()).alias("wickets"),
        )
    )


def career_totals(lines: DataFrame) -> DataFrame:
    best = F.max(
        F.when(
            F.col("wickets") > 0,
            F.struct(
                F.col("wickets").alias("w"),
                (-F.col("runs_conceded")).alias("neg_r"),
                (-F.col("match_id")).alias("neg_m"),
            ),
        )
    )
    return lines.groupBy(PLAYER).agg(
        sum_long("legal_balls").alias("legal_balls"),
        sum_long("runs_conceded").alias("runs_conceded"),
        sum_long("wickets").alias("wickets"),
        F.count(F.lit(1)).alias("matches"),
        best.alias("_best"),
    )


def with_bowling_ratios(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "overs": decimal_overs("legal_balls"),
        }
    ).withColumns(
        {
            "economy": rnd(ratio("runs_conceded", "overs"), 2),
            "average": F.when(F.col("wickets") == 0, F.lit(float("inf"))).otherwise(
                rnd(ratio("runs_conceded", "wickets"), 2)
            ),
        }
    )


def best_figures_text(best: str = "_best") -> F.Column:
    return F.coalesce(
        F.concat(
            F.col(f"{best}.w").cast("string"), F.lit("/"), (-F.col(f"{best}.neg_r")).cast("string")
        ),
        F.lit("0/0"),
    )


def bowling_scorecard(deliveries: DataFrame, min_overs: float = 10) -> DataFrame:
    """Career bowling line per bowler with at least `min_overs` overs.

    overs is legal balls / 6 at one decimal (63 balls is 10.5). Runs
    conceded include byes, leg byes and penalties. Economy divides by the
    rounded overs; the average is +Infinity without a wicket.
    """
    return scorecard_from_lines(bowler_match_lines(deliveries), min_overs)


def scorecard_from_lines(lines: DataFrame, min_overs: float = 10) -> DataFrame:
    """The career bowling scorecard from per-(bowler, match) lines (see `bowler_match_lines`)."""
    card = with_bowling_ratios(career_totals(lines))
    return card.where(F.col("overs") >= F.lit(float(min_overs))).select(
        PLAYER,
        "overs",
        "runs_conceded",
        "wickets",
        "matches",
        best_figures_text().alias("best_figures"),
        "economy",
        "average",
    )


def best_bowling_figures(deliveries: DataFrame) -> DataFrame:
    """Each bowler's best match: most wickets, then fewest runs, then lowest id."""
    lines = bowler_match_lines(deliveries).where(F.col("wickets") > 0)
    best = lines.groupBy(PLAYER).agg(
        F.max(
            F.struct(
                F.col("wickets").alias("w"),
                (-F.col("runs_conceded")).alias("neg_r"),
                (-F.col("match_id")).alias("neg_m"),
            )
        ).alias("_best")
    )
    return best.select(
        PLAYER,
        F.col("_best.w").alias("best_wickets"),
        (-F.col("_best.neg_r")).alias("best_runs"),
        best_figures_text().alias("best_figures"),
        (-F.col("_best.neg_m")).alias("best_match_id"),
    )


def top_wicket_takers(deliveries: DataFrame, n: int = 15, min_overs: float = 10) -> DataFrame:
    """The n leading wicket takers with at least `min_overs` overs."""
    card = bowling_scorecard(deliveries, min_overs)
    return top_by(card, n, [F.desc("wickets"), F.asc(PLAYER)]).select("rank", PLAYER, "wickets", "overs")


def economy_vs_wickets(deliveries: DataFrame, min_overs: float = 10) -> DataFrame:
    """Economy, wickets, overs and average of every qualified bowler."""
    return bowling_scorecard(deliveries, min_overs).select(PLAYER, "economy", "wickets", "overs", "average")


def bowler_timeline(deliveries: DataFrame, matches: DataFrame, bowler: str | None = None) -> DataFrame:
    """Per (bowler, match): legal balls, runs conceded, wickets and season."""
    d = deliveries if bowler is None else deliveries.where(F.col(PLAYER) == F.lit(bowler))
    lines = bowler_match_lines(d)
    seasons = match_seasons(matches).withColumnRenamed("id", "match_id")
    return lines.join(seasons, "match_id", "left").select(
        PLAYER, "match_id", "legal_balls", "runs_conceded", "wickets", "season"
    )


def dismissal_breakdown(deliveries: DataFrame, bowler: str | None = None) -> DataFrame:
    """Count and share of each dismissal kind, overall and per bowler.

    Overall rows have a NULL bowler. Both levels come from one aggregate
    with two grouping sets; shares divide by the level's total through a
    window over the aggregated rows (at most one row per kind per bowler).
    """
    d = deliveries.where(non_empty("dismissal_kind"))
    if bowler is not None:
        d = d.where(F.col(PLAYER) == F.lit(bowler))
    grouped = d.groupingSets(
        [[PLAYER, "dismissal_kind"], ["dismissal_kind"]], PLAYER, "dismissal_kind"
    ).agg(F.count(F.lit(1)).alias("dismissals"), F.grouping(PLAYER).alias("_level"))
    # _level 0: per bowler (drop rows whose bowler is NULL in the data);
    # _level 1: overall, the bowler aggregated away.
    grouped = grouped.where((F.col("_level") == 1) | F.col(PLAYER).isNotNull())
    total = F.sum("dismissals").over(Window.partitionBy("_level", PLAYER))
    return grouped.select(
        F.when(F.col("_level") == 0, F.col(PLAYER)).alias(PLAYER),
        "dismissal_kind",
        "dismissals",
        (ratio("dismissals", total) * 100.0).alias("share_pct"),
    )


def team_bowling_leaders(deliveries: DataFrame, matches: DataFrame, teams: list[str], n: int = 10,
                         min_overs: float = 10) -> DataFrame:
    """Top wicket takers over the balls of the selected teams' matches."""
    from crease.operators.filters import filter_deliveries, filter_teams

    balls = filter_deliveries(deliveries, filter_teams(matches, teams))
    card = bowling_scorecard(balls, min_overs)
    return top_by(card, n, [F.desc("wickets"), F.asc(PLAYER)]).select(
        "rank", PLAYER, "wickets", "overs", "runs_conceded", "economy"
    )


def bowler_dot_balls(deliveries: DataFrame) -> DataFrame:
    """Share of dot balls and of boundaries conceded by every bowler in each innings phase.

    A dot ball adds nothing to the score, byes and leg-byes included; wides and no-balls count as deliveries.
    """
    phases = deliveries.where("bowler is not null").groupBy("bowler", phase().alias("phase"), phase_order().alias("phase_order")).agg(
        F.count("*").alias("deliveries"),
        count_when(F.col("total_runs") == 0).alias("dots"),
        count_when(F.col("batsman_runs").isin(4, 6)).alias("boundaries"),
    )
    share = lambda part: rnd(pct(part, "deliveries"), 1)
    return phases.select("*", share("dots").alias("dot_pct"), share("boundaries").alias("boundary_pct"))


# Reference SQL (DuckDB dialect), stating each result independently of the
# Spark plan above. Rounding half to even: round_even(x * 10^d, 0) / 10^d.

_WICKET_SQL = "dismissal_kind IN ('caught', 'bowled', 'lbw', 'caught and bowled', 'stumped', 'hit wicket')"

BOWLING_SCORECARD_SQL = f"""
WITH pm AS (
  SELECT bowler, match_id, SUM(total_runs) AS r, COUNT(*) FILTER (WHERE {_WICKET_SQL}) AS w
  FROM deliveries WHERE bowler IS NOT NULL GROUP BY 1, 2),
best AS (
  SELECT bowler, arg_max(w::VARCHAR || '/' || r::VARCHAR, (w, -r, -match_id)) AS best_figures
  FROM pm WHERE w > 0 GROUP BY 1),
c AS (
  SELECT bowler, round_even(COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) / 6.0 * 10, 0) / 10 AS overs,
         SUM(total_runs)::BIGINT AS runs_conceded, COUNT(*) FILTER (WHERE {_WICKET_SQL}) AS wickets,
         COUNT(DISTINCT match_id) AS matches
  FROM deliveries WHERE bowler IS NOT NULL GROUP BY 1)
SELECT c.bowler, c.overs, c.runs_conceded, c.wickets, c.matches, COALESCE(best.best_figures, '0/0') AS best_figures,
       CASE WHEN c.overs = 0 THEN NULL ELSE round_even(c.runs_conceded / c.overs * 100, 0) / 100 END AS economy,
       CASE WHEN c.wickets = 0 THEN 'Infinity'::DOUBLE ELSE round_even(c.runs_conceded::DOUBLE / c.wickets * 100, 0) / 100 END AS average
FROM c LEFT JOIN best USING (bowler) WHERE c.overs >= 10
"""

BEST_BOWLING_FIGURES_SQL = f"""
WITH pm AS (
  SELECT bowler, match_id, SUM(total_runs)::BIGINT AS r, COUNT(*) FILTER (WHERE {_WICKET_SQL}) AS w
  FROM deliveries WHERE bowler IS NOT NULL GROUP BY 1, 2),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY bowler ORDER BY w DESC, r ASC, match_id ASC) AS rn FROM pm WHERE w > 0)
SELECT bowler, w AS best_wickets, r AS best_runs, w::VARCHAR || '/' || r::VARCHAR AS best_figures, match_id AS best_match_id
FROM ranked WHERE rn = 1
"""

TOP_WICKET_TAKERS_SQL = f"""
WITH c AS (
  SELECT bowler, COUNT(*) FILTER (WHERE {_WICKET_SQL}) AS wickets,
         round_even(COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) / 6.0 * 10, 0) / 10 AS overs
  FROM deliveries WHERE bowler IS NOT NULL GROUP BY 1)
SELECT * FROM (SELECT (ROW_NUMBER() OVER (ORDER BY wickets DESC, bowler))::INT AS rank, bowler, wickets, overs
               FROM c WHERE overs >= 10) WHERE rank <= 15
"""

ECONOMY_VS_WICKETS_SQL = f"""
WITH c AS (
  SELECT bowler, round_even(COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) / 6.0 * 10, 0) / 10 AS overs,
         SUM(total_runs)::BIGINT AS runs, COUNT(*) FILTER (WHERE {_WICKET_SQL}) AS wickets
  FROM deliveries WHERE bowler IS NOT NULL GROUP BY 1)
SELECT bowler, CASE WHEN overs = 0 THEN NULL ELSE round_even(runs / overs * 100, 0) / 100 END AS economy,
       wickets, overs,
       CASE WHEN wickets = 0 THEN 'Infinity'::DOUBLE ELSE round_even(runs::DOUBLE / wickets * 100, 0) / 100 END AS average
FROM c WHERE overs >= 10
"""

BOWLER_TIMELINE_SQL = f"""
WITH s AS (SELECT id, ANY_VALUE(season) AS season FROM match_info GROUP BY id)
SELECT d.bowler, d.match_id, COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS legal_balls,
       SUM(total_runs)::BIGINT AS runs_conceded, COUNT(*) FILTER (WHERE {_WICKET_SQL}) AS wickets, s.season
FROM deliveries d LEFT JOIN s ON d.match_id = s.id WHERE d.bowler IS NOT NULL
GROUP BY d.bowler, d.match_id, s.season
"""

DISMISSAL_BREAKDOWN_SQL = """
WITH k AS (SELECT bowler, dismissal_kind FROM deliveries WHERE dismissal_kind IS NOT NULL AND dismissal_kind <> ''),
overall AS (SELECT NULL::VARCHAR AS bowler, dismissal_kind, COUNT(*) AS dismissals FROM k GROUP BY 2),
per AS (SELECT bowler, dismissal_kind, COUNT(*) AS dismissals FROM k WHERE bowler IS NOT NULL GROUP BY 1, 2),
u AS (SELECT * FROM overall UNION ALL SELECT * FROM per)
SELECT bowler, dismissal_kind, dismissals,
       dismissals::DOUBLE / SUM(dismissals) OVER (PARTITION BY bowler) * 100 AS share_pct
FROM u
"""

TEAM_BOWLING_LEADERS_SQL = f"""
WITH b AS (SELECT * FROM deliveries WHERE match_id IN
             (SELECT id FROM match_info WHERE team1 IN ('Velmora Tuskers') OR team2 IN ('Velmora Tuskers'))),
c AS (
  SELECT bowler, COUNT(*) FILTER (WHERE {_WICKET_SQL}) AS wickets,
         round_even(COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) / 6.0 * 10, 0) / 10 AS overs,
         SUM(total_runs)::BIGINT AS runs_conceded
  FROM b WHERE bowler IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT (ROW_NUMBER() OVER (ORDER BY wickets DESC, bowler))::INT AS rank, bowler, wickets, overs, runs_conceded,
         CASE WHEN overs = 0 THEN NULL ELSE round_even(runs_conceded / overs * 100, 0) / 100 END AS economy
  FROM c WHERE overs >= 10) WHERE rank <= 10
"""

BOWLER_DOT_BALLS_SQL = """
WITH p AS (
  SELECT bowler, CASE WHEN "over" <= 6 THEN 1 WHEN "over" <= 15 THEN 2 ELSE 3 END AS phase_order, total_runs, batsman_runs
  FROM deliveries WHERE bowler IS NOT NULL),
c AS (SELECT bowler, phase_order, COUNT(*) AS deliveries, COUNT(*) FILTER (WHERE total_runs = 0) AS dots,
             COUNT(*) FILTER (WHERE batsman_runs IN (4, 6)) AS boundaries FROM p GROUP BY 1, 2)
SELECT bowler, ['Powerplay (1-6)', 'Middle (7-15)', 'Death (16-20)'][phase_order] AS phase, phase_order::INT AS phase_order,
       deliveries, dots, boundaries, round_even(dots::DOUBLE / deliveries * 100 * 10, 0) / 10 AS dot_pct,
       round_even(boundaries::DOUBLE / deliveries * 100 * 10, 0) / 10 AS boundary_pct
FROM c
"""
