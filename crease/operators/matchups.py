"""Deep-dive views: batter against bowler, innings worms, scoring by season and phase.

batter_vs_bowler is one partial-then-final aggregate per (batter, bowler).
The innings worm is a running sum per innings, a window over one innings (at
most a few hundred balls, however large the table). Season-and-phase rates
reduce balls to one row per (match, phase) before they meet the match table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expr import count_when, is_bowler_wicket, is_decided, is_legal, non_empty, phase, phase_order, ratio, rnd, sum_long, venue_name
from crease.functions.parts import dealt
from crease.operators.cleaning import distinct_matches, match_seasons

# What tells balls apart that share over, ball and arrival time.
TIE_BREAKERS = [
    "batting_team", "bowling_team", "batsman", "non_striker", "bowler", "is_super_over", "wide_runs", "bye_runs", "legbye_runs",
    "noball_runs", "penalty_runs", "batsman_runs", "extra_runs", "total_runs", "player_dismissed", "dismissal_kind", "fielder",
]


def batter_vs_bowler(deliveries: DataFrame) -> DataFrame:
    """Runs, balls faced and dismissals of every batter against every bowler.

    balls_faced excludes wides; dismissals are the bowler's wickets (kinds
    credited to the bowler) of that striker; strike_rate is runs per 100
    balls at 2 decimals, NULL with no ball faced.
    """
    d = deliveries.where(F.col("batsman").isNotNull() & F.col("bowler").isNotNull())
    agg = d.groupBy("batsman", "bowler").agg(
        sum_long("batsman_runs").alias("runs"),
        count_when(F.col("wide_runs") == 0).alias("balls_faced"),
        count_when(is_bowler_wicket() & (F.col("player_dismissed") == F.col("batsman"))).alias("dismissals"),
    )
    return agg.withColumn("strike_rate", rnd(ratio("runs", "balls_faced") * 100.0, 2))


def _without_replays(deliveries: DataFrame) -> DataFrame:
    """Identical rows once, laid out by innings so that what follows needs no other shuffle."""
    return dealt(deliveries, "match_id", "inning").dropDuplicates()


def innings_progression(deliveries: DataFrame) -> DataFrame:
    """Runs and wickets in each over of every innings, with running totals.

    One row per (match_id, inning, over) with a ball; cumulative figures add
    the overs up to and including this one. Balls with a NULL over are left
    out of the worm. Feed replays count once.
    """
    per_over = (
        _without_replays(deliveries).where(F.col("over").isNotNull())
        .groupBy("match_id", "inning", "over")
        .agg(
            sum_long("total_runs").alias("runs"),
            count_when(non_empty("player_dismissed")).alias("wickets"),
        )
    )
    so_far = Window.partitionBy("match_id", "inning").orderBy("over").rowsBetween(Window.unboundedPreceding, 0)
    return per_over.select(
        "match_id", "inning", "over", "runs", "wickets",
        F.sum("runs").over(so_far).cast("long").alias("cumulative_runs"),
        F.sum("wickets").over(so_far).cast("long").alias("cumulative_wickets"),
    )


def bowler_phase_analysis(deliveries: DataFrame) -> DataFrame:
    """Balls, runs conceded, wickets and economy of every bowler in each innings phase.

    Every fed row counts, replays included, so a bowler's phases add up to the
    career line. balls are legal deliveries; economy divides by overs at 1
    decimal, NULL without a legal ball.
    """
    agg = deliveries.where(F.col("bowler").isNotNull()).groupBy("bowler", phase().alias("phase"), phase_order().alias("phase_order")).agg(
        count_when(is_legal()).alias("balls"), sum_long("total_runs").alias("runs_conceded"), count_when(is_bowler_wicket()).alias("wickets"),
    )
    return agg.withColumn("economy", rnd(ratio("runs_conceded", rnd(F.col("balls") / 6.0, 1)), 2))


def venue_breakdown(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Matches, first-innings scores and how often the side batting first wins, for every venue.

    Spacing in a venue's name does not matter. Balls become one row per match
    and innings before they meet the match table.
    """
    played = distinct_matches(matches).select("id", venue_name("venue").alias("venue"), "winner").where("venue != ''")
    innings = deliveries.where("inning in (1, 2)").groupBy("match_id", "inning", "batting_team").agg(sum_long("total_runs").alias("runs"))
    scores = innings.groupBy("match_id").agg(
        F.sum(F.when(F.col("inning") == 1, F.col("runs"))).alias("first"), F.sum(F.when(F.col("inning") == 2, F.col("runs"))).alias("second"),
        F.collect_set(F.when(F.col("inning") == 1, F.col("batting_team"))).alias("batted_first"),
    )
    rows = played.join(scores, F.col("id") == F.col("match_id"), "left")
    decided = is_decided() & F.col("first").isNotNull()
    agg = rows.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"), rnd(F.avg("first"), 1).alias("avg_first_innings_score"),
        F.max(F.greatest("first", "second")).alias("highest_score"), count_when(decided).alias("decided"),
        count_when(decided & F.array_contains("batted_first", F.col("winner"))).alias("bat_first_wins"),
    )
    return agg.withColumn("bat_first_win_pct", rnd(ratio("bat_first_wins", "decided") * 100.0, 1))


def season_phase_run_rates(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Balls, runs and runs per ball in each (season, innings phase).

    Balls of matches without a match row are out. runs_per_ball is at 3
    decimals.
    """
    per_match = deliveries.groupBy("match_id", phase().alias("phase"), phase_order().alias("phase_order")).agg(
        F.count(F.lit(1)).alias("balls"), sum_long("total_runs").alias("runs")
    )
    seasons = match_seasons(matches).withColumnRenamed("id", "match_id")
    agg = per_match.join(seasons, "match_id").groupBy("season", "phase", "phase_order").agg(
        sum_long("balls").alias("balls"), sum_long("runs").alias("runs")
    )
    return agg.withColumn("runs_per_ball", rnd(ratio("runs", "balls"), 3))


def partnerships(deliveries: DataFrame) -> DataFrame:
    """Runs and balls added by each pair of batters together in every innings.

    The pair is the striker and non-striker, unordered (batter_a first in
    code-point order). runs counts every run scored while they batted
    together, extras included; balls counts deliveries other than wides;
    ended_by_wicket is true when a ball of theirs dismissed someone. Feed
    replays count once.
    """
    d = _without_replays(deliveries).where(F.col("batsman").isNotNull() & F.col("non_striker").isNotNull())
    return (
        d.groupBy(
            "match_id", "inning",
            F.least("batsman", "non_striker").alias("batter_a"),
            F.greatest("batsman", "non_striker").alias("batter_b"),
        )
        .agg(
            sum_long("total_runs").alias("runs"),
            count_when(F.col("wide_runs") == 0).alias("balls"),
            F.max(non_empty("player_dismissed")).alias("ended_by_wicket"),
        )
    )


def fall_of_wickets(deliveries: DataFrame) -> DataFrame:
    """The team score, over and ball at each dismissal of every innings.

    Feed replays count once (identical rows are one ball). Balls are taken in
    (over, ball) order within the innings, balls with a NULL over last;
    received_at and then the other columns break ties. wicket is the running number of
    dismissals; score is the innings' total_runs up to and including the
    dismissal ball.

    One shuffle on (match_id, inning): removing replays and the running
    sums both work inside those partitions, and an innings is at most a few
    hundred balls.
    """
    innings = _without_replays(deliveries)
    order = ["over", "ball", "received_at", *TIE_BREAKERS]
    so_far = (
        Window.partitionBy("match_id", "inning")
        .orderBy(*[F.col(c).asc_nulls_last() for c in order])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    out = non_empty("player_dismissed")
    running = innings.select(
        "match_id", "inning", "over", "ball", "player_dismissed", out.alias("_out"),
        F.sum("total_runs").over(so_far).cast("long").alias("score"),
        F.count_if(out).over(so_far).alias("wicket"),
    )
    return running.where(F.col("_out")).select("match_id", "inning", "wicket", "player_dismissed", "score", "over", "ball")


# Reference SQL (DuckDB dialect), stating each result independently of the
# Spark plans above.

FALL_OF_WICKETS_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM deliveries),
r AS (
  SELECT match_id, inning, "over", ball, player_dismissed,
         (player_dismissed IS NOT NULL AND player_dismissed <> '') AS is_out,
         SUM(total_runs) OVER w::BIGINT AS score,
         COUNT(*) FILTER (WHERE player_dismissed IS NOT NULL AND player_dismissed <> '') OVER w AS wicket
  FROM b WINDOW w AS (PARTITION BY match_id, inning ORDER BY "over" ASC NULLS LAST, ball ASC NULLS LAST,
                      received_at ASC NULLS LAST, {", ".join(f"{c} ASC NULLS LAST" for c in TIE_BREAKERS)} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT match_id, inning, wicket, player_dismissed, score, "over", ball FROM r WHERE is_out
"""

PARTNERSHIPS_SQL = """
SELECT match_id, inning, least(batsman, non_striker) AS batter_a, greatest(batsman, non_striker) AS batter_b,
       COALESCE(SUM(total_runs), 0)::BIGINT AS runs, COUNT(*) FILTER (WHERE wide_runs = 0) AS balls,
       bool_or(player_dismissed IS NOT NULL AND player_dismissed <> '') AS ended_by_wicket
FROM (SELECT DISTINCT * FROM deliveries) WHERE batsman IS NOT NULL AND non_striker IS NOT NULL GROUP BY 1, 2, 3, 4
"""

BATTER_VS_BOWLER_SQL = """
SELECT batsman, bowler, COALESCE(SUM(batsman_runs), 0)::BIGINT AS runs,
       COUNT(*) FILTER (WHERE wide_runs = 0) AS balls_faced,
       COUNT(*) FILTER (WHERE dismissal_kind IN ('caught', 'bowled', 'lbw', 'caught and bowled', 'stumped', 'hit wicket')
                        AND player_dismissed = batsman) AS dismissals,
       CASE WHEN COUNT(*) FILTER (WHERE wide_runs = 0) = 0 THEN NULL
            ELSE round_even(SUM(batsman_runs)::DOUBLE / COUNT(*) FILTER (WHERE wide_runs = 0) * 100 * 100, 0) / 100
       END AS strike_rate
FROM deliveries WHERE batsman IS NOT NULL AND bowler IS NOT NULL GROUP BY 1, 2
"""

INNINGS_PROGRESSION_SQL = """
WITH o AS (
  SELECT match_id, inning, "over", COALESCE(SUM(total_runs), 0)::BIGINT AS runs,
         COUNT(*) FILTER (WHERE player_dismissed IS NOT NULL AND player_dismissed <> '') AS wickets
  FROM (SELECT DISTINCT * FROM deliveries) WHERE "over" IS NOT NULL GROUP BY 1, 2, 3)
SELECT match_id, inning, "over", runs, wickets,
       SUM(runs) OVER w::BIGINT AS cumulative_runs, SUM(wickets) OVER w::BIGINT AS cumulative_wickets
FROM o WINDOW w AS (PARTITION BY match_id, inning ORDER BY "over" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

SEASON_PHASE_RUN_RATES_SQL = """
WITH s AS (SELECT id, ANY_VALUE(season) AS season FROM match_info GROUP BY id),
p AS (
  SELECT s.season,
         CASE WHEN d."over" <= 6 THEN 'Powerplay (1-6)' WHEN d."over" <= 15 THEN 'Middle (7-15)' ELSE 'Death (16-20)' END AS phase,
         CASE WHEN d."over" <= 6 THEN 1 WHEN d."over" <= 15 THEN 2 ELSE 3 END AS phase_order,
         d.total_runs
  FROM deliveries d JOIN s ON d.match_id = s.id)
SELECT season, phase, phase_order::INT AS phase_order, COUNT(*) AS balls, COALESCE(SUM(total_runs), 0)::BIGINT AS runs,
       round_even(SUM(total_runs)::DOUBLE / COUNT(*) * 1000, 0) / 1000 AS runs_per_ball
FROM p GROUP BY 1, 2, 3
"""

BOWLER_PHASE_ANALYSIS_SQL = """
WITH a AS (
  SELECT bowler, CASE WHEN "over" <= 6 THEN 'Powerplay (1-6)' WHEN "over" <= 15 THEN 'Middle (7-15)' ELSE 'Death (16-20)' END AS phase,
         (CASE WHEN "over" <= 6 THEN 1 WHEN "over" <= 15 THEN 2 ELSE 3 END)::INT AS phase_order,
         COUNT(*) FILTER (WHERE wide_runs = 0 AND noball_runs = 0) AS balls, SUM(total_runs)::BIGINT AS runs_conceded,
         COUNT(*) FILTER (WHERE dismissal_kind IN ('caught', 'bowled', 'lbw', 'caught and bowled', 'stumped', 'hit wicket')) AS wickets
  FROM deliveries WHERE bowler IS NOT NULL GROUP BY 1, 2, 3)
SELECT *, CASE WHEN balls > 0 THEN round_even(runs_conceded / (round_even(balls / 6 * 10, 0) / 10) * 100, 0) / 100 END AS economy FROM a
"""

VENUE_BREAKDOWN_SQL = """
WITH m AS (
  SELECT id, trim(replace(regexp_replace(ANY_VALUE(venue), ' +', ' ', 'g'), ' ,', ',')) AS venue, ANY_VALUE(winner) AS winner
  FROM match_info GROUP BY id),
s AS (
  SELECT match_id, SUM(total_runs) FILTER (WHERE inning = 1) AS a, SUM(total_runs) FILTER (WHERE inning = 2) AS b,
         list(DISTINCT batting_team) FILTER (WHERE inning = 1) AS sides
  FROM deliveries GROUP BY 1),
r AS (SELECT m.*, s.*, winner IS NOT NULL AND winner <> 'No Result' AND a IS NOT NULL AS done FROM m LEFT JOIN s ON id = match_id WHERE venue <> '')
SELECT venue, COUNT(*) AS matches, round_even(AVG(a) * 10, 0) / 10 AS avg_first_innings_score, MAX(greatest(a, b))::BIGINT AS highest_score,
       COUNT(*) FILTER (WHERE done) AS decided, COUNT(*) FILTER (WHERE done AND list_contains(sides, winner)) AS bat_first_wins,
       CASE WHEN COUNT(*) FILTER (WHERE done) > 0
            THEN round_even(COUNT(*) FILTER (WHERE done AND list_contains(sides, winner)) / COUNT(*) FILTER (WHERE done) * 100 * 10, 0) / 10 END
         AS bat_first_win_pct
FROM r GROUP BY venue
"""

REFERENCE_SQL = {
    "bowler_phase_analysis": BOWLER_PHASE_ANALYSIS_SQL,
    "venue_breakdown": VENUE_BREAKDOWN_SQL,
    "batter_vs_bowler": BATTER_VS_BOWLER_SQL,
    "innings_progression": INNINGS_PROGRESSION_SQL,
    "season_phase_run_rates": SEASON_PHASE_RUN_RATES_SQL,
    "partnerships": PARTNERSHIPS_SQL,
    "fall_of_wickets": FALL_OF_WICKETS_SQL,
}
