"""Batting: career and season scorecards, timelines, form, phases, leaders.

Every figure comes from one pass over the ball-by-ball table. Each delivery
yields a record for its striker and, when someone is out, one for the
dismissed player (who may be the non-striker). Those records are aggregated
per (player, match) and then per player. Both steps aggregate partially
before their shuffles, so a batter who appears on a third of all rows still
moves only one row per map task and match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expr import (
    count_when,
    non_empty,
    phase,
    phase_order,
    ratio,
    rnd,
    sum_long,
)
from crease.operators.cleaning import match_seasons
from crease.operators.windows import trailing_window

PLAYER = "batsman"


def _player_records(deliveries: DataFrame, keep: list[str]) -> DataFrame:
    """One record per striker per row, plus one per dismissed player."""
    striker = F.struct(
        F.col("batsman").alias(PLAYER),
        F.lit(True).alias("on_strike"),
    )
    dismissed = F.struct(
        F.col("player_dismissed").alias(PLAYER),
        F.lit(False).alias("on_strike"),
    )
    records = F.when(non_empty("player_dismissed"), F.array(striker, dismissed)).otherwise(F.array(striker))
    return deliveries.select(*keep, "batsman_runs", "wide_runs", F.inline(records)).where(
        F.col(PLAYER).isNotNull()
    )


def batter_match_lines(deliveries: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Per (batsman, match_id[, extra keys]): runs and balls as striker, outs.

    faced is the number of rows as striker; a player who was only dismissed
    (a non-striker run out) has faced = 0 and is not an innings.
    """
    keys = (extra_keys or []) + ["match_id"]
    rec = _player_records(deliveries, keys)
    on = F.col("on_strike")
    return rec.groupBy(PLAYER, *keys).agg(
        F.sum(F.when(on, F.col("batsman_runs"))).cast("long").alias("runs"),
        count_when(on & (F.col("wide_runs") == 0)).alias("balls_faced"),
        count_when(on & (F.col("batsman_runs") == 4)).alias("fours"),
        count_when(on & (F.col("batsman_runs") == 6)).alias("sixes"),
        count_when(on).alias("faced"),
        count_when(~on).alias("outs"),
    )


def career_totals(lines: DataFrame, keys: list[str]) -> DataFrame:
    played = F.col("faced") > 0
    return lines.groupBy(*keys).agg(
        sum_long(F.when(played, F.col("runs"))).alias("runs"),
        sum_long("balls_faced").alias("balls_faced"),
        sum_long("fours").alias("fours"),
        sum_long("sixes").alias("sixes"),
        count_when(played).alias("innings"),
        sum_long("outs").alias("dismissals"),
        F.max(F.when(played, F.coalesce(F.col("runs"), F.lit(0)))).cast("long").alias("highest_score"),
    )


def with_batting_ratios(df: DataFrame) -> DataFrame:
    """strike_rate (NULL with no ball faced) and average (runs if never out)."""
    return df.withColumns(
        {
            "strike_rate": rnd(ratio("runs", "balls_faced") * 100.0, 2),
            "average": F.when(F.col("dismissals") == 0, F.col("runs").cast("double")).otherwise(
                rnd(ratio("runs", "dismissals"), 2)
            ),
        }
    )


SCORECARD_COLUMNS = [
    "batsman", "runs", "balls_faced", "fours", "sixes", "innings", "dismissals",
    "highest_score", "strike_rate", "average",
]


def batting_scorecard(deliveries: DataFrame, min_innings: int = 5) -> DataFrame:
    """Career batting line per striker with at least `min_innings` innings.

    An innings is a match in which the player took strike (both innings of a
    super-over match count once). Dismissals count rows naming the player as
    dismissed, whoever was on strike; someone out without facing has no row.
    """
    return scorecard_from_lines(batter_match_lines(deliveries), min_innings)


def scorecard_from_lines(lines: DataFrame, min_innings: int = 5) -> DataFrame:
    """The career scorecard from per-(player, match) lines (see `batter_match_lines`)."""
    career = career_totals(lines, [PLAYER])
    return with_batting_ratios(
        career.where(F.col("innings") >= F.greatest(F.lit(min_innings), F.lit(1)))
    ).select(*SCORECARD_COLUMNS)


def batting_scorecard_by_season(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Batting line per (season, batter), for every season at once.

    Deliveries are reduced to one row per (player, match) before they meet the
    match table, so the join moves per-match lines, not balls. Balls of
    matches without a match row are out (inner join).
    """
    lines = batter_match_lines(deliveries)
    seasons = match_seasons(matches).withColumnRenamed("id", "match_id")
    joined = lines.join(seasons, "match_id", "inner")
    per_season = career_totals(joined, ["season", PLAYER]).where(F.col("innings") > 0)
    return with_batting_ratios(per_season).select(
        "season", PLAYER, "runs", "balls_faced", "innings", "dismissals", "strike_rate", "average"
    )


def top_by(df: DataFrame, n: int, order: list, rank_col: str = "rank") -> DataFrame:
    """The first n rows in `order`, numbered 1..n.

    orderBy + limit plans as a top-k (TakeOrderedAndProject): each task keeps
    n rows, so nothing but n rows per task reaches the final merge. The rank
    is taken after the limit, over at most n rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_run_scorers(deliveries: DataFrame, n: int = 15, min_innings: int = 5) -> DataFrame:
    """The n leading run scorers with at least `min_innings` innings."""
    card = batting_scorecard(deliveries, min_innings)
    return top_by(card, n, [F.desc("runs"), F.asc(PLAYER)]).select("rank", PLAYER, "runs", "innings")


def qualified_batters(deliveries: DataFrame, n: int = 50, min_innings: int = 10) -> DataFrame:
    """Strike rate against average for the top n scorers with enough innings."""
    card = batting_scorecard(deliveries, min_innings)
    return top_by(card, n, [F.desc("runs"), F.asc(PLAYER)]).select(
        "rank", PLAYER, "average", "strike_rate", "runs", "innings"
    )


def batter_timeline(deliveries: DataFrame, matches: DataFrame, batsman: str | None = None) -> DataFrame:
    """Runs per (batter, match) as striker, with the season of the match.

    Aggregated before the join, so only per-match lines meet the match
    table; a match without a row keeps a NULL season.
    """
    d = deliveries.where(F.col("batsman").isNotNull())
    if batsman is not None:
        d = d.where(F.col("batsman") == F.lit(batsman))
    runs = d.groupBy(PLAYER, "match_id").agg(sum_long("batsman_runs").alias("runs"))
    seasons = match_seasons(matches).withColumnRenamed("id", "match_id")
    return runs.join(seasons, "match_id", "left").select(PLAYER, "match_id", "runs", "season")


def batter_rolling_form(deliveries: DataFrame, window: int = 10, min_matches: int = 3,
                        batsman: str | None = None, bucket_width: int | None = None) -> DataFrame:
    """Runs per match with the mean of the trailing `window` matches.

    The window holds this match and up to window-1 earlier ones of the same
    batter, by match_id; the mean is shown once it holds `min_matches`.
    The window is computed in match-id ranges (see `trailing_window`), so a
    batter with a huge career is spread over many tasks.
    """
    d = deliveries.where(F.col("batsman").isNotNull())
    if batsman is not None:
        d = d.where(F.col("batsman") == F.lit(batsman))
    runs = d.groupBy(PLAYER, "match_id").agg(sum_long("batsman_runs").alias("runs"))
    rolled = trailing_window(runs, [PLAYER], "match_id", "runs", window, bucket_width=bucket_width)
    return rolled.select(
        PLAYER,
        "match_id",
        "runs",
        F.col("n_in_window").cast("int").alias("n_in_window"),
        F.when(F.col("n_in_window") >= min_matches, F.col("window_avg")).alias("rolling_avg"),
    )


def phase_analysis(deliveries: DataFrame, batsman: str | None = None) -> DataFrame:
    """Runs, balls (wides included) and strike rate per batter and phase."""
    d = deliveries.where(F.col("batsman").isNotNull())
    if batsman is not None:
        d = d.where(F.col("batsman") == F.lit(batsman))
    agg = d.groupBy(PLAYER, phase().alias("phase"), phase_order().alias("phase_order")).agg(
        sum_long("batsman_runs").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
    )
    return agg.select(
        PLAYER, "phase", "phase_order", "runs", "balls",
        rnd(ratio("runs", "balls") * 100.0, 1).alias("strike_rate"),
    )


COMPARE_METRICS = [
    ("runs", "Total Runs"),
    ("average", "Average"),
    ("strike_rate", "Strike Rate"),
    ("sixes", "Sixes"),
    ("fours", "Fours"),
]


def compare_batters(deliveries: DataFrame, p1: str | None = None, p2: str | None = None,
                    min_innings: int = 5) -> DataFrame:
    """Two batters on one 0-100 scale per metric.

    Each value is divided by the larger of the two (at least 1). A player
    missing from the scorecard scores 0. Without names, the scorecard's two
    leading run scorers are compared.
    """
    return compare_on_scorecard(batting_scorecard(deliveries, min_innings), p1, p2)


def compare_on_scorecard(card: DataFrame, p1: str | None = None, p2: str | None = None) -> DataFrame:
    """`compare_batters` on an already computed scorecard."""
    spark = card.sparkSession
    if p1 is None or p2 is None:
        leaders = top_by(card, 2, [F.desc("runs"), F.asc(PLAYER)])
        pair = leaders.agg(
            F.max(F.when(F.col("rank") == 1, F.col(PLAYER))).alias("p1"),
            F.max(F.when(F.col("rank") == 2, F.col(PLAYER))).alias("p2"),
        )
        if p1 is not None:
            pair = pair.withColumn("p1", F.lit(p1))
        if p2 is not None:
            pair = pair.withColumn("p2", F.lit(p2))
    else:
        pair = spark.createDataFrame([(p1, p2)], "p1 string, p2 string")
    values = card.select(PLAYER, *[F.col(m).cast("double").alias(m) for m, _ in COMPARE_METRICS])
    left = values.select(F.col(PLAYER).alias("p1"), *[F.col(m).alias(f"a_{m}") for m, _ in COMPARE_METRICS])
    right = values.select(F.col(PLAYER).alias("p2"), *[F.col(m).alias(f"b_{m}") for m, _ in COMPARE_METRICS])
    both = pair.join(left, "p1", "left").join(right, "p2", "left")
    rows = []
    for m, label in COMPARE_METRICS:
        a = F.coalesce(F.col(f"a_{m}"), F.lit(0.0))
        b = F.coalesce(F.col(f"b_{m}"), F.lit(0.0))
        top = F.greatest(a, b, F.lit(1.0))
        rows.append(
            F.struct(
                F.lit(m).alias("metric"),
                F.lit(label).alias("label"),
                a.alias("p1_value"),
                b.alias("p2_value"),
                (a / top * 100.0).alias("p1_score"),
                (b / top * 100.0).alias("p2_score"),
            )
        )
    return both.select(F.inline(F.array(*rows)))


def season_top_scorers(deliveries: DataFrame, matches: DataFrame, lo: int = 2009, hi: int = 2012,
                       n: int = 15, min_innings: int = 5) -> DataFrame:
    """Leading scorers over the balls of matches in a season range."""
    from crease.operators.filters import filter_deliveries, filter_seasons

    balls = filter_deliveries(deliveries, filter_seasons(matches, lo, hi))
    card = batting_scorecard(balls, min_innings)
    return top_by(card, n, [F.desc("runs"), F.asc(PLAYER)]).select(
        "rank", PLAYER, "runs", "balls_faced", "innings", "strike_rate"
    )


def team_filtered_top_scorers(deliveries: DataFrame, matches: DataFrame, teams: list[str],
                              n: int = 15, min_innings: int = 5) -> DataFrame:
    """Leading scorers over the balls of the selected teams' matches."""
    from crease.operators.filters import filter_deliveries, filter_teams

    balls = filter_deliveries(deliveries, filter_teams(matches, teams))
    card = batting_scorecard(balls, min_innings)
    return top_by(card, n, [F.desc("runs"), F.asc(PLAYER)]).select(
        "rank", PLAYER, "runs", "innings", "dismissals", "average"
    )


# Reference SQL (DuckDB dialect, tables as views named match_info and
# deliveries), stating each result independently of the Spark plan above.
# Rounding half to even at d decimals is round_even(x * 10^d, 0) / 10^d.

BATTING_SCORECARD_SQL = """
WITH base AS (
  SELECT batsman, SUM(batsman_runs)::BIGINT AS runs,
         COUNT(*) FILTER (WHERE wide_runs = 0) AS balls_faced,
         COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours,
         COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes,
         COUNT(DISTINCT match_id) AS innings
  FROM deliveries WHERE batsman IS NOT NULL GROUP BY batsman),
outs AS (
  SELECT player_dismissed AS batsman, COUNT(*) AS dismissals FROM deliveries
  WHERE player_dismissed IS NOT NULL AND player_dismissed <> '' GROUP BY 1),
per_match AS (
  SELECT batsman, match_id, SUM(batsman_runs) AS r FROM deliveries
  WHERE batsman IS NOT NULL GROUP BY 1, 2),
hs AS (SELECT batsman, MAX(r)::BIGINT AS highest_score FROM per_match GROUP BY 1)
SELECT b.batsman, b.runs, b.balls_faced, b.fours, b.sixes, b.innings,
       COALESCE(o.dismissals, 0)::BIGINT AS dismissals, hs.highest_score,
       CASE WHEN b.balls_faced = 0 THEN NULL
            ELSE round_even(b.runs::DOUBLE / b.balls_faced * 100 * 100, 0) / 100 END AS strike_rate,
       CASE WHEN COALESCE(o.dismissals, 0) = 0 THEN b.runs::DOUBLE
            ELSE round_even(b.runs::DOUBLE / o.dismissals * 100, 0) / 100 END AS average
FROM base b LEFT JOIN outs o USING (batsman) JOIN hs USING (batsman)
WHERE b.innings >= 5
"""

BATTER_TIMELINE_SQL = """
WITH s AS (SELECT id, ANY_VALUE(season) AS season FROM match_info GROUP BY id)
SELECT d.batsman, d.match_id, SUM(d.batsman_runs)::BIGINT AS runs, s.season
FROM deliveries d LEFT JOIN s ON d.match_id = s.id
WHERE d.batsman IS NOT NULL GROUP BY d.batsman, d.match_id, s.season
"""

BATTER_ROLLING_FORM_SQL = """
WITH r AS (SELECT batsman, match_id, SUM(batsman_runs)::BIGINT AS runs FROM deliveries
           WHERE batsman IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, COUNT(*) OVER win AS n, AVG(runs) OVER win AS a FROM r
      WINDOW win AS (PARTITION BY batsman ORDER BY match_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))
SELECT batsman, match_id, runs, n::INT AS n_in_window, CASE WHEN n >= 3 THEN a END AS rolling_avg FROM w
"""

PHASE_ANALYSIS_SQL = """
WITH p AS (
  SELECT batsman, batsman_runs,
         CASE WHEN "over" <= 6 THEN 'Powerplay (1-6)' WHEN "over" <= 15 THEN 'Middle (7-15)'
              ELSE 'Death (16-20)' END AS phase,
         CASE WHEN "over" <= 6 THEN 1 WHEN "over" <= 15 THEN 2 ELSE 3 END AS phase_order
  FROM deliveries WHERE batsman IS NOT NULL)
SELECT batsman, phase, phase_order::INT AS phase_order, SUM(batsman_runs)::BIGINT AS runs,
       COUNT(*) AS balls, round_even(SUM(batsman_runs)::DOUBLE / COUNT(*) * 100 * 10, 0) / 10 AS strike_rate
FROM p GROUP BY 1, 2, 3
"""

TOP_RUN_SCORERS_SQL = """
WITH c AS (SELECT batsman, SUM(batsman_runs)::BIGINT AS runs, COUNT(DISTINCT match_id) AS innings
           FROM deliveries WHERE batsman IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT match_id) >= 5)
SELECT * FROM (
  SELECT (ROW_NUMBER() OVER (ORDER BY runs DESC, batsman))::INT AS rank, batsman, runs, innings FROM c)
WHERE rank <= 15
"""

QUALIFIED_BATTERS_SQL = """
WITH c AS (
  SELECT batsman, SUM(batsman_runs)::BIGINT AS runs, COUNT(*) FILTER (WHERE wide_runs = 0) AS balls,
         COUNT(DISTINCT match_id) AS innings
  FROM deliveries WHERE batsman IS NOT NULL GROUP BY 1),
o AS (SELECT player_dismissed AS batsman, COUNT(*) AS outs FROM deliveries
      WHERE player_dismissed <> '' GROUP BY 1),
k AS (
  SELECT c.batsman, c.runs, c.innings,
         CASE WHEN COALESCE(o.outs, 0) = 0 THEN c.runs::DOUBLE
              ELSE round_even(c.runs::DOUBLE / o.outs * 100, 0) / 100 END AS average,
         CASE WHEN c.balls = 0 THEN NULL ELSE round_even(c.runs::DOUBLE / c.balls * 100 * 100, 0) / 100 END AS strike_rate
  FROM c LEFT JOIN o USING (batsman) WHERE c.innings >= 10)
SELECT * FROM (
  SELECT (ROW_NUMBER() OVER (ORDER BY runs DESC, batsman))::INT AS rank, batsman, average, strike_rate, runs, innings
  FROM k) WHERE rank <= 50
"""

SEASON_TOP_SCORERS_SQL = """
WITH b AS (SELECT * FROM deliveries WHERE match_id IN (SELECT id FROM match_info WHERE season BETWEEN 2009 AND 2012)),
c AS (SELECT batsman, SUM(batsman_runs)::BIGINT AS runs, COUNT(*) FILTER (WHERE wide_runs = 0) AS balls_faced,
             COUNT(DISTINCT match_id) AS innings
      FROM b WHERE batsman IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT match_id) >= 5)
SELECT * FROM (
  SELECT (ROW_NUMBER() OVER (ORDER BY runs DESC, batsman))::INT AS rank, batsman, runs, balls_faced, innings,
         CASE WHEN balls_faced = 0 THEN NULL ELSE round_even(runs::DOUBLE / balls_faced * 100 * 100, 0) / 100 END AS strike_rate
  FROM c) WHERE rank <= 15
"""

BATTING_SCORECARD_BY_SEASON_SQL = """
WITH s AS (SELECT id, ANY_VALUE(season) AS season FROM match_info GROUP BY id),
b AS (SELECT d.*, s.season FROM deliveries d JOIN s ON d.match_id = s.id),
c AS (SELECT season, batsman, SUM(batsman_runs)::BIGINT AS runs, COUNT(*) FILTER (WHERE wide_runs = 0) AS balls_faced,
             COUNT(DISTINCT match_id) AS innings
      FROM b WHERE batsman IS NOT NULL GROUP BY 1, 2),
o AS (SELECT season, player_dismissed AS batsman, COUNT(*) AS outs FROM b WHERE player_dismissed <> '' GROUP BY 1, 2)
SELECT c.season, c.batsman, c.runs, c.balls_faced, c.innings, COALESCE(o.outs, 0)::BIGINT AS dismissals,
       CASE WHEN c.balls_faced = 0 THEN NULL ELSE round_even(c.runs::DOUBLE / c.balls_faced * 100 * 100, 0) / 100 END AS strike_rate,
       CASE WHEN COALESCE(o.outs, 0) = 0 THEN c.runs::DOUBLE ELSE round_even(c.runs::DOUBLE / o.outs * 100, 0) / 100 END AS average
FROM c LEFT JOIN o USING (season, batsman)
"""

TEAM_FILTERED_TOP_SCORERS_SQL = """
WITH b AS (SELECT * FROM deliveries WHERE match_id IN
             (SELECT id FROM match_info WHERE team1 IN ('Velmora Tuskers') OR team2 IN ('Velmora Tuskers'))),
c AS (SELECT batsman, SUM(batsman_runs)::BIGINT AS runs, COUNT(DISTINCT match_id) AS innings
      FROM b WHERE batsman IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT match_id) >= 5),
o AS (SELECT player_dismissed AS batsman, COUNT(*) AS outs FROM b WHERE player_dismissed <> '' GROUP BY 1)
SELECT * FROM (
  SELECT (ROW_NUMBER() OVER (ORDER BY c.runs DESC, c.batsman))::INT AS rank, c.batsman, c.runs, c.innings,
         COALESCE(o.outs, 0)::BIGINT AS dismissals,
         CASE WHEN COALESCE(o.outs, 0) = 0 THEN c.runs::DOUBLE ELSE round_even(c.runs::DOUBLE / o.outs * 100, 0) / 100 END AS average
  FROM c LEFT JOIN o USING (batsman)) WHERE rank <= 15
"""

COMPARE_BATTERS_SQL = """
WITH c AS (
  SELECT batsman, SUM(batsman_runs)::BIGINT AS runs, COUNT(*) FILTER (WHERE wide_runs = 0) AS balls,
         COUNT(*) FILTER (WHERE batsman_runs = 4) AS fours, COUNT(*) FILTER (WHERE batsman_runs = 6) AS sixes,
         COUNT(DISTINCT match_id) AS innings
  FROM deliveries WHERE batsman IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT match_id) >= 5),
o AS (SELECT player_dismissed AS batsman, COUNT(*) AS outs FROM deliveries WHERE player_dismissed <> '' GROUP BY 1),
k AS (
  SELECT c.batsman, c.runs::DOUBLE AS runs, c.sixes::DOUBLE AS sixes, c.fours::DOUBLE AS fours,
         CASE WHEN COALESCE(o.outs, 0) = 0 THEN c.runs::DOUBLE ELSE round_even(c.runs::DOUBLE / o.outs * 100, 0) / 100 END AS average,
         CASE WHEN c.balls = 0 THEN NULL ELSE round_even(c.runs::DOUBLE / c.balls * 100 * 100, 0) / 100 END AS strike_rate,
         ROW_NUMBER() OVER (ORDER BY c.runs DESC, c.batsman) AS rn
  FROM c LEFT JOIN o USING (batsman)),
p1 AS (SELECT * FROM k WHERE rn = 1), p2 AS (SELECT * FROM k WHERE rn = 2),
m AS (
  SELECT 'runs' AS metric, 'Total Runs' AS label, 1 AS ord UNION ALL SELECT 'average', 'Average', 2
  UNION ALL SELECT 'strike_rate', 'Strike Rate', 3 UNION ALL SELECT 'sixes', 'Sixes', 4 UNION ALL SELECT 'fours', 'Fours', 5),
v AS (
  SELECT m.metric, m.label,
         COALESCE(CASE m.metric WHEN 'runs' THEN p1.runs WHEN 'average' THEN p1.average WHEN 'strike_rate' THEN p1.strike_rate
                  WHEN 'sixes' THEN p1.sixes ELSE p1.fours END, 0.0) AS p1_value,
         COALESCE(CASE m.metric WHEN 'runs' THEN p2.runs WHEN 'average' THEN p2.average WHEN 'strike_rate' THEN p2.strike_rate
                  WHEN 'sixes' THEN p2.sixes ELSE p2.fours END, 0.0) AS p2_value
  FROM m LEFT JOIN p1 ON TRUE LEFT JOIN p2 ON TRUE)
SELECT metric, label, p1_value, p2_value,
       p1_value / greatest(p1_value, p2_value, 1.0) * 100 AS p1_score,
       p2_value / greatest(p1_value, p2_value, 1.0) * 100 AS p2_score
FROM v
"""
