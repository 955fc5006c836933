"""Point-in-time match history: prior win rates, features, lookups, split.

"Earlier" means a smaller match id among decided matches (ids follow the
season). A team's prior record is an exclusive running total over its
matches, computed by `exclusive_running_totals` in id ranges, so the busiest
team's history is spread over many tasks. All counts are integers, so the
result equals the plain per-team window exactly.

Label convention used by the features and the model: team1 won when
winner = team1; any other winner, including one naming neither side, is a
team2 win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expr import is_decided, ratio, rnd
from crease.operators.cleaning import distinct_matches
from crease.operators.windows import exclusive_running_totals

FEATURES = [
    "toss_is_t1",
    "toss_bat",
    "season_norm",
    "t1_win_rate",
    "t2_win_rate",
    "h2h_win_rate",
    "win_rate_diff",
]

# Display labels of the model's features, in feature order.
FEATURE_LABELS = {
    "toss_is_t1": "Won Toss",
    "toss_bat": "Chose to Bat",
    "season_norm": "Season",
    "t1_win_rate": "Team 1 Win Rate",
    "t2_win_rate": "Team 2 Win Rate",
    "h2h_win_rate": "H2H Win Rate",
    "win_rate_diff": "Win Rate Differential",
}

# season_norm = (season - FIRST_SEASON) / SEASON_SPAN, not clamped.
FIRST_SEASON = 2008
SEASON_SPAN = 15.0


def labelled_matches(matches: DataFrame) -> DataFrame:
    """Decided matches, one row per id, with label 1 when team1 won."""
    decided = distinct_matches(matches).where(is_decided())
    return decided.withColumn("label", F.coalesce((F.col("winner") == F.col("team1")).cast("int"), F.lit(0)))


def match_sides(labelled: DataFrame, *columns: str) -> DataFrame:
    """Two rows per decided match: (id, `columns`, same, side, team, won); `same` marks a team against itself."""
    return labelled.select(
        "id",
        *columns,
        F.coalesce(F.col("team1") == F.col("team2"), F.lit(False)).alias("same"),
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("side"), F.col("team1").alias("team"), F.col("label").alias("won")),
                F.struct(F.lit(2).alias("side"), F.col("team2").alias("team"), (1 - F.col("label")).alias("won")),
            )
        ),
    )


def prior_team_win_rate(matches: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """Each side's decided matches and wins strictly before each decided match."""
    sides = match_sides(labelled_matches(matches)).withColumn("played", F.lit(1))
    prior = exclusive_running_totals(sides, ["team"], ["id", "side"], ["won", "played"], bucket_width=bucket_width)
    # A team against itself: what side 1 adds is of the same match, so side 2 takes it back.
    again = (F.col("side") == 2) & F.col("same")
    prior = prior.withColumns({
        "prior_played": F.when(again, F.col("prior_played") - 1).otherwise(F.col("prior_played")),
        "prior_won": F.when(again, F.col("prior_won") - (1 - F.col("won"))).otherwise(F.col("prior_won")),
    })
    return prior.select(
        "id",
        "team",
        F.col("prior_played"),
        F.col("prior_won").alias("prior_wins"),
        F.coalesce(ratio("prior_won", "prior_played"), F.lit(0.0)).alias("prior_win_rate"),
        F.col("won").cast("int").alias("won"),
        "side",
    )


def _prior_pair_rate(labelled: DataFrame, bucket_width: int | None) -> DataFrame:
    """Per decided match: earlier meetings of its pair and wins of the first-named team."""
    pairs = labelled.select(
        "id",
        F.least("team1", "team2").alias("team_lo"),
        F.greatest("team1", "team2").alias("team_hi"),
        "team1",
        "label",
    ).withColumns(
        {
            "lo_won": F.when(F.col("label") == 1, (F.col("team1") == F.col("team_lo")).cast("long"))
            .otherwise((F.col("team1") != F.col("team_lo")).cast("long")),
            "met": F.lit(1),
        }
    )
    return exclusive_running_totals(pairs, ["team_lo", "team_hi"], ["id"], ["lo_won", "met"], bucket_width=bucket_width)


def prior_h2h_win_rate(matches: DataFrame, cold_start: float = 0.0, bucket_width: int | None = None) -> DataFrame:
    """Per decided match: its pair's earlier meetings and the first-named team's wins.

    team_lo is the pair's name first in code-point order. prior_lo_win_rate
    is `cold_start` before any meeting; h2h_win_rate is that rate from
    team1's side (1 minus it when team1 is team_hi), unrounded.
    """
    labelled = labelled_matches(matches)
    prior = _prior_pair_rate(labelled, bucket_width)
    rate = F.coalesce(ratio("prior_lo_won", "prior_met"), F.lit(float(cold_start)))
    return prior.select(
        "id",
        "team1",
        "team_lo",
        "team_hi",
        F.col("prior_met").alias("prior_meetings"),
        F.col("prior_lo_won").alias("prior_lo_wins"),
        rate.alias("prior_lo_win_rate"),
        F.when(F.col("team1") == F.col("team_lo"), rate).otherwise(1.0 - rate).alias("h2h_win_rate"),
    )


def training_features(matches: DataFrame, cold_start: float = 0.0, bucket_width: int | None = None,
                      rounding: int | None = 3) -> DataFrame:
    """Seven point-in-time features and the label of every decided match.

    Rates use only strictly earlier decided matches; a team or pair with no
    history gets `cold_start` (the pair's default is applied before the flip
    to team1's side, so it reads 1 - cold_start when team1 sorts second).
    """
    labelled = labelled_matches(matches)
    prior = prior_team_win_rate(matches, bucket_width)
    rates = prior.groupBy("id").agg(
        F.max(F.when(F.col("side") == 1, F.col("prior_win_rate"))).alias("_t1"),
        F.max(F.when(F.col("side") == 1, F.col("prior_played"))).alias("_t1n"),
        F.max(F.when(F.col("side") == 2, F.col("prior_win_rate"))).alias("_t2"),
        F.max(F.when(F.col("side") == 2, F.col("prior_played"))).alias("_t2n"),
    )
    pair = prior_h2h_win_rate(matches, cold_start, bucket_width).select("id", F.col("h2h_win_rate").alias("_h2h"))
    joined = labelled.join(rates, "id").join(pair, "id")
    t1 = F.when(F.col("_t1n") > 0, F.col("_t1")).otherwise(F.lit(float(cold_start)))
    t2 = F.when(F.col("_t2n") > 0, F.col("_t2")).otherwise(F.lit(float(cold_start)))
    h2h = F.col("_h2h")

    def r(c):
        return rnd(c, rounding) + F.lit(0.0) if rounding is not None else c

    return joined.select(
        "id",
        F.coalesce((F.col("toss_winner") == F.col("team1")).cast("int"), F.lit(0)).alias("toss_is_t1"),
        F.coalesce((F.lower("toss_decision") == "bat").cast("int"), F.lit(0)).alias("toss_bat"),
        ((F.col("season") - F.lit(FIRST_SEASON)) / F.lit(SEASON_SPAN)).alias("season_norm"),
        r(t1).alias("t1_win_rate"),
        r(t2).alias("t2_win_rate"),
        r(h2h).alias("h2h_win_rate"),
        r(t1 - t2).alias("win_rate_diff"),
        F.col("label").cast("int").alias("label"),
    )


def team_win_rates(matches: DataFrame) -> DataFrame:
    """Whole-history played, wins and win rate per team (scoring lookup)."""
    sides = match_sides(labelled_matches(matches))
    agg = sides.groupBy("team").agg(F.count(F.lit(1)).alias("played"), F.sum("won").cast("long").alias("wins"))
    return agg.select("team", "played", "wins", ratio("wins", "played").alias("win_rate"))


def h2h_win_rates(matches: DataFrame) -> DataFrame:
    """Whole-history meetings and wins of the first-named team per pair."""
    labelled = labelled_matches(matches)
    pairs = labelled.select(
        F.least("team1", "team2").alias("team_lo"),
        F.greatest("team1", "team2").alias("team_hi"),
        F.when(F.col("label") == 1, F.col("team1") == F.least("team1", "team2"))
        .otherwise(F.col("team1") != F.least("team1", "team2"))
        .alias("lo_won"),
    )
    agg = pairs.groupBy("team_lo", "team_hi").agg(
        F.count(F.lit(1)).alias("meetings"), F.count_if("lo_won").alias("lo_wins")
    )
    return agg.select("team_lo", "team_hi", "meetings", "lo_wins", ratio("lo_wins", "meetings").alias("lo_win_rate"))


# Number of leading hash bits that cut each label's rows into ranges for the
# exact split; 2^10 ranges per label keep every ranking task small.
SPLIT_RANGE_BITS = 10


def stratified_split(labelled: DataFrame, test_share: float = 0.2, seed: int = 42,
                     label_col: str = "label", id_col: str = "id") -> DataFrame:
    """Mark exactly ceil(test_share * n) rows of each label as hold-out.

    Rows are ranked by a seeded 64-bit hash of the id, so the choice depends
    only on seed and id, never on partitioning. Ranking is two-level: counts
    per (label, hash range), a running total over those few rows, then a
    rank inside each range, so no task holds a whole label.
    """
    h = labelled.select(
        id_col,
        label_col,
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("_h"),
    ).withColumn("_range", F.shiftright(F.col("_h"), 64 - SPLIT_RANGE_BITS))
    counts = h.groupBy(label_col, "_range").agg(F.count(F.lit(1)).alias("_n"))
    per_label = Window.partitionBy(label_col)
    before = Window.partitionBy(label_col).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        label_col,
        "_range",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.ceil(F.sum("_n").over(per_label) * F.lit(float(test_share)) - F.lit(1e-9)).alias("_quota"),
    )
    inside = Window.partitionBy(label_col, "_range").orderBy("_h", id_col)
    ranked = h.join(offsets, [label_col, "_range"]).withColumn(
        "_pos", F.col("_offset") + F.row_number().over(inside)
    )
    return ranked.select(id_col, F.col(label_col).cast("int").alias(label_col), (F.col("_pos") <= F.col("_quota")).alias("is_test"))


# Reference SQL (DuckDB dialect) for the exactly stated history results,
# written as plain per-team windows over the whole table.

_LABELLED_SQL = """labelled AS (
  SELECT DISTINCT ON (id) id, season, team1, team2, toss_winner, toss_decision,
         CASE WHEN winner = team1 THEN 1 ELSE 0 END AS label
  FROM match_info WHERE winner IS NOT NULL AND winner <> 'No Result')"""

PRIOR_TEAM_WIN_RATE_SQL = f"""
WITH {_LABELLED_SQL},
s AS (SELECT id, team1 AS team, label AS won, 1 AS side FROM labelled
      UNION ALL SELECT id, team2, 1 - label, 2 FROM labelled),
w AS (SELECT *, COUNT(*) OVER p AS n, COALESCE(SUM(won) OVER p, 0) AS k FROM s
      WINDOW p AS (PARTITION BY team ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT id, team, n AS prior_played, k::BIGINT AS prior_wins,
       CASE WHEN n = 0 THEN 0.0 ELSE k::DOUBLE / n END AS prior_win_rate, won::INT AS won
FROM w
"""

TRAINING_FEATURES_SQL = f"""
WITH {_LABELLED_SQL},
s AS (SELECT id, team1 AS team, label AS won, 1 AS side FROM labelled
      UNION ALL SELECT id, team2, 1 - label, 2 FROM labelled),
w AS (SELECT *, COUNT(*) OVER p AS n, COALESCE(SUM(won) OVER p, 0) AS k FROM s
      WINDOW p AS (PARTITION BY team ORDER BY id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
r AS (SELECT id, MAX(CASE WHEN side = 1 THEN CASE WHEN n = 0 THEN 0.0 ELSE k::DOUBLE / n END END) AS t1,
             MAX(CASE WHEN side = 2 THEN CASE WHEN n = 0 THEN 0.0 ELSE k::DOUBLE / n END END) AS t2
      FROM w GROUP BY id),
pr AS (SELECT id, team1, least(team1, team2) AS lo, greatest(team1, team2) AS hi,
              CASE WHEN (label = 1) = (team1 = least(team1, team2)) THEN 1 ELSE 0 END AS lo_won FROM labelled),
pw AS (SELECT id, team1, lo, COUNT(*) OVER q AS n, COALESCE(SUM(lo_won) OVER q, 0) AS k FROM pr
       WINDOW q AS (PARTITION BY lo, hi ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT l.id,
       CASE WHEN l.toss_winner = l.team1 THEN 1 ELSE 0 END::INT AS toss_is_t1,
       CASE WHEN lower(l.toss_decision) = 'bat' THEN 1 ELSE 0 END::INT AS toss_bat,
       (l.season - 2008) / 15.0 AS season_norm,
       round_even(r.t1 * 1000, 0) / 1000 + 0.0 AS t1_win_rate,
       round_even(r.t2 * 1000, 0) / 1000 + 0.0 AS t2_win_rate,
       round_even(CASE WHEN l.team1 = pw.lo THEN (CASE WHEN pw.n = 0 THEN 0.0 ELSE pw.k::DOUBLE / pw.n END)
                  ELSE 1 - (CASE WHEN pw.n = 0 THEN 0.0 ELSE pw.k::DOUBLE / pw.n END) END * 1000, 0) / 1000 + 0.0
         AS h2h_win_rate,
       round_even((r.t1 - r.t2) * 1000, 0) / 1000 + 0.0 AS win_rate_diff,
       l.label::INT AS label
FROM labelled l JOIN r USING (id) JOIN pw USING (id)
"""

TEAM_WIN_RATES_SQL = f"""
WITH {_LABELLED_SQL},
s AS (SELECT team1 AS team, label AS won FROM labelled UNION ALL SELECT team2, 1 - label FROM labelled)
SELECT team, COUNT(*) AS played, SUM(won)::BIGINT AS wins, SUM(won)::DOUBLE / COUNT(*) AS win_rate FROM s GROUP BY 1
"""

H2H_WIN_RATES_SQL = f"""
WITH {_LABELLED_SQL},
p AS (SELECT least(team1, team2) AS team_lo, greatest(team1, team2) AS team_hi,
             CASE WHEN (label = 1) = (team1 = least(team1, team2)) THEN 1 ELSE 0 END AS lo_won FROM labelled)
SELECT team_lo, team_hi, COUNT(*) AS meetings, SUM(lo_won)::BIGINT AS lo_wins,
       SUM(lo_won)::DOUBLE / COUNT(*) AS lo_win_rate FROM p GROUP BY 1, 2
"""

PRIOR_H2H_WIN_RATE_SQL = f"""
WITH {_LABELLED_SQL},
pr AS (SELECT id, team1, least(team1, team2) AS team_lo, greatest(team1, team2) AS team_hi,
              CASE WHEN (label = 1) = (team1 = least(team1, team2)) THEN 1 ELSE 0 END AS lo_won FROM labelled),
pw AS (SELECT *, COUNT(*) OVER q AS n, COALESCE(SUM(lo_won) OVER q, 0) AS k FROM pr
       WINDOW q AS (PARTITION BY team_lo, team_hi ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT id, team1, team_lo, team_hi, n AS prior_meetings, k::BIGINT AS prior_lo_wins,
       CASE WHEN n = 0 THEN 0.0 ELSE k::DOUBLE / n END AS prior_lo_win_rate,
       CASE WHEN team1 = team_lo THEN (CASE WHEN n = 0 THEN 0.0 ELSE k::DOUBLE / n END)
            ELSE 1 - (CASE WHEN n = 0 THEN 0.0 ELSE k::DOUBLE / n END) END AS h2h_win_rate
FROM pw
"""

REFERENCE_SQL = {
    "prior_h2h_win_rate": PRIOR_H2H_WIN_RATE_SQL,
    "prior_team_win_rate": PRIOR_TEAM_WIN_RATE_SQL,
    "training_features": TRAINING_FEATURES_SQL,
    "team_win_rates": TEAM_WIN_RATES_SQL,
    "h2h_win_rates": H2H_WIN_RATES_SQL,
}
