"""Data quality: rule checks with quarantine, replay collapse, orphans, late balls.

Each rule is a boolean column evaluated inside one projection. Ball-by-ball
rows are first collapsed to distinct rows with their number of copies (one
aggregate, no sort), so the replay rule needs no window over the whole
table; counts weight each distinct row by its copies, and the quarantine
re-creates the copies. Checking costs one scan plus the shuffles that the
cross-row rules (repeats, unknown ids) need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expr import is_empty, is_decided
from crease.functions.parts import dealt
from crease.schema import DELIVERY_FEED_COLUMNS, MATCH_COLUMNS

DELIVERY_RULES = [
    "runs_sum", "extras_sum", "inning_range", "over_range", "same_side", "dismissal_pair",
    "unknown_match", "replay",
]
MATCH_RULES = [
    "same_teams", "toss_missing", "toss_winner_not_side", "toss_decision_value", "winner_not_side",
    "date_format", "repeated_id", "no_deliveries",
]


def _broken(equal: Column) -> Column:
    """A rule is broken unless the comparison is true; NULL breaks it."""
    return ~F.coalesce(equal, F.lit(False))


def distinct_delivery_flags(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Each distinct ball-by-ball row once, with `_copies` and one flag per rule.

    Copies of a row are identical, so one aggregate over all columns counts
    them; this needs no sort of the table, unlike numbering copies with a
    window. The balls are dealt out by match once: the match lookup and the
    aggregate then work within those parts. The replay flag is not here: it
    depends on the copy, not the row (see `flag_deliveries`).
    """
    ids = matches.where(F.col("id").isNotNull()).select(F.col("id").alias("_known")).distinct()
    cols = [c for c in DELIVERY_FEED_COLUMNS if c in deliveries.columns]
    # Hashing the few ids of a part spares sorting its balls.
    joined = dealt(deliveries, "match_id").join(ids.hint("shuffle_hash"), F.col("match_id") == F.col("_known"), "left")
    rows = joined.groupBy(*[F.col(f"`{c}`") for c in cols], "_known").agg(F.count(F.lit(1)).alias("_copies"))
    extras = F.col("wide_runs") + F.col("bye_runs") + F.col("legbye_runs") + F.col("noball_runs") + F.col("penalty_runs")
    return rows.select(
        *cols,
        "_copies",
        _broken(F.col("total_runs") == F.col("batsman_runs") + F.col("extra_runs")).alias("runs_sum"),
        _broken(F.col("extra_runs") == extras).alias("extras_sum"),
        _broken(F.col("inning").between(1, 4)).alias("inning_range"),
        _broken(F.col("over").between(1, 20)).alias("over_range"),
        F.coalesce(F.col("batting_team") == F.col("bowling_team"), F.lit(True)).alias("same_side"),
        (is_empty("player_dismissed") != is_empty("dismissal_kind")).alias("dismissal_pair"),
        F.col("_known").isNull().alias("unknown_match"),
    )


def flag_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Every ball-by-ball row with one boolean column per rule.

    Rows come back from the distinct rows and their copy counts; every copy
    after the first of an identical row carries the replay flag.
    """
    rows = distinct_delivery_flags(deliveries, matches)
    copies = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return copies.withColumn("replay", F.col("_copy") > 1).drop("_copy", "_copies")


def flag_matches(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Every match row with one boolean column per rule."""
    played = deliveries.where(F.col("match_id").isNotNull()).select(F.col("match_id").alias("_played")).distinct()
    cols = [c for c in MATCH_COLUMNS if c in matches.columns]
    copy_no = F.row_number().over(Window.partitionBy("id").orderBy(*[F.col(f"`{c}`") for c in cols]))
    m = matches.join(played, F.col("id") == F.col("_played"), "left").withColumn("_copy", copy_no)
    tw, t1, t2 = F.col("toss_winner"), F.col("team1"), F.col("team2")
    side_winner = F.coalesce((F.col("winner") == t1) | (F.col("winner") == t2), F.lit(False))
    iso = F.col("date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(F.col("date"), "yyyy-MM-dd").isNotNull()
    return m.select(
        *cols,
        _broken(t1 != t2).alias("same_teams"),
        (tw.isNull() | F.col("toss_decision").isNull()).alias("toss_missing"),
        (tw.isNotNull() & ~F.coalesce((tw == t1) | (tw == t2), F.lit(False))).alias("toss_winner_not_side"),
        (F.col("toss_decision").isNotNull() & ~F.col("toss_decision").isin("bat", "field")).alias("toss_decision_value"),
        (is_decided() & ~side_winner).alias("winner_not_side"),
        (~F.coalesce(iso, F.lit(False))).alias("date_format"),
        (F.col("_copy") > 1).alias("repeated_id"),
        F.col("_played").isNull().alias("no_deliveries"),
    )


def _rule_counts(flagged: DataFrame, rules: list[str]) -> DataFrame:
    counts = flagged.agg(*[F.count_if(F.col(r)).alias(r) for r in rules])
    stacked = ", ".join(f"'{r}', `{r}`" for r in rules)
    return counts.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, violations)")


def _split(flagged: DataFrame, rules: list[str], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in rules]), lambda x: x.isNotNull())
    tagged = flagged.withColumn("broken_rules", broken)
    passed = tagged.where(F.size("broken_rules") == 0).select(*columns)
    failed = tagged.where(F.size("broken_rules") > 0).select(*columns, "broken_rules")
    return passed, failed


def validate_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Violations per rule over every ball-by-ball row (all eight rules).

    Counted on the distinct rows, each weighted by its number of copies;
    every copy beyond the first is a replay.
    """
    rows = distinct_delivery_flags(deliveries, matches)
    row_rules = [r for r in DELIVERY_RULES if r != "replay"]
    counts = rows.agg(
        *[F.coalesce(F.sum(F.when(F.col(r), F.col("_copies"))), F.lit(0)).cast("long").alias(r) for r in row_rules],
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("replay"),
    )
    stacked = ", ".join(f"'{r}', `{r}`" for r in DELIVERY_RULES)
    return counts.selectExpr(f"stack({len(DELIVERY_RULES)}, {stacked}) AS (rule, violations)")


def quarantine_deliveries(deliveries: DataFrame, matches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed rows unchanged, failing rows with the names of the rules they break)."""
    cols = [c for c in DELIVERY_FEED_COLUMNS if c in deliveries.columns]
    return _split(flag_deliveries(deliveries, matches), DELIVERY_RULES, cols)


def validate_matches(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Violations per rule over every match row (all eight rules)."""
    return _rule_counts(flag_matches(matches, deliveries), MATCH_RULES)


def quarantine_matches(matches: DataFrame, deliveries: DataFrame) -> tuple[DataFrame, DataFrame]:
    cols = [c for c in MATCH_COLUMNS if c in matches.columns]
    return _split(flag_matches(matches, deliveries), MATCH_RULES, cols)


def dedupe_delivery_replays(deliveries: DataFrame) -> DataFrame:
    """One row per distinct ball-by-ball row with its number of copies."""
    cols = [c for c in DELIVERY_FEED_COLUMNS if c in deliveries.columns]
    return dealt(deliveries, "match_id").groupBy(*[F.col(f"`{c}`") for c in cols]).agg(F.count(F.lit(1)).alias("copies"))


def orphan_deliveries(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches that have balls but no match row, with their ball counts.

    Balls are reduced to one row per match before the anti join.
    """
    per_match = deliveries.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("balls"),
        F.count_distinct("inning").alias("innings"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    ids = matches.select(F.col("id").alias("match_id"))
    return per_match.where(F.col("match_id").isNotNull()).join(ids, "match_id", "left_anti")


def late_deliveries(deliveries: DataFrame, lag_hours: float = 6.0) -> DataFrame:
    """Balls received more than `lag_hours` after their match's first ball.

    First and last arrivals are aggregated per match; only the balls of matches
    that took longer than the lag are looked at one by one.
    """
    lag_us = int(lag_hours * 3600 * 1_000_000)
    spans = deliveries.groupBy(F.col("match_id").alias("_id")).agg(
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("_last")
    )
    slow = spans.where(F.unix_micros("_last") - F.unix_micros("first_received_at") > F.lit(lag_us))
    d = deliveries.join(slow, F.col("match_id").eqNullSafe(F.col("_id")))
    gap_us = F.unix_micros("received_at") - F.unix_micros("first_received_at")
    return d.where(gap_us > F.lit(lag_us)).select(
        "match_id", "inning", "over", "ball", "batsman", "total_runs", "received_at", "first_received_at",
        F.floor(gap_us / F.lit(60_000_000)).cast("long").alias("delay_minutes"),
    )


def approx_distinct_players_by_season(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Estimated distinct batters and bowlers per season, from mergeable sketches.

    Each match's balls become one HyperLogLog sketch per role; only those
    sketches meet the match table, and seasons union them. The ball-by-ball
    table is never joined or shuffled row by row.
    """
    from crease.operators.cleaning import match_seasons

    sketches = deliveries.groupBy("match_id").agg(
        F.hll_sketch_agg("batsman", 14).alias("_bat"),
        F.hll_sketch_agg("bowler", 14).alias("_bowl"),
    )
    seasons = match_seasons(matches).withColumnRenamed("id", "match_id")
    per_season = sketches.join(seasons, "match_id").where(F.col("season").isNotNull()).groupBy("season").agg(
        F.hll_union_agg("_bat").alias("_bat"), F.hll_union_agg("_bowl").alias("_bowl")
    )
    return per_season.select(
        "season",
        F.hll_sketch_estimate("_bat").cast("double").alias("approx_batters"),
        F.hll_sketch_estimate("_bowl").cast("double").alias("approx_bowlers"),
    )


# Reference SQL (DuckDB dialect) for the exactly stated quality results.

VALIDATE_DELIVERIES_SQL = """
WITH ids AS (SELECT DISTINCT id FROM match_info),
f AS (
  SELECT
    COALESCE(NOT (total_runs = batsman_runs + extra_runs), TRUE) AS runs_sum,
    COALESCE(NOT (extra_runs = wide_runs + bye_runs + legbye_runs + noball_runs + penalty_runs), TRUE) AS extras_sum,
    COALESCE(NOT (inning BETWEEN 1 AND 4), TRUE) AS inning_range,
    COALESCE(NOT ("over" BETWEEN 1 AND 20), TRUE) AS over_range,
    COALESCE(batting_team = bowling_team, TRUE) AS same_side,
    ((player_dismissed IS NULL OR player_dismissed = '') <> (dismissal_kind IS NULL OR dismissal_kind = '')) AS dismissal_pair,
    (match_id IS NULL OR match_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)) AS unknown_match
  FROM deliveries),
rep AS (SELECT COALESCE(SUM(n - 1), 0) AS replay FROM (SELECT COUNT(*) AS n FROM deliveries GROUP BY ALL_COLUMNS_PLACEHOLDER))
SELECT rule, violations::BIGINT AS violations FROM (
  SELECT 'runs_sum' AS rule, COUNT(*) FILTER (WHERE runs_sum) AS violations FROM f
  UNION ALL SELECT 'extras_sum', COUNT(*) FILTER (WHERE extras_sum) FROM f
  UNION ALL SELECT 'inning_range', COUNT(*) FILTER (WHERE inning_range) FROM f
  UNION ALL SELECT 'over_range', COUNT(*) FILTER (WHERE over_range) FROM f
  UNION ALL SELECT 'same_side', COUNT(*) FILTER (WHERE same_side) FROM f
  UNION ALL SELECT 'dismissal_pair', COUNT(*) FILTER (WHERE dismissal_pair) FROM f
  UNION ALL SELECT 'unknown_match', COUNT(*) FILTER (WHERE unknown_match) FROM f
  UNION ALL SELECT 'replay', replay FROM rep)
""".replace("ALL_COLUMNS_PLACEHOLDER", ", ".join(f'"{c}"' for c in DELIVERY_FEED_COLUMNS))

VALIDATE_MATCHES_SQL = """
WITH played AS (SELECT DISTINCT match_id FROM deliveries WHERE match_id IS NOT NULL),
f AS (
  SELECT
    COALESCE(team1 = team2, TRUE) AS same_teams,
    (toss_winner IS NULL OR toss_decision IS NULL) AS toss_missing,
    (toss_winner IS NOT NULL AND NOT COALESCE(toss_winner = team1 OR toss_winner = team2, FALSE)) AS toss_winner_not_side,
    (toss_decision IS NOT NULL AND toss_decision NOT IN ('bat', 'field')) AS toss_decision_value,
    (winner IS NOT NULL AND winner <> 'No Result' AND NOT COALESCE(winner = team1 OR winner = team2, FALSE)) AS winner_not_side,
    NOT COALESCE(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL, FALSE) AS date_format,
    (id NOT IN (SELECT match_id FROM played)) AS no_deliveries
  FROM match_info),
rep AS (SELECT COALESCE(SUM(n - 1), 0) AS repeated FROM (SELECT COUNT(*) AS n FROM match_info GROUP BY id))
SELECT rule, violations::BIGINT AS violations FROM (
  SELECT 'same_teams' AS rule, COUNT(*) FILTER (WHERE same_teams) AS violations FROM f
  UNION ALL SELECT 'toss_missing', COUNT(*) FILTER (WHERE toss_missing) FROM f
  UNION ALL SELECT 'toss_winner_not_side', COUNT(*) FILTER (WHERE toss_winner_not_side) FROM f
  UNION ALL SELECT 'toss_decision_value', COUNT(*) FILTER (WHERE toss_decision_value) FROM f
  UNION ALL SELECT 'winner_not_side', COUNT(*) FILTER (WHERE winner_not_side) FROM f
  UNION ALL SELECT 'date_format', COUNT(*) FILTER (WHERE date_format) FROM f
  UNION ALL SELECT 'repeated_id', repeated FROM rep
  UNION ALL SELECT 'no_deliveries', COUNT(*) FILTER (WHERE no_deliveries) FROM f)
"""

DEDUPE_DELIVERY_REPLAYS_SQL = """
SELECT *, COUNT(*) AS copies FROM deliveries GROUP BY ALL
"""

ORPHAN_DELIVERIES_SQL = """
SELECT match_id, COUNT(*) AS balls, COUNT(DISTINCT inning) AS innings,
       MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at
FROM deliveries WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT id FROM match_info WHERE id IS NOT NULL)
GROUP BY 1
"""

LATE_DELIVERIES_SQL = """
WITH f AS (SELECT *, MIN(received_at) OVER (PARTITION BY match_id) AS first_received_at FROM deliveries)
SELECT match_id, inning, "over", ball, batsman, total_runs, received_at, first_received_at,
       ((epoch_us(received_at) - epoch_us(first_received_at)) // 60000000)::BIGINT AS delay_minutes
FROM f WHERE epoch_us(received_at) - epoch_us(first_received_at) > 21600000000
"""

REFERENCE_SQL = {
    "validate_deliveries": VALIDATE_DELIVERIES_SQL,
    "validate_matches": VALIDATE_MATCHES_SQL,
    "dedupe_delivery_replays": DEDUPE_DELIVERY_REPLAYS_SQL,
    "orphan_deliveries": ORPHAN_DELIVERIES_SQL,
    "late_deliveries": LATE_DELIVERIES_SQL,
}
