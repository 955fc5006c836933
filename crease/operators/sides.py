"""What each side brings to a match: recent form, record at the venue, and the strength of its squad.

All figures use earlier matches only (smaller id). A side that met itself
counts once for that match, as team1. Running totals are cut into id ranges
(`crease.operators.windows`), so a busy side or player is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.expr import count_when, is_legal, ratio, sum_long, venue_name
from crease.operators.history import labelled_matches, match_sides
from crease.operators.windows import exclusive_running_totals, trailing_window

FORM_AND_VENUE = ["t1_form", "t2_form", "t1_venue_rate", "t2_venue_rate"]
SQUADS = ["t1_squad_batting", "t2_squad_batting", "t1_squad_bowling", "t2_squad_bowling"]

# Runs and balls of a player: scored off the bat, faced, conceded, bowled.
PLAYER_SUMS = ["scored", "faced", "conceded", "bowled"]


def _per_match(sides: DataFrame, figures: DataFrame, names: list[str]) -> DataFrame:
    """(id, t1_<name>, t2_<name>, ...) from `figures`, one row per (id, team)."""
    both = sides.select("id", "side", "team").join(figures, ["id", "team"], "left")
    return both.groupBy("id").agg(*[F.max(F.when(F.col("side") == s, F.col(n))).alias(f"t{s}_{n}") for n in names for s in (1, 2)])


def form_and_venue(matches: DataFrame, latest: int = 5, bucket_width: int | None = None) -> DataFrame:
    """(id, t1_form, t2_form, t1_venue_rate, t2_venue_rate) of every decided match.

    form is the side's share of wins in its `latest` earlier decided matches, or in
    all if fewer; venue_rate its share of wins in those at this match's venue. Both
    are 0 without such a match, and venue_rate where the venue is null or blank.
    """
    sides = match_sides(labelled_matches(matches), "venue")
    once = sides.where("side = 1 or not same").select(
        "id", "team", F.coalesce(venue_name("venue"), F.lit("")).alias("venue"), "won", F.lit(1).alias("played")
    )
    there = exclusive_running_totals(once, ["team", "venue"], ["id"], ["won", "played"], bucket_width=bucket_width)
    # The trailing window includes the match itself, which is taken out again.
    recent = trailing_window(there, ["team"], "id", "won", latest + 1, bucket_width)
    wins = F.rint(F.col("window_avg") * F.col("n_in_window")) - F.col("won")
    at_venue = F.when(F.col("venue") != "", ratio("prior_won", "prior_played"))
    figures = recent.select(
        "id", "team",
        F.coalesce(ratio(wins, F.col("n_in_window") - 1), F.lit(0.0)).alias("form"),
        F.coalesce(at_venue, F.lit(0.0)).alias("venue_rate"),
    )
    return _per_match(sides, figures, ["form", "venue_rate"])


def player_lines(deliveries: DataFrame) -> DataFrame:
    """(match_id, team, player) of everyone who batted or bowled in a match, with the PLAYER_SUMS of that match.

    Every row counts, replays included.
    """
    zero = F.lit(0)

    def line(team, player, scored=zero, faced=zero, conceded=zero, bowled=zero):
        sums = zip((scored, faced, conceded, bowled), PLAYER_SUMS)
        return F.struct(F.col(team).alias("team"), F.col(player).alias("player"), *[c.cast("long").alias(n) for c, n in sums])

    lines = deliveries.select("match_id", F.inline(F.array(
        line("batting_team", "batsman", scored=F.col("batsman_runs"), faced=F.col("wide_runs") == 0),
        line("batting_team", "non_striker"),
        line("bowling_team", "bowler", conceded=F.col("total_runs"), bowled=is_legal()),
    )))
    return lines.where("player is not null").groupBy("match_id", "team", "player").agg(*[sum_long(n).alias(n) for n in PLAYER_SUMS])


def _latest_squads(sides: DataFrame, lines: DataFrame, bucket_width: int | None) -> DataFrame:
    """(id, team, player): who played for the side in its latest match with balls before match `id`.

    The side's matches with balls are numbered; a match looks up the last number before it.
    """
    fielded = lines.select("team", F.col("match_id").alias("id"), F.lit(1).alias("fielded"), F.lit(0).alias("asked"))
    asked = sides.select("team", "id", F.lit(0).alias("fielded"), F.lit(1).alias("asked"))
    both = fielded.unionByName(asked).groupBy("team", "id").agg(F.max("fielded").alias("fielded"), F.max("asked").alias("asked"))
    numbered = exclusive_running_totals(both, ["team"], ["id"], ["fielded"], bucket_width=bucket_width)
    source = numbered.where("fielded = 1").select("team", F.col("id").alias("match_id"), (F.col("prior_fielded") + 1).alias("nth"))
    latest = numbered.where("asked = 1").select("team", "id", F.col("prior_fielded").alias("nth")).join(source, ["team", "nth"])
    return latest.join(lines.select("team", "match_id", "player"), ["team", "match_id"]).select("id", "team", "player")


def squad_strength(matches: DataFrame, lines: DataFrame, bucket_width: int | None = None) -> DataFrame:
    """(id, t1_squad_batting, t2_squad_batting, t1_squad_bowling, t2_squad_bowling) of every decided match.

    A squad is who batted or bowled for the side in its latest earlier match with
    balls. squad_batting is the runs its players had scored for any side before this
    match, per ball faced; squad_bowling the runs conceded per legal ball bowled.
    Null without a squad or without such a ball. `lines` is `player_lines`, best
    stored first, as it is read three times.
    """
    sides = match_sides(labelled_matches(matches))
    squads = _latest_squads(sides, lines, bucket_width)
    # Careers up to each match: a player's own matches, and the matches that ask for the player.
    own = lines.select("player", F.col("match_id").alias("id"), *PLAYER_SUMS)
    asked = squads.select("player", "id", *[F.lit(0).cast("long").alias(n) for n in PLAYER_SUMS])
    rows = own.unionByName(asked).groupBy("player", "id").agg(*[F.sum(n).alias(n) for n in PLAYER_SUMS])
    careers = exclusive_running_totals(rows, ["player"], ["id"], PLAYER_SUMS, bucket_width=bucket_width)
    sums = squads.join(careers.drop(*PLAYER_SUMS), ["player", "id"]).groupBy("id", "team").agg(
        *[F.sum(f"prior_{n}").alias(n) for n in PLAYER_SUMS]
    )
    figures = sums.select("id", "team", ratio("scored", "faced").alias("squad_batting"), ratio("conceded", "bowled").alias("squad_bowling"))
    return _per_match(sides, figures, ["squad_batting", "squad_bowling"])


# Reference SQL (DuckDB dialect).

_SIDES = """
m AS (
  SELECT id, any_value(team1) AS team1, any_value(team2) AS team2, any_value(winner) AS winner,
         nullif(trim(replace(regexp_replace(any_value(venue), ' +', ' ', 'g'), ' ,', ',')), '') AS venue
  FROM match_info GROUP BY id HAVING any_value(winner) <> 'No Result'
),
s AS (
  SELECT id, team1 AS team, venue, (winner = team1)::INT AS won FROM m
  UNION ALL SELECT id, team2, venue, (winner <> team1)::INT FROM m WHERE team1 <> team2
)"""

FORM_AND_VENUE_SQL = f"""
WITH {_SIDES},
f AS (
  SELECT a.id, a.team,
         coalesce((SELECT AVG(won) FROM (SELECT won FROM s b WHERE b.team = a.team AND b.id < a.id ORDER BY b.id DESC LIMIT 5)), 0) AS form,
         coalesce((SELECT AVG(won) FROM s b WHERE b.team = a.team AND b.venue = a.venue AND b.id < a.id), 0) AS venue_rate
  FROM s a
)
SELECT m.id, x.form AS t1_form, y.form AS t2_form, x.venue_rate AS t1_venue_rate, y.venue_rate AS t2_venue_rate
FROM m JOIN f x ON x.id = m.id AND x.team = team1 JOIN f y ON y.id = m.id AND y.team = team2
"""

SQUAD_STRENGTH_SQL = f"""
WITH {_SIDES},
p AS (
  SELECT match_id, batting_team AS team, batsman AS player FROM deliveries
  UNION SELECT match_id, batting_team, non_striker FROM deliveries
  UNION SELECT match_id, bowling_team, bowler FROM deliveries
),
l AS (SELECT s.id, s.team, MAX(match_id) AS match_id FROM s JOIN p ON p.team = s.team AND match_id < s.id GROUP BY 1, 2),
q AS (SELECT id, team, player FROM l JOIN p USING (team, match_id)),
bat AS (SELECT batsman AS player, match_id, SUM(batsman_runs) AS runs, SUM((wide_runs = 0)::INT) AS balls FROM deliveries GROUP BY 1, 2),
bowl AS (
  SELECT bowler AS player, match_id, SUM(total_runs) AS runs, SUM((wide_runs = 0 AND noball_runs = 0)::INT) AS balls
  FROM deliveries GROUP BY 1, 2
),
b AS (SELECT id, team, SUM(runs) / nullif(SUM(balls), 0) AS rate FROM q JOIN bat ON bat.player = q.player AND match_id < id GROUP BY 1, 2),
w AS (SELECT id, team, SUM(runs) / nullif(SUM(balls), 0) AS rate FROM q JOIN bowl ON bowl.player = q.player AND match_id < id GROUP BY 1, 2)
SELECT m.id, b1.rate AS t1_squad_batting, b2.rate AS t2_squad_batting, w1.rate AS t1_squad_bowling, w2.rate AS t2_squad_bowling
FROM m LEFT JOIN b b1 ON b1.id = m.id AND b1.team = team1 LEFT JOIN b b2 ON b2.id = m.id AND b2.team = team2
LEFT JOIN w w1 ON w1.id = m.id AND w1.team = team1 LEFT JOIN w w2 ON w2.id = m.id AND w2.team = team2
"""
