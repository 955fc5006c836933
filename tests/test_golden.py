"""Hand-sized tables with values worked out by hand from the definitions.

The teams (A-D) and players (a1, b9, ...) are made up for these tests.
Thresholds are set to 0 so that every player has a scorecard row.
"""

from __future__ import annotations

import math

import pytest

from crease.operators import batting, bowling, history
from crease.operators.cleaning import clean_deliveries, clean_matches

MATCH_ROWS = [
    (1, 2008, "A", "B", "A", "bat", "A"),
    (2, 2008, "B", "A", "B", "field", "A"),
    (3, 2008, "C", "A", "A", "field", "C"),
    (4, 2009, "A", "B", "B", "bat", None),
    (5, 2009, "B", "C", "C", "field", "C"),
    (6, 2009, "A", "B", "A", "field", "B"),
    (7, 2009, "A", "D", "D", "bat", "No Result"),
]
MATCH_SCHEMA = "id long, season int, team1 string, team2 string, toss_winner string, toss_decision string, winner string"

# match_id, inning, batting_team, over, ball, batsman, bowler, wide, noball, legbye, bat_runs, total, dismissed, kind
BALL_ROWS = [
    (1, 1, "A", 1, 1, "a1", "b9", 0, 0, 0, 4, 4, None, None),
    (1, 1, "A", 1, 2, "a1", "b9", 1, 0, 0, 0, 1, None, None),
    (1, 1, "A", 6, 1, "a1", "b9", 0, 1, 0, 6, 7, None, None),
    (1, 1, "A", 7, 1, "a1", "b9", 0, 0, 1, 0, 1, None, None),
    (1, 1, "A", 15, 1, "a1", "b9", 0, 0, 0, 1, 1, "a2", "run out"),
    (1, 1, "A", 16, 1, "a1", "b9", 0, 0, 0, 0, 0, "a1", "caught"),
    (1, 2, "B", 1, 1, "b1", "a9", 0, 0, 0, 2, 2, None, None),
    (2, 1, "B", 1, 1, "b1", "a9", 0, 0, 0, 6, 6, None, None),
    (2, 2, "A", 1, 1, "a1", "b9", 0, 0, 0, 1, 1, None, None),
    (2, 2, "A", 1, 2, "a1", "b9", 0, 0, 0, 0, 0, "a1", "bowled"),
    (3, 1, "C", 20, 1, "c1", "a9", 1, 0, 0, 0, 1, None, None),
    (3, 2, "A", 2, 1, "a1", "c9", 0, 0, 0, 4, 4, None, None),
    (3, 2, "A", 2, 2, "a2", "c9", 0, 0, 0, 3, 3, "a3", "run out"),
]
BALL_SCHEMA = (
    "match_id long, inning int, batting_team string, over int, ball int, batsman string, bowler string, "
    "wide_runs int, noball_runs int, legbye_runs int, batsman_runs int, total_runs int, "
    "player_dismissed string, dismissal_kind string"
)


@pytest.fixture(scope="module")
def tables(spark):
    m = clean_matches(spark.createDataFrame(MATCH_ROWS, MATCH_SCHEMA))
    d = clean_deliveries(spark.createDataFrame(BALL_ROWS, BALL_SCHEMA))
    return m, d


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_batting_scorecard(tables):
    _, d = tables
    card = by_key(batting.batting_scorecard(d, min_innings=0), "batsman")
    assert set(card) == {"a1", "b1", "a2", "c1"}  # a3 was run out without facing
    assert card["a1"] == dict(batsman="a1", runs=16, balls_faced=8, fours=2, sixes=1, innings=3, dismissals=2,
                              highest_score=11, strike_rate=200.0, average=8.0)
    assert card["b1"]["strike_rate"] == 400.0 and card["b1"]["average"] == 8.0
    assert card["a2"]["dismissals"] == 1 and card["a2"]["average"] == 3.0
    assert card["c1"]["balls_faced"] == 0 and card["c1"]["strike_rate"] is None and card["c1"]["average"] == 0.0


def test_bowling_scorecard(tables):
    _, d = tables
    card = by_key(bowling.bowling_scorecard(d, min_overs=0), "bowler")
    assert card["b9"] == dict(bowler="b9", overs=1.0, runs_conceded=15, wickets=2, matches=2, best_figures="1/1",
                              economy=15.0, average=7.5)
    assert card["a9"]["overs"] == 0.3 and card["a9"]["economy"] == 30.0 and card["a9"]["best_figures"] == "0/0"
    assert math.isinf(card["a9"]["average"])
    assert card["c9"]["economy"] == 23.33


def test_timeline_form_and_phases(tables):
    m, d = tables
    tl = batting.batter_rolling_form(d, batsman="a1").orderBy("match_id").collect()
    assert [r.runs for r in tl] == [11, 1, 4]
    assert [r.rolling_avg for r in tl][:2] == [None, None]
    assert tl[2].rolling_avg == pytest.approx(16 / 3)
    ph = by_key(batting.phase_analysis(d, "a1"), "phase")
    assert (ph["Powerplay (1-6)"]["runs"], ph["Powerplay (1-6)"]["balls"], ph["Powerplay (1-6)"]["strike_rate"]) == (15, 6, 250.0)
    assert (ph["Middle (7-15)"]["runs"], ph["Middle (7-15)"]["balls"], ph["Middle (7-15)"]["strike_rate"]) == (1, 2, 50.0)
    assert (ph["Death (16-20)"]["runs"], ph["Death (16-20)"]["strike_rate"]) == (0, 0.0)


def test_training_features(tables):
    m, _ = tables
    f = by_key(history.training_features(m), "id")
    assert set(f) == {1, 2, 3, 5, 6}
    expect = {
        1: (0.0, 0.0, 0.0, 0.0, 1),
        2: (0.0, 1.0, 0.0, -1.0, 0),
        3: (0.0, 1.0, 1.0, -1.0, 1),
        5: (0.0, 1.0, 0.0, -1.0, 0),
        6: (0.667, 0.0, 1.0, 0.667, 0),
    }
    for i, (t1, t2, h2h, diff, label) in expect.items():
        row = f[i]
        assert (row["t1_win_rate"], row["t2_win_rate"], row["h2h_win_rate"], row["win_rate_diff"], row["label"]) == (
            t1, t2, h2h, diff, label
        ), i


def test_compare_unknown_player_scores_zero(tables):
    _, d = tables
    rows = by_key(batting.compare_batters(d, "a1", "nobody", min_innings=0), "metric")
    assert rows["runs"]["p1_value"] == 16.0 and rows["runs"]["p2_value"] == 0.0
    assert rows["runs"]["p1_score"] == 100.0 and rows["runs"]["p2_score"] == 0.0
    assert len(rows) == 5
