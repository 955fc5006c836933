"""Scorecards against a plain-Python count on generated ball tables.

Hypothesis builds small tables with odd rows: NULL and empty dismissal
text, names differing only by a trailing space, repeated rows, wides and
no-balls. The players and matches are made up for the test.
"""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crease.operators import batting, bowling
from crease.operators.cleaning import clean_deliveries

NAMES = ["a1", "a1 ", "A1", "b2", "c3"]
KINDS = ["caught", "bowled", "run out", "lbw", "retired hurt", "", None]
SCHEMA = (
    "match_id long, inning int, batsman string, bowler string, wide_runs int, noball_runs int, "
    "batsman_runs int, total_runs int, player_dismissed string, dismissal_kind string"
)
WICKETS = {"caught", "bowled", "lbw", "caught and bowled", "stumped", "hit wicket"}

ball = st.tuples(
    st.integers(1, 4),
    st.integers(1, 2),
    st.sampled_from(NAMES),
    st.sampled_from(["w1", "w2", "w2 "]),
    st.sampled_from([0, 0, 0, 1]),
    st.sampled_from([0, 0, 0, 1]),
    st.sampled_from([0, 1, 2, 4, 6]),
    st.sampled_from([None, "", "a1", "b2", "a1 ", "z9"]),
    st.sampled_from(KINDS),
).map(lambda b: (b[0], b[1], b[2], b[3], b[4], b[5], b[6], b[6] + b[4] + b[5], b[7], b[8]))

tables = st.lists(ball, min_size=1, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=5).map(lambda extra: rows + extra)
)


def python_batting(rows):
    per = defaultdict(lambda: {"runs": 0, "balls": 0, "fours": 0, "sixes": 0, "matches": defaultdict(int)})
    outs = defaultdict(int)
    for m, _, bat, _, wide, _, runs, _, pd, _ in rows:
        p = per[bat]
        p["runs"] += runs
        p["balls"] += wide == 0
        p["fours"] += runs == 4
        p["sixes"] += runs == 6
        p["matches"][m] += runs
        if pd:
            outs[pd] += 1
    out = {}
    for name, p in per.items():
        out[name] = (p["runs"], p["balls"], p["fours"], p["sixes"], len(p["matches"]), outs[name], max(p["matches"].values()))
    return out


def python_bowling(rows):
    per = defaultdict(lambda: {"legal": 0, "runs": 0, "wkts": 0, "matches": defaultdict(lambda: [0, 0])})
    for m, _, _, bowl, wide, nb, _, total, _, kind in rows:
        p = per[bowl]
        p["legal"] += wide == 0 and nb == 0
        p["runs"] += total
        w = kind in WICKETS
        p["wkts"] += w
        p["matches"][m][0] += w
        p["matches"][m][1] += total
    out = {}
    for name, p in per.items():
        best = max(((w, -r, -m) for m, (w, r) in p["matches"].items() if w > 0), default=None)
        fig = f"{best[0]}/{-best[1]}" if best else "0/0"
        out[name] = (p["runs"], p["wkts"], len(p["matches"]), fig)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_batting_scorecard_counts(spark, rows):
    df = clean_deliveries(spark.createDataFrame(rows, SCHEMA))
    got = {
        r.batsman: (r.runs, r.balls_faced, r.fours, r.sixes, r.innings, r.dismissals, r.highest_score)
        for r in batting.batting_scorecard(df, 0).collect()
    }
    assert got == python_batting(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=tables)
def test_bowling_scorecard_counts(spark, rows):
    df = clean_deliveries(spark.createDataFrame(rows, SCHEMA))
    got = {
        r.bowler: (r.runs_conceded, r.wickets, r.matches, r.best_figures)
        for r in bowling.bowling_scorecard(df, 0).collect()
    }
    assert got == python_bowling(rows)
