"""Player search, team ratings, form changes, forecast reasons and calibration against brute force.

All names, scores and matches below are made up for these tests.
"""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from crease import jobs
from crease.operators import history, par, ratings, standings
from crease.operators.form import spell_lengths
from crease.plans import forecast_reasons, winner_model
from crease.schema import MATCH_SCHEMA
from crease.session import shared_dir


def matches_of(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(f.name) for f in MATCH_SCHEMA) for r in rows], MATCH_SCHEMA)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_ratings_make_the_results_most_likely(spark):
    shared_dir(spark)
    r = random.Random(4)
    teams = [f"T{i}" for i in range(7)]
    rows = []
    for i in range(200):
        a, b = r.sample(teams[:6], 2)
        strong = r.random() < (teams.index(b) + 1) / (teams.index(a) + teams.index(b) + 2)
        rows.append({"id": i, "season": 2010, "team1": a, "team2": b, "winner": a if strong else b})
    rows += [{"id": 900 + i, "season": 2010, "team1": "T6", "team2": "T0", "winner": "T0"} for i in range(4)]  # never won
    rows += [{"id": 990, "season": 2010, "team1": "T0", "team2": "T0", "winner": "T0"}, {"id": 991, "season": 2010, "team1": "T7", "team2": "T0", "winner": "No Result"}]
    found = {x["team"]: x for x in ratings.team_strength(matches_of(spark, rows)).collect()}
    assert set(found) == set(teams)
    strength = dict.fromkeys(teams, 1.0)
    real = [m for m in rows if m["id"] < 990]
    for _ in range(20_000):  # plain minorise-maximise steps
        new = {}
        for t in teams:
            met = [m["team2"] if m["team1"] == t else m["team1"] for m in real if t in (m["team1"], m["team2"])]
            new[t] = (sum(m["winner"] == t for m in real) + 1) / (sum(1 / (strength[t] + strength[o]) for o in met) + 2 / (strength[t] + 1))
        done = max(abs(new[t] / strength[t] - 1) for t in teams) < 1e-12
        strength = new
        if done:
            break
    for t in teams:
        assert found[t]["rating"] == pytest.approx(strength[t], rel=1e-4)
        assert found[t]["wins"] == sum(m["winner"] == t for m in real)
    assert ratings.team_strength(matches_of(spark, [])).count() == 0


def test_spells_equal_trying_every_cutting():
    r = random.Random(5)
    careers = [[r.choice([0, 1, 20, 21, 60]) for _ in range(n)] for n in (1, 2, 3, 5, 8, 9, 10) for _ in range(6)] + [[7] * 9, [0, 0, 0, 50, 50, 50], [0, 50] * 4]
    for scores in careers:
        n, mean = len(scores), sum(scores) / len(scores)
        penalty = 2 * sum((x - mean) ** 2 for x in scores) / n * math.log(n)
        options = []
        for cuts in itertools.chain.from_iterable(itertools.combinations(range(1, n), k) for k in range(n)):
            ends = [0, *cuts, n]
            parts = [scores[a:b] for a, b in zip(ends, ends[1:])]
            cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) + penalty for p in parts)
            options.append((round(cost, 7), len(parts), [len(p) for p in parts]))
        assert spell_lengths(np.array(scores)) == min(options)[2]


def test_long_careers_are_cut_where_the_level_changes():
    r = np.random.default_rng(1)
    scores = np.concatenate([r.poisson(10, 900), r.poisson(40, 800), r.poisson(25, 700)])
    assert [abs(a - b) < 15 for a, b in zip(spell_lengths(scores), (900, 800, 700), strict=True)] == [True] * 3


def test_spells_cover_every_match(spark, sf0001):
    spells = jobs.batter_form_changes(spark, sf0001).collect()
    runs = {}
    for x in jobs.batter_timeline(spark, sf0001).collect():
        runs.setdefault(x["batsman"], []).append((x["match_id"], x["runs"]))
    for batter, scores in runs.items():
        own, scores = sorted((x["spell"], x) for x in spells if x["batsman"] == batter), sorted(scores)
        assert sum(x["matches"] for _, x in own) == len(scores)
        for _, x in own:
            part = [s for m, s in scores if x["first_match_id"] <= m <= x["last_match_id"]]
            assert len(part) == x["matches"] and x["avg_runs"] == pytest.approx(sum(part) / len(part))


def test_contributions_equal_the_sum_over_all_feature_subsets():
    r = random.Random(6)
    nodes, todo = {}, [(0, 64, 0)]
    while todo:
        number, rows, depth = todo.pop()
        node = nodes[number] = {"prediction": r.uniform(-1, 1), "leftChild": -1, "impurityStats": [rows]}
        if depth < 4 and rows > 3:
            left = r.randint(1, rows - 1)
            node |= {"leftChild": 2 * number + 1, "rightChild": 2 * number + 2, "split": {"featureIndex": r.randint(0, 4), "leftCategoriesOrThreshold": [r.random()]}}
            todo += [(2 * number + 1, left, depth + 1), (2 * number + 2, rows - left, depth + 1)]

    def value(x, known, number=0):
        node = nodes[number]
        if node["leftChild"] < 0:
            return node["prediction"]
        sides = node["leftChild"], node["rightChild"]
        if node["split"]["featureIndex"] in known:
            return value(x, known, sides[int(x[node["split"]["featureIndex"]] > node["split"]["leftCategoriesOrThreshold"][0])])
        return sum(value(x, known, s) * nodes[s]["impurityStats"][0] for s in sides) / node["impurityStats"][0]

    points = np.random.default_rng(1).random((5, 7))
    got, base = forecast_reasons.contributions(points, forecast_reasons.tree_leaves(nodes, 1.0))
    for x, row in zip(points, got):
        assert base == pytest.approx(value(x, ()))
        for f in range(7):
            others = [o for o in range(7) if o != f]
            want = sum(
                math.factorial(k) * math.factorial(6 - k) / math.factorial(7) * (value(x, {*s, f}) - value(x, s))
                for k in range(7) for s in itertools.combinations(others, k)
            )
            assert row[f] == pytest.approx(want, abs=1e-12)
    assert (got[:, 5:] == 0).all()


def test_contributions_add_up_to_the_forecast(spark, sf0001, tmp_path):
    t = jobs._t(spark, sf0001)
    winner_model.train_match_winner_model(spark, t.matches, str(tmp_path), winner_model.TreeSettings(num_trees=8, checkpoint_interval=-1))
    rows: dict[int, list] = {}
    for x in forecast_reasons.explain_fixture_forecasts(spark, t.fixtures, str(tmp_path)).collect():
        rows.setdefault(x["fixture_id"], []).append(x)
    assert len(rows) == t.fixtures.count()
    for own in rows.values():
        p = own[0]["team1_win_pct"] / 100
        assert [x["feature"] for x in own] == history.FEATURES
        assert own[0]["base_log_odds"] + sum(x["contribution"] for x in own) == pytest.approx(math.log(p / (1 - p)), abs=1e-6)


def test_calibration_is_the_best_rising_function(spark):
    r = random.Random(7)
    known = [(r.choice([20.0, 35.0, 50.0, 51.0, 80.0]), r.randint(0, 1)) for _ in range(60)]
    points = sorted({x for x, _ in known})
    blocks = [[sum(y for x, y in known if x == p) * 100.0, sum(x == p for x, _ in known), [p]] for p in points]
    while any(a[0] / a[1] > b[0] / b[1] for a, b in zip(blocks, blocks[1:])):
        i = next(i for i, (a, b) in enumerate(zip(blocks, blocks[1:])) if a[0] / a[1] > b[0] / b[1])
        blocks[i : i + 2] = [[x + y for x, y in zip(blocks[i], blocks[i + 1])]]
    want = {p: s / n for s, n, ps in blocks for p in ps}
    data = spark.createDataFrame(known, "model_pct double, label int")
    asked = spark.createDataFrame([(p,) for p in [0.0, *points, 40.0, 100.0]], "model_pct double")
    got = {x["model_pct"]: x["calibrated_pct"] for x in winner_model.calibrated(data, asked).collect()}
    assert {p: got[p] for p in points} == pytest.approx(want)
    assert got[0.0] == got[20.0] and got[100.0] == got[80.0] and got[35.0] <= got[40.0] <= got[50.0]
    assert {x["calibrated_pct"] for x in winner_model.calibrated(data.limit(0), asked).collect()} == {0.0, *points, 40.0, 100.0}


def test_backtest_reports_its_steps(spark, sf0001, tmp_path):
    t = jobs._t(spark, sf0001)
    settings = winner_model.TreeSettings(num_trees=5, checkpoint_interval=-1)
    rows = winner_model.backtest_winner_model(spark, t.matches, f"{tmp_path}/b", settings=settings).collect()
    assert {x["id"] for x in rows} == {x["id"] for x in history.labelled_matches(t.matches).where("season >= 2020").collect()}
    known = [x for x in rows if x["part"] == "calibrate"]
    assert sum(x["calibrated_pct"] for x in known) == pytest.approx(sum(100 * x["label"] for x in known))
    assert spark.read.parquet(f"{tmp_path}/b/shares").agg({"matches": "sum"}).first()[0] == len(rows) - len(known)
    assert all(0 <= x <= 1 for x in spark.read.parquet(f"{tmp_path}/b/errors").first())


def test_points_table_by_hand(spark):
    rows = [
        {"id": 1, "season": 2010, "team1": "A", "team2": "B", "winner": "A"},
        {"id": 2, "season": 2010, "team1": "A", "team2": "C", "winner": "No Result"},
        {"id": 3, "season": 2010, "team1": "C", "team2": "C", "winner": None},
        {"id": 4, "season": 2010, "team1": "B", "team2": None, "winner": "No Result"},
        {"id": 5, "season": None, "team1": "B", "team2": "A", "winner": "B"},
    ]
    got = {tuple(r) for r in standings.points_table(matches_of(spark, rows)).collect()}
    assert got == {(2010, "A", 2, 1, 0, 1, 3, 1), (2010, "B", 2, 0, 1, 1, 1, 2), (2010, "C", 2, 0, 1, 1, 1, 2)}


def test_a_team_against_itself_counts_only_earlier_matches(spark):
    rows = [{"id": i, "season": 2010, "team1": "A", "team2": t, "winner": "A"} for i, t in ((1, "B"), (2, "A"), (3, "B"))]
    got = {(r["id"], r["side"]): (r["prior_played"], r["prior_wins"]) for r in history.prior_team_win_rate(matches_of(spark, rows)).collect()}
    assert got[2, 1] == got[2, 2] == (1, 1) and got[3, 1] == (3, 2)


def test_par_scores_add_up_over_seasons(spark, sf0001):
    rows = par.par_scores(par.score_counts(jobs._t(spark, sf0001).matches, jobs._t(spark, sf0001).deliveries)).collect()
    for over in range(1, 21):
        own = [r for r in rows if r["over"] == over]
        assert 2 * sum(r["innings"] for r in own if r["season"] is None) == sum(r["innings"] for r in own)
        assert all(r["low_score"] <= r["median_score"] <= r["high_score"] for r in own)
