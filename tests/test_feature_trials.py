"""Form, venue and squad features, the models fitted with them, and chances in a chase."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_root, duckdb_over, rows_of_duckdb, rows_of_spark
from crease import jobs
from crease.operators import sides
from crease.plans import chase_model, feature_trials, winner_model
from crease.schema import MATCH_SCHEMA
from crease.session import shared_dir

FEATURES = {
    "form_and_venue": (lambda t, width: sides.form_and_venue(t.matches, bucket_width=width), sides.FORM_AND_VENUE_SQL),
    "squad_strength": (lambda t, width: sides.squad_strength(t.matches, sides.player_lines(t.deliveries), width), sides.SQUAD_STRENGTH_SQL),
    "chase_states": (lambda t, width: chase_model.chase_states(t.matches, t.deliveries), chase_model.CHASE_STATES_SQL),
}


@pytest.mark.parametrize("folder, width", [("sf0.01", None), ("odd", 7)])
@pytest.mark.parametrize("name", FEATURES)
def test_features_match_reference_sql(spark, name, folder, width):
    data_dir = f"{data_root()}/{folder}"
    build, sql = FEATURES[name]
    got = build(jobs._t(spark, data_dir), width)
    names, expected = rows_of_duckdb(duckdb_over(data_dir), sql)
    assert expected and got.columns == names and rows_of_spark(got) == expected


def test_form_by_hand(spark):
    # Made-up results: A meets itself in match 3, and the venue's name varies in its spacing.
    played = [(1, "A", "B", "A", "Old  Park , X"), (2, "B", "A", "B", " Old Park, X"), (3, "A", "A", "A", None),
              (4, "A", "B", "neither", "Old Park, X"), (5, "A", "C", "No Result", "Old Park, X"), (6, "A", "C", "C", "Old Park, X")]
    rows = [dict(zip(("id", "team1", "team2", "winner", "venue"), r), season=2010) for r in played]
    matches = spark.createDataFrame([tuple(r.get(f.name) for f in MATCH_SCHEMA) for r in rows], MATCH_SCHEMA)
    got = {r["id"]: tuple(r[c] for c in sides.FORM_AND_VENUE) for r in sides.form_and_venue(matches, latest=2, bucket_width=2).collect()}
    assert got == {1: (0, 0, 0, 0), 2: (0, 1, 0, 1), 3: (0.5, 0.5, 0, 0), 4: (0.5, 0.5, 0.5, 0.5), 6: (0.5, 0, pytest.approx(1 / 3), 0)}


def test_models_with_and_without_more_features(spark, sf0001, tmp_path):
    t = jobs._t(spark, sf0001)
    settings = winner_model.TreeSettings(num_trees=4, checkpoint_interval=-1)
    squads = sides.squad_strength(t.matches, sides.player_lines(t.deliveries))
    got = feature_trials.compare_features(spark, t.matches, squads, f"{tmp_path}/c", settings)
    assert got.columns == ["id", "label", "is_test", *sides.SQUADS, "base_win_pct", "extended_win_pct"]
    assert {r["id"] for r in got.collect()} == {r["id"] for r in squads.collect()}
    assert got.where("not base_win_pct between 0 and 100 or not extended_win_pct between 0 and 100").isEmpty()
    accuracy = spark.read.parquet(f"{tmp_path}/c/accuracy").first()
    held_out = got.where("is_test").collect()
    right = sum((r["base_win_pct"] > 50) == (r["label"] == 1) for r in held_out)
    assert accuracy["matches"] == len(held_out) and accuracy["base_accuracy_pct"] == pytest.approx(100 * right / len(held_out))
    # The base model is the one trained for use.
    summary = winner_model.train_match_winner_model(spark, t.matches, f"{tmp_path}/m", settings).first()
    assert summary["accuracy_pct"] == pytest.approx(accuracy["base_accuracy_pct"], abs=0.051)


def test_chase_chances_beat_the_usual_share(spark):
    rows = jobs.chase_win_chances(spark, f"{data_root()}/sf0.1").toPandas()
    known, test = rows[~rows.is_test], rows[rows.is_test]
    assert rows.win_pct.between(0, 100).all() and (rows.win_pct[rows.needed <= 0] == 100).all()
    error = lambda chance: ((chance - test.chase_won) ** 2).mean()
    assert error(test.win_pct / 100) < 0.8 * error(known.chase_won.mean())


@pytest.mark.parametrize("won", [None, 0, 1])
def test_chase_chances_from_few_chases(spark, won):
    shared_dir(spark)
    known = [] if won is None else [(i, 3, 100 + i, 100, 1, won, False) for i in range(4)]
    columns = "match_id long, over int, needed long, balls_left int, wickets long, chase_won int, is_test boolean"
    states = spark.createDataFrame([*known, (9, 20, 5, 0, 10, 0, True), (10, 20, 0, 3, 2, 1, True)], columns)
    got = {r["match_id"]: r["win_pct"] for r in chase_model.chase_win_chances(states).collect()}
    assert got[10] == 100 and got[9] == pytest.approx({None: 50, 0: 0, 1: 100}[won], abs=1)


def test_chase_chances_after_an_observed_metric(spark):
    shared_dir(spark)
    rows = Observation("rows")
    spark.range(3).observe(rows, F.count("*").alias("n")).collect()
    assert rows.get["n"] == 3
    columns = "match_id long, over int, needed long, balls_left int, wickets long, chase_won int, is_test boolean"
    states = spark.createDataFrame([(i, 10, 20 + 20 * i, 60, 3, int(i < 4), False) for i in range(8)], columns)
    got = {r["match_id"]: r["win_pct"] for r in chase_model.chase_win_chances(states).collect()}
    assert got[0] > 50 > got[7]
