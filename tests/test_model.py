"""The winner model: saved and reloaded alike, sane probabilities, held-out accuracy.

Most checks use a 15-tree model, since they concern saving, scoring and
explaining rather than fit quality; the accuracy law uses the production
settings (200 trees).
"""

from __future__ import annotations

import pytest

from conftest import data_root, rows_of_spark
from crease.operators import history
from crease.plans import winner_model
from crease.sources.tables import Tables

SMALL = winner_model.TreeSettings(num_trees=15)


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "winner")
    t = Tables(spark, sf001)
    summary = winner_model.train_match_winner_model(spark, t.matches, path, SMALL).first()
    return t, path, summary


def test_summary_counts_follow_the_split(spark, trained):
    t, _, summary = trained
    decided = history.labelled_matches(t.matches).count()
    assert summary.train_rows + summary.test_rows == decided
    assert 0.0 <= summary.accuracy_pct <= 100.0


def test_existing_model_is_reused(spark, trained):
    t, path, summary = trained
    again = winner_model.train_match_winner_model(spark, t.matches, path, SMALL).first()
    assert again == summary


def test_scores_are_probabilities_and_reload_identically(spark, trained):
    t, path, _ = trained
    scored = winner_model.score_fixtures(spark, t.fixtures, path)
    rows = scored.collect()
    assert len(rows) == t.fixtures.count()
    for r in rows:
        assert 0.0 <= r.team1_win_pct <= 100.0 and 0.0 <= r.team2_win_pct <= 100.0
        assert abs(r.team1_win_pct + r.team2_win_pct - 100.0) <= 0.1 + 1e-9
    assert rows_of_spark(winner_model.score_fixtures(spark, t.fixtures, path)) == rows_of_spark(scored)


def test_unknown_teams_get_even_rates_and_bat_in_any_case(spark, trained):
    _, path, _ = trained
    # Made-up fixtures between teams that never played.
    fixtures = spark.createDataFrame(
        [(1, 2024, "New A", "New B", "New A", "Bat"), (2, 2024, "New A", "New B", "New A", "bat")],
        "fixture_id long, season int, team1 string, team2 string, toss_winner string, toss_decision string",
    )
    feats = winner_model.scoring_features(fixtures, *winner_model.saved_lookups(spark, path)).collect()
    for r in feats:
        assert (r.t1_win_rate, r.t2_win_rate, r.h2h_win_rate, r.toss_bat, r.toss_is_t1) == (0.5, 0.5, 0.5, 1, 1)


def test_importances_sum_to_one_with_labels(spark, trained):
    _, path, _ = trained
    imp = winner_model.feature_importance(spark, path).orderBy("rank").collect()
    assert [r.rank for r in imp] == list(range(1, 8))
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-9
    assert all(r.importance >= 0 for r in imp)
    assert {r.feature: r.label for r in imp}["win_rate_diff"] == "Win Rate Differential"
    assert [r.importance for r in imp] == sorted(r.importance for r in imp)


def test_bands_follow_probabilities(spark, trained):
    t, path, _ = trained
    bands = winner_model.win_probability_bands(winner_model.score_fixtures(spark, t.fixtures, path)).collect()
    for r in bands:
        assert r.delta == pytest.approx(r.win_pct - 50.0)
        assert r.favoured == (r.win_pct > 50.0)
        assert r.band == ("low" if r.win_pct <= 40.0 else "high" if r.win_pct >= 60.0 else "even")


def test_training_is_reproducible(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    a = winner_model.train_match_winner_model(spark, t.matches, str(tmp_path / "a"), SMALL)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        b = winner_model.train_match_winner_model(spark, t.matches, str(tmp_path / "b"), SMALL)
        assert a.first() == b.first()
        assert rows_of_spark(winner_model.score_fixtures(spark, t.fixtures, str(tmp_path / "a"))) == rows_of_spark(
            winner_model.score_fixtures(spark, t.fixtures, str(tmp_path / "b"))
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_accuracy_beats_the_majority_share(spark, tmp_path):
    # A hold-out of a few dozen matches (sf0.01) is too small for this law;
    # sf0.1 holds out several hundred.
    t = Tables(spark, f"{data_root()}/sf0.1")
    summary = winner_model.train_match_winner_model(spark, t.matches, str(tmp_path / "full")).first()
    labelled = history.labelled_matches(t.matches).select("id", "label")
    held = history.stratified_split(labelled).where("is_test")
    shares = [r["count"] for r in held.groupBy("label").count().collect()]
    majority = 100.0 * max(shares) / sum(shares)
    assert summary.accuracy_pct > majority


def test_retraining_replaces_the_saved_rates(spark, sf001, tmp_path):
    """Fitted on early seasons, then again on all: the lookups follow."""
    matches = Tables(spark, sf001).matches
    path, few = str(tmp_path / "winner"), winner_model.TreeSettings(num_trees=2)
    winner_model.train_match_winner_model(spark, matches.where("season <= 2012"), path, few)
    before = rows_of_spark(winner_model.saved_lookups(spark, path)[0])
    winner_model.train_match_winner_model(spark, matches, path, few)
    assert rows_of_spark(winner_model.saved_lookups(spark, path)[0]) == before  # reused unless asked
    winner_model.train_match_winner_model(spark, matches, path, few, retrain=True)
    assert rows_of_spark(winner_model.saved_lookups(spark, path)[0]) == rows_of_spark(history.team_win_rates(matches)) != before


def test_forecasts_stay_without_new_results(spark, sf001, trained, tmp_path):
    t, path, _ = trained
    before = winner_model.score_fixtures(spark, t.fixtures, path)
    moved = winner_model.retrain_and_compare(spark, t.matches, t.fixtures, str(tmp_path / "new"), before, SMALL).collect()
    assert moved and all(r.old_team1_win_pct == r.new_team1_win_pct for r in moved)
