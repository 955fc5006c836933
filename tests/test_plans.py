"""Plan shape: no Python evaluation, pruned scans, pushed filters, partial aggregates."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from crease import jobs, page_jobs
from crease.operators import quality
from crease.sources.tables import Tables

READ_ONLY_JOBS = [
    "batting_scorecard", "batter_timeline", "batter_rolling_form", "phase_analysis", "top_run_scorers",
    "qualified_batters", "compare_batters", "season_top_scorers", "batting_scorecard_by_season",
    "team_filtered_top_scorers", "bowling_scorecard", "best_bowling_figures", "top_wicket_takers",
    "economy_vs_wickets", "bowler_timeline", "dismissal_breakdown", "team_bowling_leaders", "filter_deliveries",
    "season_domain", "team_domain", "batter_domain", "overview_stats", "matches_per_season", "toss_impact",
    "toss_win_share", "training_features", "prior_team_win_rate", "team_win_rates", "h2h_win_rates",
    "stratified_split", "validate_deliveries", "validate_matches", "dedupe_delivery_replays",
    "orphan_deliveries", "late_deliveries", "approx_distinct_players_by_season", "team_win_stats",
    "head_to_head", "team_season_performance", "run_rate_by_over", "run_rate_heatmap",
    "overview_page", "batting_page", "bowling_page", "teams_page",
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_evaluation(spark, sf001, name):
    fn = getattr(jobs, name, None) or getattr(page_jobs, name)
    text = plan_text(fn(spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scorecard_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(jobs.batting_scorecard(spark, sf001))
    assert "ReadSchema: struct<match_id:bigint,batsman:string,wide_runs:int,batsman_runs:int,player_dismissed:string>" in text


def test_season_filter_reaches_the_scan(spark, sf001):
    text = plan_text(jobs.season_top_scorers(spark, sf001))
    assert "GreaterThanOrEqual(season,2009)" in text and "LessThanOrEqual(season,2012)" in text


def test_aggregates_are_partial_before_their_shuffle(spark, sf001):
    text = plan_text(jobs.team_win_stats(spark, sf001))
    assert "partial_count" in text


def test_top_k_is_a_bounded_sort(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_run_scorers(spark, sf001))


def test_approx_distinct_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    approx = {r.season: r for r in quality.approx_distinct_players_by_season(t.deliveries, t.matches).collect()}
    seasons = t.matches.groupBy("id").agg(F.first("season").alias("season")).withColumnRenamed("id", "match_id")
    exact = (
        t.deliveries.join(seasons, "match_id")
        .groupBy("season")
        .agg(F.count_distinct("batsman").alias("b"), F.count_distinct("bowler").alias("w"))
        .collect()
    )
    assert {r.season for r in exact} == set(approx)
    for r in exact:
        assert abs(approx[r.season].approx_batters - r.b) <= 0.05 * r.b
        assert abs(approx[r.season].approx_bowlers - r.w) <= 0.05 * r.w


def test_quarantine_splits_rows_by_rule(spark, sf001):
    t = Tables(spark, sf001)
    passed, failed = quality.quarantine_deliveries(t.deliveries, t.matches)
    counts = {r.rule: r.violations for r in quality.validate_deliveries(t.deliveries, t.matches).collect()}
    assert passed.count() + failed.count() == t.deliveries.count()
    exploded = failed.select(F.explode("broken_rules").alias("rule")).groupBy("rule").count().collect()
    assert {r.rule: r["count"] for r in exploded} == {k: v for k, v in counts.items() if v}
    assert passed.columns == t.deliveries.columns
