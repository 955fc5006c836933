"""Every page section equals the standalone query on the same selection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import rows_of_spark
from crease.operators import batting, bowling
from crease.plans import pages
from crease.sources.tables import Tables

SEL = pages.Selection(2012, 2019, ("Velmora Tuskers",))


@pytest.fixture(scope="module")
def t(spark, sf001):
    return Tables(spark, sf001)


def test_batting_page_sections(t):
    page = pages.batting_page(t.matches, t.deliveries, SEL)
    _, d = pages.selected(t.matches, t.deliveries, SEL)
    assert rows_of_spark(page["scorecard"]) == rows_of_spark(batting.batting_scorecard(d))
    assert rows_of_spark(page["top_run_scorers"]) == rows_of_spark(batting.top_run_scorers(d))
    assert rows_of_spark(page["qualified_batters"]) == rows_of_spark(batting.qualified_batters(d))
    assert rows_of_spark(page["comparison"]) == rows_of_spark(batting.compare_batters(d))
    leader = batting.top_run_scorers(d).where(F.col("rank") == 1).first().batsman
    assert rows_of_spark(page["phases"]) == rows_of_spark(batting.phase_analysis(d, leader))
    assert rows_of_spark(page["rolling_form"]) == rows_of_spark(batting.batter_rolling_form(d, batsman=leader))


def test_bowling_page_sections(t):
    page = pages.bowling_page(t.matches, t.deliveries, SEL)
    m, d = pages.selected(t.matches, t.deliveries, SEL)
    assert rows_of_spark(page["scorecard"]) == rows_of_spark(bowling.bowling_scorecard(d))
    assert rows_of_spark(page["top_wicket_takers"]) == rows_of_spark(bowling.top_wicket_takers(d))
    assert rows_of_spark(page["economy_vs_wickets"]) == rows_of_spark(bowling.economy_vs_wickets(d))
    leader = bowling.top_wicket_takers(d).where(F.col("rank") == 1).first().bowler
    assert rows_of_spark(page["bowler_timeline"]) == rows_of_spark(bowling.bowler_timeline(d, m, leader))
    own = bowling.dismissal_breakdown(d, leader).where(F.col("bowler").isNotNull())
    assert rows_of_spark(page["bowler_dismissals"]) == rows_of_spark(own)


def test_empty_selection_stops_the_overview(t):
    nobody = pages.Selection(2012, 2019, ("No Such Team",))
    assert pages.overview_page(t.matches, t.deliveries, nobody)["headline"].count() == 0
