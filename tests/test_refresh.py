"""Uploads applied to the stored tables, and forecasts after them, on small made-up rows."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest
from conftest import rows_of_spark
from crease.operators import standings
from crease.schema import MATCH_SCHEMA, UPLOAD_SCHEMA

HEADER = "id,season,team1,team2,winner"
BALL_HEADER = "match_id,inning,over,batsman,bowler,total_runs,player_dismissed"


def made(spark, schema, rows):
    """Rows given as dicts; other columns are null."""
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def upload(spark, *files):
    """Made-up uploaded files: (name, day of May, lines)."""
    rows = []
    for name, day, lines in files:
        for i, line in enumerate(lines, 1):
            rows.append({"line_id": day * 100 + i, "file_name": f"up/{name}", "line_no": i, "line": line, "uploaded_at": dt.datetime(2024, 5, day)})
    return made(spark, UPLOAD_SCHEMA, rows)


@pytest.fixture(scope="module")
def matches(spark):
    return made(spark, MATCH_SCHEMA, [
        {"id": 1, "season": 2023, "team1": "A", "team2": "B", "winner": "A"},
        {"id": 2, "season": 2024, "team1": "A", "team2": "C", "winner": None},
    ])


def test_projected_points(spark, matches):
    played = matches.na.fill({"winner": "No Result"})
    fixtures = spark.createDataFrame(
        [(1, 2024, "A", "B", 100.0), (2, 2024, "B", "C", 0.0), (3, 2024, "A", "C", 50.0), (4, 2025, "A", "B", 75.0)],
        "fixture_id long, season int, team1 string, team2 string, team1_win_pct double",
    )
    got = {(r["season"], r["team"]): r for r in standings.simulate_points_table(played, fixtures).collect()}
    assert {k: (r["points"], r["to_play"]) for k, r in got.items()} == {
        (2024, "A"): (1, 2), (2024, "B"): (0, 2), (2024, "C"): (1, 2), (2025, "A"): (0, 1), (2025, "B"): (0, 1),
    }
    # A has 3 points before the last match against C, and so has C: each wins the table half the time.
    near = lambda x, tolerance: pytest.approx(x, abs=tolerance)
    assert got[2024, "A"]["expected_points"] == near(4, 0.08) and got[2024, "A"]["first_pct"] == near(50, 2)
    assert got[2024, "B"]["expected_points"] == 0 and got[2024, "B"]["first_pct"] == 0
    assert got[2025, "A"]["expected_points"] == near(1.5, 0.06) and got[2025, "A"]["first_pct"] == near(75, 2)
    assert sum(r["first_pct"] for k, r in got.items() if k[0] == 2024) == near(100, 1e-6)
    # The same rows, whatever the number of tasks.
    assert rows_of_spark(standings.simulate_points_table(played, fixtures.repartition(3), runs=50)) == rows_of_spark(
        standings.simulate_points_table(played, fixtures.coalesce(1), runs=50)
    )


def test_seasons_are_played_out_in_many_tasks(spark):
    played = spark.createDataFrame([], "season int, team1 string, team2 string, winner string")
    fixtures = spark.range(250).selectExpr("id AS fixture_id", "2024 AS season", "'A' AS team1", "'B' AS team2", "50.0D AS team1_win_pct")
    plan = standings.simulate_points_table(played, fixtures, runs=5)._jdf.queryExecution().executedPlan().toString()
    assert "3), REPARTITION_BY_NUM" in plan
