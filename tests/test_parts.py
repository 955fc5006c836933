"""Balls are dealt out in bounded parts before any task gathers whole rows."""

from __future__ import annotations

import pytest
from crease.operators import matchups, quality
from crease.schema import DELIVERY_FEED_SCHEMA, MATCH_SCHEMA
from crease.streaming import feed

GATHERING = {
    "quarantine": lambda balls, matches, state: quality.quarantine_deliveries(balls, matches)[1],
    "validation": lambda balls, matches, state: quality.validate_deliveries(balls, matches),
    "replays": lambda balls, matches, state: quality.dedupe_delivery_replays(balls),
    "live innings": lambda balls, matches, state: feed.LIVE_INNINGS.partial(feed.new_rows(balls, state, 0)),
    "batting totals": lambda balls, matches, state: feed.BATTING_TOTALS.partial(feed.new_rows(balls, state, 0)),
    "bowling totals": lambda balls, matches, state: feed.BOWLING_TOTALS.partial(feed.new_rows(balls, state, 0)),
    "wickets": lambda balls, matches, state: matchups.fall_of_wickets(balls),
}


@pytest.mark.parametrize("name", GATHERING)
def test_nothing_is_gathered_where_balls_are_read(spark, tmp_path, name):
    spark.createDataFrame([], DELIVERY_FEED_SCHEMA).write.parquet(f"{tmp_path}/balls")
    matches = spark.createDataFrame([], MATCH_SCHEMA)
    found = GATHERING[name](spark.read.parquet(f"{tmp_path}/balls"), matches, f"{tmp_path}/state")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan
    reading = plan.split("REPARTITION_BY_NUM", 1)[1].split("Scan parquet", 1)[0]
    assert "Aggregate" not in reading and "Sort" not in reading
