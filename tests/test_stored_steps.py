"""Jobs store what they set aside or show beside their result."""

from __future__ import annotations

from pathlib import Path

import pytest

from crease import jobs, page_jobs
from crease.session import shared_dir
from crease.sources.tables import Tables


def newest(spark, purpose: str) -> str:
    folder = Path(shared_dir(spark).removeprefix("file:"))
    return str(max(folder.glob(f"{purpose}-*"), key=lambda p: p.stat().st_mtime))


@pytest.mark.parametrize("kind", ["matches", "deliveries"])
def test_validation_stores_every_row_once(spark, sf0001, kind):
    counts = getattr(jobs, f"validate_{kind}")(spark, sf0001).collect()
    out = newest(spark, f"validated-{kind}")
    passed, failed = (spark.read.parquet(f"{out}/{part}") for part in ("passed", "quarantine"))
    assert passed.count() + failed.count() == getattr(Tables(spark, sf0001), kind).count()
    assert failed.count() <= sum(r["violations"] for r in counts) and "id" in passed.columns[0]


def test_overview_page_stores_its_other_parts(spark, sf0001):
    headline = page_jobs.overview_page(spark, sf0001).collect()
    seasons = spark.read.parquet(f"{newest(spark, 'overview-page')}/matches_per_season")
    assert seasons.agg({"matches": "sum"}).first()[0] == (headline[0]["total_matches"] if headline else None)
