"""Page jobs: each dashboard page for its default selection, as (spark, data_dir) jobs.

The overview selection is seasons 2012-2019 and the team 'Velmora Tuskers';
the batting, bowling and teams pages use the same selection. Page jobs other
than the overview headline return the whole page as (section, row JSON).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.plans import pages
from crease.session import fresh_dir
from crease.sources.tables import Tables

DEFAULT_SELECTION = pages.Selection(2012, 2019, ("Velmora Tuskers",))


def overview_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of the overview page (no row when nothing is selected); stores the page's other parts."""
    t = Tables(spark, data_dir)
    page = pages.overview_page(t.matches, t.deliveries, DEFAULT_SELECTION)
    headline, out = page.pop("headline"), fresh_dir(spark, "overview-page")
    for name, part in page.items():
        part.write.parquet(f"{out}/{name}")
    return headline


def batting_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batting page section for the default selection, as (section, row JSON)."""
    t = Tables(spark, data_dir)
    return pages.page_rows(pages.batting_page(t.matches, t.deliveries, DEFAULT_SELECTION))


def bowling_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bowling page section for the default selection, as (section, row JSON)."""
    t = Tables(spark, data_dir)
    return pages.page_rows(pages.bowling_page(t.matches, t.deliveries, DEFAULT_SELECTION))


def teams_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every teams page section for the default selection, as (section, row JSON)."""
    t = Tables(spark, data_dir)
    return pages.page_rows(pages.teams_page(t.matches, t.deliveries, DEFAULT_SELECTION))
