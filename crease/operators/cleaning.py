"""Cleaning as the dashboard applies it, and the per-match lookups.

Cleaning never trims or re-cases text: names compare exactly everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.expr import NO_RESULT

DISMISSAL_TEXT_COLUMNS = ["player_dismissed", "dismissal_kind", "fielder"]
MARGIN_COLUMNS = ["win_by_runs", "win_by_wickets"]


def clean_matches(matches: DataFrame) -> DataFrame:
    """NULL winner becomes 'No Result'; NULL or absent margins become 0."""
    df = matches
    for c in MARGIN_COLUMNS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(0))
    if "winner" not in df.columns:
        df = df.withColumn("winner", F.lit(None).cast("string"))
    return df.withColumns(
        {
            "winner": F.coalesce(F.col("winner"), F.lit(NO_RESULT)),
            "win_by_runs": F.coalesce(F.col("win_by_runs").cast("int"), F.lit(0)),
            "win_by_wickets": F.coalesce(F.col("win_by_wickets").cast("int"), F.lit(0)),
        }
    )


def clean_deliveries(deliveries: DataFrame) -> DataFrame:
    """NULL dismissal text (player, kind, fielder) becomes the empty string.

    A table keyed by `id` is renamed to `match_id` only when `match_id` is
    absent, so both names never collide.
    """
    df = deliveries
    if "match_id" not in df.columns and "id" in df.columns:
        df = df.withColumnRenamed("id", "match_id")
    fills = {}
    for c in DISMISSAL_TEXT_COLUMNS:
        fills[c] = F.coalesce(F.col(c), F.lit("")) if c in df.columns else F.lit("")
    return df.withColumns(fills)


def match_seasons(matches: DataFrame) -> DataFrame:
    """(id, season), one row per match id.

    Rows repeating an id are copies, so any one of them gives the season. The
    aggregate is partial before its shuffle, so repeats cost nothing extra.
    """
    return matches.where(F.col("id").isNotNull()).groupBy("id").agg(F.first("season").alias("season"))


def distinct_matches(matches: DataFrame) -> DataFrame:
    """One row per match id (repeated rows of an id are copies)."""
    return matches.where(F.col("id").isNotNull()).dropDuplicates(["id"])


def with_season(deliveries: DataFrame, matches: DataFrame) -> DataFrame:
    """Each delivery with its match's season; NULL when the match has no row.

    A left join on match_id against one row per match, so a delivery is never
    multiplied by repeated match rows.
    """
    seasons = match_seasons(matches).withColumnRenamed("id", "match_id")
    return deliveries.join(seasons, "match_id", "left")
