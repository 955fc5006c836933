"""Par scores: what a first innings usually stands at after each over."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expr import sum_long
from crease.operators.cleaning import match_seasons

SHARES = {"low_score": 0.25, "median_score": 0.5, "high_score": 0.75}


def score_counts(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(season, over, score, n): how many first innings stood at each score after each over.

    Scores are few, so these counts stay small whatever the number of matches, and
    those of several seasons or loads add up.
    """
    balls = deliveries.where("inning = 1 and over is not null").groupBy("match_id", "over").agg(sum_long("total_runs").alias("runs"))
    so_far = Window.partitionBy("match_id").orderBy("over")  # a row an over
    scores = balls.select("match_id", "over", F.sum("runs").over(so_far).alias("score"))
    return scores.join(match_seasons(matches), F.col("match_id") == F.col("id")).groupBy("season", "over", "score").agg(F.count("*").alias("n"))


def par_scores(counts: DataFrame) -> DataFrame:
    """(season, over, innings, low_score, median_score, high_score), exact, from `score_counts`; a null season covers all."""
    every = counts.where("season is not null").unionByName(counts.withColumn("season", F.lit(None).cast("int")))
    every = every.groupBy("season", "over", "score").agg(F.sum("n").alias("n"))
    group = Window.partitionBy("season", "over")
    ranked = every.select("*", F.sum("n").over(group.orderBy("score")).alias("upto"), F.sum("n").over(group).alias("innings"))
    quartile = lambda q, name: F.min(F.when(F.col("upto") >= F.col("innings") * q, F.col("score"))).alias(name)
    return ranked.groupBy("season", "over", "innings").agg(*[quartile(q, name) for name, q in SHARES.items()])


# Reference SQL (DuckDB dialect).

PAR_SCORES_SQL = """
WITH m AS (SELECT id, any_value(season) AS season FROM match_info GROUP BY id),
o AS (SELECT match_id, "over", SUM(total_runs) AS runs FROM deliveries WHERE inning = 1 AND "over" IS NOT NULL GROUP BY 1, 2),
s AS (SELECT season, "over", SUM(runs) OVER (PARTITION BY match_id ORDER BY "over") AS score FROM o JOIN m ON match_id = id),
a AS (SELECT * FROM s WHERE season IS NOT NULL UNION ALL SELECT NULL, "over", score FROM s)
SELECT season, "over", COUNT(*) AS innings, quantile_disc(score, 0.25)::BIGINT AS low_score,
       quantile_disc(score, 0.5)::BIGINT AS median_score, quantile_disc(score, 0.75)::BIGINT AS high_score
FROM a GROUP BY 1, 2
"""
