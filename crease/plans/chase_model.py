"""How likely is the chasing side to reach its target? Learnt from where earlier chases stood after each over."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expr import count_when, is_legal, non_empty
from crease.functions.parts import dealt
from crease.operators.cleaning import match_seasons
from crease.session import fresh_dir

BALLS = 120  # legal balls of a full innings
WICKETS = 10


def chase_states(matches: DataFrame, deliveries: DataFrame, test_from: int = 2022) -> DataFrame:
    """(match_id, over, needed, balls_left, wickets, chase_won, is_test): every chase after each of its overs.

    Repeated rows count once. Balls without an over count towards the target and the
    result only. Matches of seasons from `test_from` on are marked as test. The balls
    are dealt out by match once; all that follows works within a match.
    """
    balls = dealt(deliveries.where("inning in (1, 2)"), "match_id").dropDuplicates()
    second = F.col("inning") == 2
    overs = balls.groupBy("match_id", "over").agg(
        F.sum(F.when(~second, F.col("total_runs"))).alias("first_runs"),
        F.sum(F.when(second, F.col("total_runs"))).alias("runs"),
        count_when(second & is_legal()).alias("legal"),
        count_when(second & non_empty("player_dismissed")).alias("out"),
    )
    match = Window.partitionBy("match_id")
    so_far = match.orderBy("over")  # a row an over
    upto = lambda c: F.sum(F.when(F.col("over").isNotNull(), F.col(c))).over(so_far)
    target = F.sum("first_runs").over(match) + 1
    states = overs.select(
        "match_id", "over", "runs",
        (target - upto("runs")).alias("needed"),
        F.greatest(F.lit(BALLS) - upto("legal"), F.lit(0)).cast("int").alias("balls_left"),
        upto("out").alias("wickets"),
        (F.sum("runs").over(match) >= target).cast("int").alias("chase_won"),
    ).where("over is not null and runs is not null and needed is not null")
    seasons = match_seasons(matches).select(F.col("id").alias("match_id"), (F.col("season") >= test_from).alias("is_test"))
    return states.join(seasons, "match_id").select("match_id", "over", "needed", "balls_left", "wickets", "chase_won", "is_test")


def _pressure(states: DataFrame) -> DataFrame:
    """`states` with the features of the model: the runs still needed, set against the balls and wickets left."""
    balls = F.greatest(F.col("balls_left"), F.lit(1)).cast("double")
    wickets = F.greatest(F.lit(WICKETS) - F.col("wickets"), F.lit(0)).cast("double")
    return states.withColumns({
        "_rate": F.least(F.col("needed") / balls, F.lit(6.0)),  # no ball brings more than a six, as a rule
        "_spread": F.col("needed") / F.sqrt(balls),
        "_balls": F.sqrt(balls),
        "_wickets": wickets,
        "_depth": wickets / F.sqrt(balls),
    })


FEATURES = ["_rate", "_spread", "_balls", "_wickets", "_depth"]


def chase_win_chances(states: DataFrame) -> DataFrame:
    """`states` with win_pct, the chance in percent that the chase is won.

    Learns from the states that are not marked as test; without any, every open chase
    stands at 50. A chase that needs no more runs stands at 100.
    """
    rows = _pressure(states).checkpoint()
    known = rows.where("not is_test and needed > 0")
    if known.isEmpty():
        chance = rows.withColumn("_p", F.lit(50.0))
    else:
        fit = LogisticRegression(featuresCol="_features", labelCol="chase_won", regParam=1e-3, probabilityCol="_chances", rawPredictionCol="_raw", predictionCol="_guess")
        # A fresh fit holds on to its session, which cannot be sent to tasks once it has observed a metric. A saved one does not.
        folder = fresh_dir(states.sparkSession, "chase-model")
        Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="_features"), fit]).fit(known).save(folder)
        model = PipelineModel.load(folder)
        # With one outcome only in the known chases, the model has one class or two; a chance of winning is its last.
        chance = model.transform(rows).withColumn("_p", F.element_at(vector_to_array("_chances"), -1) * 100.0)
    return chance.select(*states.columns, F.when(F.col("needed") <= 0, 100.0).otherwise(F.col("_p")).alias("win_pct"))


# Reference SQL (DuckDB dialect).

CHASE_STATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries WHERE inning IN (1, 2)),
t AS (
  SELECT match_id, SUM(total_runs) FILTER (inning = 1) + 1 AS target, SUM(total_runs) FILTER (inning = 2) AS final
  FROM d GROUP BY match_id HAVING COUNT(*) FILTER (inning = 1) > 0
),
o AS (SELECT DISTINCT match_id, "over" FROM d WHERE inning = 2 AND "over" IS NOT NULL),
m AS (SELECT id, any_value(season) AS season FROM match_info GROUP BY id)
SELECT o.match_id, o."over", (any_value(target) - SUM(total_runs))::BIGINT AS needed,
       greatest(120 - COUNT(*) FILTER (wide_runs = 0 AND noball_runs = 0), 0)::INT AS balls_left,
       COUNT(*) FILTER (player_dismissed <> '') AS wickets,
       (any_value(final) >= any_value(target))::INT AS chase_won, any_value(season) >= 2022 AS is_test
FROM o JOIN t USING (match_id) JOIN m ON m.id = o.match_id
JOIN d ON d.match_id = o.match_id AND d.inning = 2 AND d."over" <= o."over"
GROUP BY o.match_id, o."over"
"""
