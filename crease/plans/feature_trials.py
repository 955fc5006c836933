"""Would more features help the winner model? Fit it without and with them, and compare."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.history import FEATURES, stratified_split, training_features
from crease.plans.winner_model import TreeSettings, estimator, laid_out
from crease.session import shared_dir

# What the trees see in place of a missing figure: below every real one, so they can tell it apart.
MISSING = -1.0


def compare_features(spark: SparkSession, matches: DataFrame, extra: DataFrame, out_dir: str,
                     settings: TreeSettings | None = None) -> DataFrame:
    """(id, label, is_test, the features of `extra`, base_win_pct, extended_win_pct) of every decided match.

    `extra` has one row per decided match: id and further features, null where
    unknown. Both models learn from the same matches, those not held out; the base
    one is the winner model as it is trained for use. Writes `<out_dir>/forecasts` and
    `<out_dir>/accuracy`: percent right of the held-out matches, for both.
    """
    settings = settings or TreeSettings()
    shared_dir(spark)  # checkpoints of the fits go to the shared folder
    added = [c for c in extra.columns if c != "id"]
    filled = {c: f"{c}_filled" for c in added}
    base = training_features(matches)
    split = stratified_split(base.select("id", "label"), settings.test_share, settings.seed).select("id", "is_test")
    rows = base.join(split, "id").join(extra, "id").withColumns({f: F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c, f in filled.items()})
    rows = laid_out(rows, settings)
    forecasts = rows
    for name, features in (("base", FEATURES), ("extended", [*FEATURES, *filled.values()])):
        model = estimator(settings, features).fit(rows.where("not is_test"))
        scored = model.transform(forecasts).withColumn(f"{name}_win_pct", vector_to_array("probability")[1] * 100.0)
        forecasts = scored.drop("features", "rawPrediction", "probability", "prediction")
    forecasts.select("id", "label", "is_test", *added, "base_win_pct", "extended_win_pct").write.parquet(f"{out_dir}/forecasts")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    right = lambda c: (F.avg(((F.col(c) > 50) == (F.col("label") == 1)).cast("double")) * 100).alias(c.replace("win", "accuracy"))
    forecasts.where("is_test").agg(F.count("*").alias("matches"), right("base_win_pct"), right("extended_win_pct")).write.parquet(f"{out_dir}/accuracy")
    return forecasts
