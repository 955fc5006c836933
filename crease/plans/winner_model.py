"""The match-winner model: train, save, reload, score, explain.

Training uses point-in-time features of decided matches (see
`crease.operators.history`), holds out an exact stratified fifth, and fits
gradient-boosted trees with Spark MLlib. Each fit is saved into its own
attempt folder under the model path and then committed (see
`crease.plans.attempts`); readers use the committed fit. A fit holds:

    model/        the fitted PipelineModel (assembler + trees)
    team_rates/   whole-history win rate per team (scoring lookup)
    pair_rates/   whole-history head-to-head rate per pair (scoring lookup)
    teams/        every team seen in decided matches
    summary/      train_rows, test_rows, accuracy_pct

Scoring joins upcoming fixtures to the two lookups (small tables; Spark's
size-checked broadcast takes them when they fit) and applies the model in
bulk, one row per fixture.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators.history import (
    FEATURE_LABELS,
    FEATURES,
    FIRST_SEASON,
    SEASON_SPAN,
    h2h_win_rates,
    labelled_matches,
    stratified_split,
    team_win_rates,
    training_features,
)
from crease.functions.expr import rnd
from crease.plans import attempts
from crease.session import shared_dir

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TreeSettings:
    """Gradient-boosted tree settings; the defaults are the production model."""

    num_trees: int = 200
    max_depth: int = 4
    learning_rate: float = 0.05
    subsample: float = 0.8
    seed: int = 42
    test_share: float = 0.2
    checkpoint_interval: int = 10
    # Tasks of each boosting step: this many, or one for every so many rows if that
    # is more. Row subsampling is seeded per partition, so the number must follow
    # from the rows alone: a fit of the same rows then gives the same model.
    partitions: int = 4
    rows_per_partition: int = 250_000


def model_exists(spark: SparkSession, path: str) -> bool:
    """True when a committed fit is saved at `path`."""
    return attempts.committed(spark, path) is not None


def saved_fit(spark: SparkSession, path: str) -> str:
    """The folder of the committed fit at `path`."""
    fit = attempts.latest_committed_path(spark, path, "fit")
    if fit is None:
        raise FileNotFoundError(f"no trained winner model at {path}")
    return fit


def saved_lookups(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(team rates, pair rates) saved with the committed fit."""
    fit = saved_fit(spark, path)
    return spark.read.parquet(f"{fit}/team_rates"), spark.read.parquet(f"{fit}/pair_rates")


def estimator(settings: TreeSettings, features: list[str] = FEATURES) -> Pipeline:
    """The model before its fit, on columns `features` and `label`."""
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    trees = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=settings.num_trees,
        maxDepth=settings.max_depth,
        stepSize=settings.learning_rate,
        subsamplingRate=settings.subsample,
        seed=settings.seed,
        checkpointInterval=settings.checkpoint_interval,
    )
    return Pipeline(stages=[assembler, trees])


def laid_out(rows: DataFrame, settings: TreeSettings) -> DataFrame:
    """`rows` (with an id) as a fit needs them: the same rows in the same order in each partition on every run.

    Row subsampling is seeded per partition, so only then is a fit reproducible.
    The lineage is cut there: a fit reads its rows many times.
    """
    partitions = max(settings.partitions, -(-rows.count() // settings.rows_per_partition))
    return rows.repartition(partitions, "id").sortWithinPartitions("id").checkpoint(eager=True)


def train_match_winner_model(spark: SparkSession, matches: DataFrame, path: str,
                             settings: TreeSettings | None = None, retrain: bool = False) -> DataFrame:
    """Fit and save the winner model at `path`, or reuse the one already there.

    With `retrain`, fit again from the present matches and commit that fit in
    place of the earlier one, which stays on disk unread.

    Returns one row: train_rows, test_rows, accuracy_pct (hold-out accuracy
    in percent, 1 decimal).
    """
    settings = settings or TreeSettings()
    shared_dir(spark)  # checkpoints of the fit go to the shared folder
    if model_exists(spark, path) and not retrain:
        return spark.read.parquet(f"{saved_fit(spark, path)}/summary")
    features = training_features(matches)
    split = stratified_split(features.select("id", "label"), settings.test_share, settings.seed)
    rows = features.join(split.select("id", "is_test"), "id")
    rows = laid_out(rows, settings)
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    model = estimator(settings).fit(train)
    attempt = attempts.new_attempt()
    step = (attempts.latest_step(spark, path) or 0) + 1
    fit = attempts.attempt_path(path, "fit", step, attempt)
    model.save(f"{fit}/model")
    team_win_rates(matches).write.parquet(f"{fit}/team_rates")
    h2h_win_rates(matches).write.parquet(f"{fit}/pair_rates")
    spark.read.parquet(f"{fit}/team_rates").select("team").write.parquet(f"{fit}/teams")
    scored = model.transform(test)
    counts = rows.agg(
        F.count_if(~F.col("is_test")).alias("train_rows"),
        F.count_if(F.col("is_test")).alias("test_rows"),
    )
    accuracy = scored.agg(
        rnd(F.avg((F.col("prediction") == F.col("label")).cast("double")) * 100.0, 1).alias("accuracy_pct")
    )
    summary = spark.range(1).select(
        counts.select(F.struct("train_rows", "test_rows")).scalar().alias("c"),
        accuracy.select("accuracy_pct").scalar().alias("accuracy_pct"),
    ).select("c.train_rows", "c.test_rows", "accuracy_pct")
    summary.coalesce(1).write.parquet(f"{fit}/summary")
    attempts.commit(spark, path, step, attempt)
    return spark.read.parquet(f"{saved_fit(spark, path)}/summary")


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    """The committed fitted pipeline saved at `path`."""
    return PipelineModel.load(f"{saved_fit(spark, path)}/model")


def scoring_features(fixtures: DataFrame, team_rates: DataFrame, pair_rates: DataFrame,
                     unknown_rate: float = 0.5) -> DataFrame:
    """Features of unplayed fixtures from whole-history lookups; nothing rounded.

    A team or pair without history gets `unknown_rate`; the pair rate is
    flipped to team1's side when team1 sorts second.
    """
    t1 = team_rates.select(F.col("team").alias("team1"), F.col("win_rate").alias("_r1"))
    t2 = team_rates.select(F.col("team").alias("team2"), F.col("win_rate").alias("_r2"))
    pr = pair_rates.select("team_lo", "team_hi", F.col("lo_win_rate").alias("_lo"))
    f = (
        fixtures.withColumns({"team_lo": F.least("team1", "team2"), "team_hi": F.greatest("team1", "team2")})
        .join(t1, "team1", "left")
        .join(t2, "team2", "left")
        .join(pr, ["team_lo", "team_hi"], "left")
    )
    r1 = F.coalesce(F.col("_r1"), F.lit(unknown_rate))
    r2 = F.coalesce(F.col("_r2"), F.lit(unknown_rate))
    lo = F.coalesce(F.col("_lo"), F.lit(unknown_rate))
    return f.select(
        "fixture_id",
        "team1",
        "team2",
        F.coalesce((F.col("toss_winner") == F.col("team1")).cast("int"), F.lit(0)).alias("toss_is_t1"),
        F.coalesce((F.lower("toss_decision") == "bat").cast("int"), F.lit(0)).alias("toss_bat"),
        ((F.col("season") - F.lit(FIRST_SEASON)) / F.lit(SEASON_SPAN)).alias("season_norm"),
        r1.alias("t1_win_rate"),
        r2.alias("t2_win_rate"),
        F.when(F.col("team1") == F.col("team_lo"), lo).otherwise(1.0 - lo).alias("h2h_win_rate"),
        (r1 - r2).alias("win_rate_diff"),
    )


def score_fixtures(spark: SparkSession, fixtures: DataFrame, path: str) -> DataFrame:
    """Each fixture's features and each side's win probability in percent."""
    model = load_model(spark, path)
    team_rates, pair_rates = saved_lookups(spark, path)
    feats = scoring_features(fixtures, team_rates, pair_rates)
    scored = model.transform(feats).withColumn("_p", vector_to_array("probability"))
    return scored.select(
        "fixture_id", "team1", "team2", *FEATURES,
        rnd(F.col("_p")[1] * 100.0, 1).alias("team1_win_pct"),
        rnd(F.col("_p")[0] * 100.0, 1).alias("team2_win_pct"),
    )


def retrain_and_compare(spark: SparkSession, matches: DataFrame, fixtures: DataFrame, path: str, before: DataFrame,
                        settings: TreeSettings | None = None) -> DataFrame:
    """Fit the model at `path` anew on `matches`; how each fixture's forecast moves from `before`.

    `before` holds the earlier forecasts (fixture_id, team1_win_pct). The new
    hold-out accuracy is logged, and saved with the fit.
    """
    summary = train_match_winner_model(spark, matches, path, settings, retrain=True).first()
    log.info("winner model fitted on %s matches: %s %% right of %s held out", *(summary[c] for c in ("train_rows", "accuracy_pct", "test_rows")))
    old = before.select("fixture_id", F.col("team1_win_pct").alias("old_team1_win_pct"))
    return score_fixtures(spark, fixtures, path).join(old, "fixture_id").select(
        "fixture_id", "t1_win_rate", "t2_win_rate", "h2h_win_rate", "old_team1_win_pct", F.col("team1_win_pct").alias("new_team1_win_pct")
    )


def win_probability_bands(scored: DataFrame, low: float = 40.0, high: float = 60.0) -> DataFrame:
    """Gauge view: two rows per fixture with distance from 50 and a band."""
    sides = scored.select(
        "fixture_id",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("side"), F.col("team1").alias("team"), F.col("team1_win_pct").alias("win_pct")),
                F.struct(F.lit(2).alias("side"), F.col("team2").alias("team"), F.col("team2_win_pct").alias("win_pct")),
            )
        ),
    )
    p = F.col("win_pct")
    return sides.select(
        "fixture_id", "side", "team", "win_pct",
        (p - 50.0).alias("delta"),
        (p > 50.0).alias("favoured"),
        F.when(p.between(0.0, low), F.lit("low")).when(p.between(high, 100.0), F.lit("high")).otherwise(F.lit("even")).alias("band"),
    )


def feature_importance(spark: SparkSession, path: str) -> DataFrame:
    """Relative importance of each feature, with display labels, smallest first."""
    model = load_model(spark, path)
    trees = model.stages[-1]
    names = model.stages[0].getInputCols()
    weights = trees.featureImportances.toArray().tolist()
    df = spark.createDataFrame(list(zip(names, [float(w) for w in weights])), "feature string, importance double")
    labels = F.create_map(*[x for k, v in FEATURE_LABELS.items() for x in (F.lit(k), F.lit(v))])
    ranked = df.select(
        "feature",
        F.coalesce(F.try_element_at(labels, F.col("feature")), F.col("feature")).alias("label"),
        "importance",
    )
    return ranked.withColumn("rank", F.row_number().over(Window.orderBy("importance", "feature")))


def calibrated(known: DataFrame, rows: DataFrame) -> DataFrame:
    """`rows` (model_pct) with calibrated_pct: the chances corrected to how often sides of `known` really won.

    The correction never falls as the model's chance rises (isotonic regression).
    `known` (model_pct, label) without rows leaves the chances as they are.
    """
    if known.isEmpty():
        return rows.withColumn("calibrated_pct", F.col("model_pct"))
    shares = known.select("model_pct", (F.col("label") * 100.0).alias("share"))
    fit = IsotonicRegression(featuresCol="model_pct", labelCol="share", predictionCol="calibrated_pct").fit(shares)
    return fit.transform(rows)


def backtest_winner_model(spark: SparkSession, matches: DataFrame, out_dir: str, fit_until: int = 2019, calibrate_until: int = 2021,
                          settings: TreeSettings | None = None) -> DataFrame:
    """(id, part, label, model_pct, calibrated_pct): forecasts of later matches by a model that never saw them.

    The model learns from seasons up to `fit_until`, its correction from those up to
    `calibrate_until`, and the rest checks both. Writes `<out_dir>/forecasts`,
    `<out_dir>/shares` (forecast against observed share of wins on the check
    matches, by tenth of the forecast) and `<out_dir>/errors` (mean squared error
    there, before and after the correction).
    """
    settings = settings or TreeSettings()
    shared_dir(spark)  # checkpoints of the fit go to the shared folder
    season = F.col("season")
    part = F.when(season <= fit_until, "fit").when(season <= calibrate_until, "calibrate").otherwise("check")
    parts = labelled_matches(matches).select("id", part.alias("part"))
    rows = training_features(matches).join(parts, "id").checkpoint(eager=True)
    later = rows.where("part <> 'fit'")
    model = estimator(settings).fit(laid_out(rows.where("part = 'fit'"), settings))
    chance = vector_to_array("probability")[1] * 100.0
    scored = model.transform(later).select("id", "part", "label", chance.alias("model_pct")).checkpoint(eager=True)
    calibrated(scored.where("part = 'calibrate'"), scored).write.parquet(f"{out_dir}/forecasts")
    forecasts = spark.read.parquet(f"{out_dir}/forecasts")
    check, won = forecasts.where("part = 'check'"), F.col("label") * 100.0
    shares = check.groupBy(F.least(F.floor(F.col("calibrated_pct") / 10), F.lit(9)).alias("tenth")).agg(
        F.count("*").alias("matches"), F.avg("model_pct").alias("model_pct"), F.avg("calibrated_pct").alias("calibrated_pct"), F.avg(won).alias("won_pct")
    )
    shares.write.parquet(f"{out_dir}/shares")
    error = lambda c: F.avg(F.pow((F.col(c) - won) / 100, F.lit(2))).alias(c.replace("pct", "error"))
    check.agg(error("model_pct"), error("calibrated_pct")).write.parquet(f"{out_dir}/errors")
    return forecasts
