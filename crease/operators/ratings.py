"""Team ratings that count how strong the opponents were (Bradley-Terry)."""

from __future__ import annotations

from math import exp

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.history import labelled_matches


def team_strength(matches: DataFrame) -> DataFrame:
    """(team, played, wins, rating) of every team with a decided match against another.

    A team beats another with chance own rating / sum of both ratings. Each team
    also wins once and loses once against an imaginary team rated 1, so ratings
    stay finite without wins or losses, and only one set of ratings is most likely.

    With ratings as exponentials that is a logistic regression of the result on
    who played. Matches are added up by pair first, so the fit reads one row for
    each pair and side, however many matches they played.
    """
    met = labelled_matches(matches).where("team1 <> team2").select("team1", "team2", F.col("label").cast("double").alias("won"))
    # Every match from both sides: the two weights that a team gets are then opposite.
    pairs = met.unionByName(met.select(F.col("team2").alias("team1"), F.col("team1").alias("team2"), (1 - F.col("won")).alias("won")))
    pairs = pairs.groupBy("team1", "team2", "won").agg(F.count("*").cast("double").alias("n")).checkpoint()
    table = pairs.groupBy("team1").agg(F.sum("n").cast("long").alias("played"), F.sum(F.col("n") * F.col("won")).cast("long").alias("wins"))
    if pairs.isEmpty():
        return table.select(F.col("team1").alias("team"), "played", "wins", F.lit(1.0).alias("rating"))
    teams = table.select("team1")
    results = F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("won")
    nobody = F.lit(None).cast("string")
    imaginary = teams.select("team1", nobody.alias("team2"), results).unionByName(teams.select(nobody.alias("team1"), F.col("team1").alias("team2"), results))
    rows = pairs.unionByName(imaginary.withColumn("n", F.lit(1.0)))
    # Nobody gets the last number, which the encoder drops: a row without any mark.
    first = StringIndexer(inputCol="team1", outputCol="i1", handleInvalid="keep", stringOrderType="alphabetAsc").fit(teams)
    second = StringIndexer(inputCol="team2", outputCol="i2", handleInvalid="keep", stringOrderType="alphabetAsc").fit(teams.select(F.col("team1").alias("team2")))
    numbered = second.transform(first.transform(rows))
    marks = OneHotEncoder(inputCols=["i1", "i2"], outputCols=["v1", "v2"], dropLast=True).fit(numbered).transform(numbered)
    marks = VectorAssembler(inputCols=["v1", "v2"], outputCol="features").transform(marks).select("features", "won", "n")
    fit = LogisticRegression(labelCol="won", weightCol="n", fitIntercept=False, standardization=False, maxIter=1000, tol=1e-14).fit(marks)
    weights = fit.coefficients.toArray().tolist()  # two for each team
    ratings = [(team, exp((a - b) / 2)) for team, a, b in zip(first.labels, weights, weights[len(first.labels):])]
    rated = matches.sparkSession.createDataFrame(ratings, "team1 string, rating double")
    return table.join(rated, "team1").select(F.col("team1").alias("team"), "played", "wins", "rating")
