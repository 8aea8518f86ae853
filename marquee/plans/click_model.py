"""How likely a user is to click a shown movie, learned from served lists and feedback."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.engagement import with_clicked

FEATURES = ["top", "unresolved", "movie_lift", "user_lift"]
FIT_DAYS = 21  # the newest days of the known impressions, on which the model is fitted; older ones give the rates
PRIOR = 200.0  # impressions at the average rate that every movie and user starts with
LEAST = 1e-6


def _lift(rows: DataFrame, key: str, name: str) -> DataFrame:
    """By how much a movie or user is clicked more often than the average, as a logarithm shrunk towards 0."""
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("shown"), F.count_if("clicked").alias("clicks"))
    mean = F.broadcast(rows.agg(((F.count_if("clicked") + 1) / (F.count(F.lit(1)) + 2)).alias("mean")))
    return counts.crossJoin(mean).select(  # one row
        key, F.log((F.col("clicks") + PRIOR * F.col("mean")) / ((F.col("shown") + PRIOR) * F.col("mean"))).alias(name))


def _featured(rows: DataFrame, known: DataFrame, titles: DataFrame) -> DataFrame:
    """``rows`` with the features that the ``known`` impressions and the catalog's ``titles`` give.

    Feedback names a movie by its title, so one that another movie's title
    stands for is never seen clicked.
    """
    resolved = titles.select("movie_id", F.lit(0.0).alias("unresolved")).distinct()
    joined = rows.join(resolved, "movie_id", "left").fillna(1.0, "unresolved")
    for key, name in (("movie_id", "movie_lift"), ("user_id", "user_lift")):
        joined = joined.join(_lift(known, key, name), key, "left").fillna(0.0, name)
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        joined.withColumn("top", 1.0 / F.greatest(F.col("rank"), F.lit(1))))


def fit_click_model(served: DataFrame, feedback: DataFrame, titles: DataFrame, until: Column) -> tuple[LogisticRegressionModel, DataFrame]:
    """A model of what was known at ``until``, and the impressions known then with ``clicked``.

    ``served`` holds one row per shown movie, ``feedback`` accepted feedback
    with movie ids and received_at.  Lists of the last day are left out of the
    fit, as their clicks may still come.
    """
    known = with_clicked(served.filter(F.col("shown_at") < until), feedback.filter(F.col("received_at") < until)).persist()
    since, settled = until - F.make_dt_interval(F.lit(FIT_DAYS)), until - F.make_dt_interval(F.lit(1))
    rows = _featured(known.filter((F.col("shown_at") >= since) & (F.col("shown_at") < settled)),
                     known.filter(F.col("shown_at") < since), titles)
    model = LogisticRegression(labelCol="label", regParam=1e-5, maxIter=50).fit(rows.withColumn("label", F.col("clicked").cast("double")))
    return model, known


def click_probabilities(model: LogisticRegressionModel, rows: DataFrame, known: DataFrame, titles: DataFrame) -> DataFrame:
    """``rows`` with ``probability``, strictly between 0 and 1, by what the ``known`` impressions say."""
    scored = model.transform(_featured(rows, known, titles).drop("probability"))
    likely = vector_to_array("probability")[1]
    return scored.select(*rows.columns, F.least(F.greatest(likely, F.lit(LEAST)), F.lit(1 - LEAST)).alias("probability"))
