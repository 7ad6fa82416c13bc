"""Learned products: bad-rating risk, component suggestion and ticket volume forecast.

The classifiers are Spark ML pipelines, trained and scored on the executors;
rows are split into training and held-out sets by a hash of the ticket id, so
the split is the same in every run and on any partitioning. Each function
returns the held-out rows with the model's output, which is what a data team
reviews before a model is used, and which the tests score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (IDF, HashingTF, Imputer, IndexToString, OneHotEncoder,
                                RegexTokenizer, StringIndexer, VectorAssembler)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One ticket in HELD_OUT_BUCKETS is held out for evaluation.
HELD_OUT_BUCKETS = 5
CATEGORICAL = ["type", "priority", "component_group"]
NUMERIC = ["ttfr_hours", "ttr_hours", "time_spent", "reopens", "replies"]
TEXT_FEATURES = 1 << 18
# Words are runs of letters, their marks and digits of any script.
NO_WORD = r"[^\p{L}\p{M}\p{N}]+"
FORECAST_DAYS = 28
# The days that say how busy a support type is at present.
RECENT_DAYS = 28


def held_out(ticket_id: Column) -> Column:
    return F.pmod(F.xxhash64(ticket_id), F.lit(HELD_OUT_BUCKETS)) == 0


def bad_csat_examples(csat: DataFrame, ticket_df: DataFrame, metric: DataFrame) -> DataFrame:
    """One row per rated ticket with a good or bad score: label 1 for bad, and its features.

    Tied ticket versions are folded into one feature row per ticket (largest
    numeric value, smallest category) so that each rating counts once.
    """
    labels = (csat.filter(F.col("score").isin("good", "bad"))
              .groupBy("id").agg(F.max("bad").cast("double").alias("label")))
    m = metric.groupBy(F.col("ticket_id").alias("id")).agg(
        F.max("reopens").alias("reopens"), F.max("replies").alias("replies"))
    feats = ticket_df.groupBy("id").agg(
        *[F.min(c).alias(c) for c in CATEGORICAL],
        *[F.max(F.col(c).cast("double")).alias(c) for c in NUMERIC if c not in ("reopens", "replies")])
    rows = labels.join(feats, "id").join(m, "id", "left")
    # Category names must be non-empty: NULL and '' become labels of their own.
    return rows.select("id", "label", *[F.when(F.col(c).isNull(), F.lit("<none>"))
                                        .when(F.col(c) == F.lit(""), F.lit("<blank>"))
                                        .otherwise(F.col(c)).alias(c) for c in CATEGORICAL],
                       *[F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(c)
                         for c in NUMERIC])


def bad_csat_model(csat: DataFrame, ticket_df: DataFrame, metric: DataFrame) -> DataFrame:
    """Logistic regression of bad vs good; held-out tickets with their predicted probability of bad."""
    examples = bad_csat_examples(csat, ticket_df, metric)
    train = examples.filter(~held_out(F.col("id")))
    test = examples.filter(held_out(F.col("id")))
    stages = [StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                            handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"),
              Imputer(inputCols=NUMERIC, outputCols=[f"{c}_f" for c in NUMERIC], strategy="mean"),
              VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + [f"{c}_f" for c in NUMERIC],
                              outputCol="features"),
              LogisticRegression(labelCol="label", regParam=0.01, maxIter=50)]
    fitted = Pipeline(stages=stages).fit(train)
    # Score with the fitted weights as plain column expressions rather than the
    # model's own transform: the model keeps a training summary that refers to
    # the session, which cannot be shipped to the executors.
    regression = fitted.stages[-1]
    weights = F.array(*[F.lit(float(w)) for w in regression.coefficients.toArray()])
    margin = F.aggregate(F.zip_with(vector_to_array("features"), weights, lambda x, w: x * w),
                         F.lit(float(regression.intercept)), lambda acc, v: acc + v)
    p_bad = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    scored = PipelineModel(fitted.stages[:-1]).transform(test)
    return scored.select("id", "label", p_bad.alias("p_bad"),
                         F.when(p_bad > F.lit(regression.getThreshold()), 1.0).otherwise(0.0)
                         .alias("prediction"))


def component_examples(latest: DataFrame, component: DataFrame) -> DataFrame:
    """Whole subject and description text of every ticket, and its component where exactly one is known."""
    one = (component.groupBy("ticket_id").agg(F.count_distinct("component").alias("_n"),
                                              F.min("component").alias("component"))
           .filter(F.col("_n") == 1).drop("_n"))
    text = latest.groupBy(F.col("id").alias("ticket_id")).agg(
        F.concat_ws(" ", F.min(F.coalesce("subject", F.lit(""))),
                    F.min(F.coalesce("description", F.lit("")))).alias("text"))
    return text.join(one, "ticket_id", "left")


def component_classifier(latest: DataFrame, component: DataFrame) -> DataFrame:
    """Multinomial naive Bayes over hashed TF-IDF words.

    Suggests a component for every ticket without a single known one (``component`` NULL) and,
    to judge the model by, for the held-out tickets with one.
    """
    examples = component_examples(latest, component)
    learnt = F.col("component").isNotNull() & ~held_out(F.col("ticket_id"))
    train, test = examples.filter(learnt), examples.filter(~learnt)
    indexer = StringIndexer(inputCol="component", outputCol="label", handleInvalid="keep").fit(train)
    stages = [indexer,
              RegexTokenizer(inputCol="text", outputCol="words", pattern=NO_WORD, toLowercase=True),
              HashingTF(inputCol="words", outputCol="tf", numFeatures=TEXT_FEATURES),
              IDF(inputCol="tf", outputCol="features"),
              NaiveBayes(labelCol="label", featuresCol="features", modelType="multinomial",
                         smoothing=1.0),
              IndexToString(inputCol="prediction", outputCol="suggested_component",
                            labels=indexer.labels)]
    model = Pipeline(stages=stages).fit(train)
    return model.transform(test).select("ticket_id", "component", "suggested_component")


def daily_new_tickets(ticket_df: DataFrame, until: dt.date) -> DataFrame:
    """New tickets per support type and UTC day before ``until``, with zero-filled days."""
    firsts = ticket_df.groupBy("id", "type").agg(F.to_date(F.min("created_at")).alias("date"))
    counts = (firsts.filter(F.col("date") < F.lit(until))
              .groupBy("type", "date").agg(F.count(F.lit(1)).alias("tickets")))
    span = counts.groupBy("type").agg(F.min("date").alias("lo"))
    days = span.select("type", F.explode(F.sequence("lo", F.date_sub(F.lit(until), 1))).alias("date"))
    return days.join(counts, ["type", "date"], "left").select(
        "type", "date", F.coalesce("tickets", F.lit(0)).cast("bigint").alias("tickets"))


def ticket_volume_forecast(ticket_df: DataFrame, as_of: dt.date, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Daily new tickets per support type for ``horizon`` days from ``as_of``.

    Each weekday's mean over the type's whole history, scaled by how the daily mean of the last
    RECENT_DAYS compares with that of the whole history. Only days since the type's first
    ticket count, so a new type is forecast at its own level.
    """
    daily = daily_new_tickets(ticket_df, as_of)
    recent = F.when(F.col("date") >= F.date_sub(F.lit(as_of), RECENT_DAYS), F.col("tickets"))
    level = daily.groupBy("type").agg(F.avg("tickets").alias("mean"), F.avg(recent).alias("recent"))
    weekday = daily.groupBy("type", F.dayofweek("date").alias("dow")).agg(F.avg("tickets").alias("usual"))
    days = F.sequence(F.lit(as_of), F.date_add(F.lit(as_of), horizon - 1))
    future = (level.select("*", F.posexplode(days).alias("ahead", "date"))
              .withColumn("dow", F.dayofweek("date")).join(weekday, ["type", "dow"], "left"))
    return future.select("type", "date", (F.coalesce("usual", "mean") * F.col("recent") / F.col("mean")).alias("forecast"),
                         (F.col("ahead") + 1).alias("horizon_day"))
