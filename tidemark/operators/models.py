"""Behavioural models on Spark ML: customer segments and propensity scores.

Features are per-user aggregates computed with DataFrame expressions; training
and scoring use Spark ML estimators, so both run distributed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import clean_event_type
from tidemark.functions.time import MICROS_PER_DAY, utc_midnight
from tidemark.session import stored

SEGMENT_FEATURES = ["log_events", "log_sessions", "log_purchases", "log_cart_adds",
                    "log_duration_s", "recency_days", "tenure_days", "active_days"]


def _count_where(cond: Column) -> Column:
    return F.count_if(cond).cast("double")


def engagement_features(deduped: DataFrame, sessions: DataFrame, customers: DataFrame,
                        as_of: dt.date) -> DataFrame:
    """Per customer id: log-scaled activity totals, recency and tenure in days."""
    t = clean_event_type(F.col("event_type"))
    midnight = utc_midnight(as_of)
    per_user = (deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
                              & (F.col("event_time") < midnight))
                .groupBy(F.col("user_id").cast("string").alias("customer_id"))
                .agg(F.count(F.lit(1)).cast("double").alias("events"),
                     _count_where(t == "purchase").alias("purchases"),
                     _count_where(t == "add_to_cart").alias("cart_adds"),
                     (F.coalesce(F.sum("duration_ms"), F.lit(0)) / 1000.0).alias("duration_s"),
                     F.max("event_time").alias("last_event"),
                     F.count_distinct(F.to_date("event_time")).cast("double").alias("active_days")))
    per_sessions = (sessions.where(F.col("session_start") < midnight)
                    .groupBy(F.col("user_id").cast("string").alias("customer_id"))
                    .agg(F.count(F.lit(1)).cast("double").alias("sessions")))
    base = customers.groupBy("customer_id").agg(F.min("signup_date").alias("signup_date"))
    joined = base.join(per_user, "customer_id", "left").join(per_sessions, "customer_id", "left")
    recency = (F.unix_micros(midnight) - F.unix_micros("last_event")) / F.lit(MICROS_PER_DAY)
    return joined.select(
        "customer_id",
        F.log1p(F.coalesce("events", F.lit(0.0))).alias("log_events"),
        F.log1p(F.coalesce("sessions", F.lit(0.0))).alias("log_sessions"),
        F.log1p(F.coalesce("purchases", F.lit(0.0))).alias("log_purchases"),
        F.log1p(F.coalesce("cart_adds", F.lit(0.0))).alias("log_cart_adds"),
        F.log1p(F.greatest(F.coalesce("duration_s", F.lit(0.0)), F.lit(0.0))).alias("log_duration_s"),
        F.coalesce(F.least(recency, F.lit(365.0)), F.lit(365.0)).alias("recency_days"),
        F.coalesce(F.datediff(F.lit(as_of), "signup_date").cast("double"), F.lit(0.0))
        .alias("tenure_days"),
        F.coalesce("active_days", F.lit(0.0)).alias("active_days"))


def segment_customers(features: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """K-means segments on standardised engagement features.

    Returns ``customer_id, segment`` plus the features used.
    """
    features = stored(features, "segment-features")  # read by every fitting pass
    assembler = VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="__raw")
    scaler = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="__features", predictionCol="segment", maxIter=50)
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(features)
    scored = model.transform(features)
    return scored.select("customer_id", F.col("segment").cast("int").alias("segment"),
                         *SEGMENT_FEATURES)


# -- propensity -------------------------------------------------------------

PROPENSITY_FEATURES = ["recency_days", "tenure_days", "log_events_7d", "log_events_30d",
                       "log_events_90d", "log_events_all", "active_days_30d", "active_days_90d",
                       "log_purchases_90d", "log_cart_adds_30d", "log_checkouts_30d",
                       "log_duration_30d", "log_sessions_proxy_30d"]


def user_history_features(deduped: DataFrame, cutoff: dt.date, users: DataFrame) -> DataFrame:
    """Features of each user in ``users`` from events strictly before the cutoff midnight."""
    m = utc_midnight(cutoff)
    t = clean_event_type(F.col("event_type"))
    age_days = (F.unix_micros(m) - F.unix_micros("event_time")) / F.lit(MICROS_PER_DAY)

    def within(days: int) -> Column:
        return age_days <= days

    past = deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
                         & (F.col("event_time") < m))
    day = F.to_date("event_time")
    hour = F.date_trunc("hour", "event_time")
    per_user = past.groupBy("user_id").agg(
        F.min(age_days).alias("recency_days"),
        F.max(age_days).alias("tenure_days"),
        F.log1p(_count_where(within(7))).alias("log_events_7d"),
        F.log1p(_count_where(within(30))).alias("log_events_30d"),
        F.log1p(_count_where(within(90))).alias("log_events_90d"),
        F.log1p(F.count(F.lit(1)).cast("double")).alias("log_events_all"),
        F.count_distinct(F.when(within(30), day)).cast("double").alias("active_days_30d"),
        F.count_distinct(F.when(within(90), day)).cast("double").alias("active_days_90d"),
        F.log1p(_count_where(within(90) & (t == "purchase"))).alias("log_purchases_90d"),
        F.log1p(_count_where(within(30) & (t == "add_to_cart"))).alias("log_cart_adds_30d"),
        F.log1p(_count_where(within(30) & (t == "checkout_start"))).alias("log_checkouts_30d"),
        F.log1p(F.coalesce(F.sum(F.when(within(30), F.greatest(F.col("duration_ms"), F.lit(0)))),
                           F.lit(0)).cast("double") / 1000.0).alias("log_duration_30d"),
        F.log1p(F.count_distinct(F.when(within(30), hour)).cast("double"))
        .alias("log_sessions_proxy_30d"))
    return users.join(per_user, "user_id", "left").na.fill(0.0, PROPENSITY_FEATURES)


def in_training(user_id: Column, fraction: float = 0.7, seed: int = 11) -> Column:
    """Whether a model may learn from a user: a hash of the id, whatever the partitioning."""
    return F.pmod(F.xxhash64(user_id, F.lit(seed)), F.lit(1000)) < F.lit(int(fraction * 1000))


def fit_and_score(labelled: DataFrame, score_name: str) -> DataFrame:
    """Logistic regression on standardised features, trained on the users of
    :func:`in_training`; every user is scored with P(label = 1).

    With a single label class in the training users there is nothing to learn,
    and every user gets that class's share as score.
    """
    # One row per user, stored because every fitting pass reads it.
    labelled = stored(labelled, "propensity-features")
    train = labelled.where(in_training(F.col("user_id")))
    classes = train.agg(F.count_distinct("label").alias("k"), F.avg("label").alias("rate")).first()
    if (classes["k"] or 0) < 2:
        return labelled.select("user_id", F.lit(float(classes["rate"] or 0.0)).alias(score_name))
    assembler = VectorAssembler(inputCols=PROPENSITY_FEATURES, outputCol="__raw")
    scaler = StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="__features", labelCol="label", maxIter=100,
                            regParam=0.01, probabilityCol="__prob")
    model = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    scored = model.transform(labelled)
    return scored.select("user_id", vector_to_array("__prob")[1].alias(score_name))


def churn_labels(deduped: DataFrame, cutoff: dt.date, horizon_days: int = 30) -> DataFrame:
    """Users active before the cutoff; label 1 when inactive for the next ``horizon_days``."""
    m = utc_midnight(cutoff)
    end = utc_midnight(cutoff + dt.timedelta(days=horizon_days))
    scoped = deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    users = scoped.where(F.col("event_time") < m).select("user_id").distinct()
    active_after = (scoped.where((F.col("event_time") >= m) & (F.col("event_time") < end))
                    .select("user_id").distinct().withColumn("__seen", F.lit(True)))
    return (users.join(active_after, "user_id", "left")
            .select("user_id", F.when(F.col("__seen"), 0.0).otherwise(1.0).alias("label")))


def purchase_labels(deduped: DataFrame, cutoff: dt.date, lookback_days: int = 90,
                    horizon_days: int = 14) -> DataFrame:
    """Users active in the lookback; label 1 when they purchase within ``horizon_days``."""
    m = utc_midnight(cutoff)
    start = utc_midnight(cutoff - dt.timedelta(days=lookback_days))
    end = utc_midnight(cutoff + dt.timedelta(days=horizon_days))
    scoped = deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    users = (scoped.where((F.col("event_time") >= start) & (F.col("event_time") < m))
             .select("user_id").distinct())
    buyers = (scoped.where((F.col("event_time") >= m) & (F.col("event_time") < end)
                           & (clean_event_type(F.col("event_type")) == "purchase"))
              .select("user_id").distinct().withColumn("__bought", F.lit(True)))
    return (users.join(buyers, "user_id", "left")
            .select("user_id", F.when(F.col("__bought"), 1.0).otherwise(0.0).alias("label")))
