"""Scoring accounts with their probability of leaving."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.session import checkpoint_root
from fareline.sources.folders import own_folder

AMOUNTS = ("age", "credit_score", "tenure", "balance", "salary")
KINDS = ("country", "gender", "num_products", "has_card", "is_active")


def _described(accounts: DataFrame) -> DataFrame:
    """Every account as a feature vector.  A missing amount counts as the median, a missing kind as one of its own."""
    medians = accounts.agg(*[F.percentile_approx(c, 0.5).cast("double").alias(c) for c in AMOUNTS]).first()
    filled = accounts.select(
        "customer_id",
        "churned",
        *[F.coalesce(F.col(c).cast("double"), F.lit(medians[c] or 0.0)).alias(c) for c in AMOUNTS],
        *[F.coalesce(F.col(c).cast("string"), F.lit("missing")).alias(c) for c in KINDS],
    )
    hasher = FeatureHasher(inputCols=[*AMOUNTS, *KINDS], outputCol="features", numFeatures=1024)
    return hasher.transform(filled).select("customer_id", "churned", "features")


def churn_scores(accounts: DataFrame, folds: int = 5) -> DataFrame:
    """``(customer_id, churned, churn_probability)`` for each of the given accounts, one row per account.

    Accounts are dealt into ``folds`` by a hash of their number, and each fold is scored
    by a logistic regression over the others, so an account's own ``churned`` never
    bears on its probability.  Accounts with a NULL ``churned`` are scored but teach
    nothing.  Where the other folds teach nothing at all, the probability is 0.5.
    """
    fold = F.pmod(F.xxhash64("customer_id"), F.lit(folds))
    # Stored once: the regressions pass over the vectors many times.
    rows = _described(accounts).withColumn("fold", fold).checkpoint()
    taught = rows.where("churned is not null").withColumn("label", (F.col("churned") == 1).cast("double"))
    sizes = dict(taught.groupBy("fold").count().collect())
    learner = LogisticRegression(maxIter=50, regParam=0.01)

    def scored(k: int) -> DataFrame:
        own = rows.where(F.col("fold") == k)
        if sum(n for other, n in sizes.items() if other != k) == 0:
            return own.select("customer_id", "churned", F.lit(0.5).alias("churn_probability"))
        # A fitted model's summary holds the session, which cannot be sent to tasks; a stored model has none.
        with own_folder(accounts.sparkSession, checkpoint_root(accounts.sparkSession)) as folder:
            learner.fit(taught.where(F.col("fold") != k)).save(f"{folder}/model")
            model = LogisticRegressionModel.load(f"{folder}/model")
        return model.transform(own).select(
            "customer_id", "churned", vector_to_array("probability")[1].alias("churn_probability")
        )

    return reduce(DataFrame.unionByName, [scored(k) for k in range(folds)])
