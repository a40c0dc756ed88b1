"""Predict the most likely owner of an issue from past manual reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim, upper

from duewatch.functions.codes import normalize_code
from duewatch.functions.logic import all_not_null
from duewatch.models.classifier import Classifier
from duewatch.operators.joins import lookup
from duewatch.storage.versions import VersionLog


def get_review_decisions(reviews: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return distinct dated reviews that assign an owner for a known invoice, adding `carrier`."""
    decisions = reviews.select(
        "inv_id",
        normalize_code("issue_category").alias("category"),
        "reviewed_on",
        normalize_code("owner_override").alias("actual_owner"),
    )
    carriers = invoices.select("inv_id", upper(trim("vendor")).alias("carrier"))
    valid_decisions = decisions.where(all_not_null(*decisions.columns)).distinct()
    return lookup(valid_decisions, carriers, ["inv_id"], "inner")


class OwnerSuggestionModel:
    """Predicts an issue's owner from its category and the invoice's carrier."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        features = ["category", "carrier"]
        self._classifier = Classifier(
            VersionLog(spark, target), features, "actual_owner"
        )

    def fit(self, decisions: DataFrame) -> None:
        """Fit on the output of `get_review_decisions` and save the model."""
        self._classifier.fit(decisions)

    def score(self, issues: DataFrame) -> DataFrame:
        """Add the saved model's `suggested_owner`, which is null only if it had no training data."""
        suggestion = col("likeliest").alias("suggested_owner")
        return self._classifier.score(issues).select(*issues.columns, suggestion)
