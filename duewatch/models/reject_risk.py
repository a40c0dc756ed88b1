"""Predict the probability that the customer rejects an invoice's first payment request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, lit, log10, trim, upper, when

from duewatch.analytics.milestones import filter_dated_messages
from duewatch.functions.codes import normalize_currency, is_code
from duewatch.functions.identifiers import normalize_invoice_key
from duewatch.functions.text import null_to_empty
from duewatch.models.classifier import Classifier
from duewatch.operators.ranking import first_per_key
from duewatch.sources.catalog import Sources
from duewatch.storage.versions import VersionLog

_FEATURES = ("carrier", "other_currency", "other_key", "no_key", "magnitude")


def get_first_attempts(sources: Sources) -> DataFrame:
    """Return each forwarded invoice with its first request and first response, if any.

    `rejected` is true if any response at the earliest timestamp, `answered_ts`, is a rejection.
    """
    requests = filter_dated_messages(sources["payment_request"]).select(
        "inv_id", col("file_ts").alias("sent_ts"), "request_key", "request_currency"
    )
    first_reject_ts = F.min(when(is_code("result_type", "Reject"), col("file_ts")))
    responses = (
        filter_dated_messages(sources["post_confirmation"])
        .groupBy("inv_id")
        .agg(
            F.min("file_ts").alias("answered_ts"),
            first_reject_ts.eqNullSafe(F.min("file_ts")).alias("rejected"),
        )
    )
    return (
        sources["invoice"]
        .drop("status")
        .join(first_per_key(requests, ["inv_id"], requests.columns[1:]), "inv_id")
        .join(responses, "inv_id", "left")
    )


class RejectRiskModel:
    """Predicts rejection from the carrier, invoice amount and data errors in the first request."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._classifier = Classifier(VersionLog(spark, target), _FEATURES, "answer")

    def fit(self, attempts: DataFrame) -> None:
        """Fit on rows from `get_first_attempts` that have a response, and save the model."""
        label = when(col("rejected"), "reject").otherwise("other")
        self._classifier.fit(_with_features(attempts).withColumn("answer", label))

    def score(self, attempts: DataFrame) -> DataFrame:
        """Add the saved model's `reject_probability`, which is 0 if trained without rejections."""
        probability = coalesce(col("chances")["reject"], lit(0.0))
        scored = self._classifier.score(_with_features(attempts))
        return scored.select(*attempts.columns, probability.alias("reject_probability"))


def _with_features(attempts: DataFrame) -> DataFrame:
    return attempts.withColumns(
        {
            "carrier": upper(trim("vendor")),
            "other_currency": normalize_currency("request_currency")
            != normalize_currency("currency"),
            "other_key": col("request_key") != col("inv_key"),
            "no_key": null_to_empty(normalize_invoice_key("request_key")) == "",
            "magnitude": floor(log10("amount")).cast("string"),
        }
    )
