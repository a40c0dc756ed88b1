"""Predict the number of days between an invoice's first request and its first payment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    grouping,
    lit,
    median,
    when,
)

from duewatch.functions.times import calendar_day
from duewatch.operators.joins import lookup
from duewatch.storage.tables import SnapshotTable

# A due date outside this range of days after the request is a placeholder or a data entry error.
_PLAUSIBLE_TERMS = (-30, 365)
_SCHEMA = "is_overall boolean, vendor string, days_after_due double, days_after_request double"


def days_to_pay() -> Column:
    """Return the prediction target for a `build_milestones` row, or null for an unpaid invoice."""
    return datediff(calendar_day("paid_ts"), calendar_day("sent_ts"))


class DaysToPayModel:
    """Predicts days to pay as the payment terms plus the carrier's typical due date offset.

    The offsets are medians, which minimize absolute error and are robust to outliers. Invoices
    without a plausible due date fall back to the carrier's median days to pay, and unknown carriers
    fall back to the overall medians.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self._table = SnapshotTable(spark, target, _SCHEMA)

    def fit(self, paid_df: DataFrame) -> None:
        """Fit on paid invoices from `build_milestones` and save the model."""
        medians_df = paid_df.rollup("vendor").agg(
            (grouping("vendor") == 1).alias("is_overall"),
            median(days_to_pay() - _payment_terms_days()).alias("days_after_due"),
            median(days_to_pay()).alias("days_after_request"),
        )
        self._table.replace(
            medians_df.where(col("is_overall") | col("vendor").isNotNull()), "fit"
        )

    def score(self, milestones_df: DataFrame) -> DataFrame:
        """Add `predicted_days` using the saved model. Predictions are never null or negative."""
        medians_df = self._table.read()
        due_offset = col("days_after_due")
        median_days = col("days_after_request")
        overall_offset, overall_days = (
            medians_df.where("is_overall")
            .agg(F.max(due_offset), F.max(median_days))
            .first()
        )
        prediction = coalesce(
            _payment_terms_days() + due_offset,
            _payment_terms_days() + lit(overall_offset),
            median_days,
            lit(overall_days),
            _payment_terms_days(),
        )
        return lookup(
            milestones_df, medians_df.where(~col("is_overall")), ["vendor"]
        ).select(
            *milestones_df.columns,
            greatest(prediction, lit(0.0)).alias("predicted_days")
        )


def _payment_terms_days() -> Column:
    days = datediff(calendar_day("due_ts"), calendar_day("sent_ts"))
    return when(days.between(*_PLAUSIBLE_TERMS), days)
