"""Named queries that train models on historical data, save them and score later records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from duewatch.analytics.milestones import build_milestones
from duewatch.config import PINNED_RUN, RunConfig
from duewatch.functions.times import start_of_day
from duewatch.models.days_to_pay import DaysToPayModel, days_to_pay
from duewatch.models.forecast import forecast_payments
from duewatch.models.owner_suggestion import OwnerSuggestionModel, get_review_decisions
from duewatch.models.reject_risk import RejectRiskModel, get_first_attempts
from duewatch.sources.catalog import Sources
from duewatch.storage.scratch import materialize, create_scratch_folder


def reject_risk_model(
    spark: SparkSession, folder: str, cutoff: date = date(2023, 11, 1)
) -> DataFrame:
    """Return the reject risk and actual outcome for invoices sent on or after the cutoff."""
    attempts = materialize(
        get_first_attempts(Sources.from_folder(spark, folder)), "attempts"
    )
    is_before_cutoff = col("sent_ts") < start_of_day(cutoff)
    model = RejectRiskModel(spark, create_scratch_folder(spark, "model"))
    model.fit(
        attempts.where(is_before_cutoff & (col("answered_ts") < start_of_day(cutoff)))
    )
    return model.score(attempts.where(~is_before_cutoff)).select(
        "inv_id", "rejected", "reject_probability"
    )


def days_to_pay_model(
    spark: SparkSession, folder: str, cutoff: date = date(2023, 11, 1)
) -> DataFrame:
    """Return predicted and actual days to pay for invoices sent on or after the cutoff."""
    invoices = materialize(
        build_milestones(Sources.from_folder(spark, folder)), "milestones"
    )
    is_before_cutoff = col("sent_ts") < start_of_day(cutoff)
    model = DaysToPayModel(spark, create_scratch_folder(spark, "model"))
    model.fit(
        invoices.where(is_before_cutoff & (col("paid_ts") < start_of_day(cutoff)))
    )
    scored = model.score(invoices.where(~is_before_cutoff))
    return scored.select("inv_id", days_to_pay().alias("actual_days"), "predicted_days")


def owner_suggestion_model(
    spark: SparkSession, folder: str, cutoff: date = date(2023, 12, 1)
) -> DataFrame:
    """Return the suggested and actual owner for issues reviewed on or after the cutoff."""
    sources = Sources.from_folder(spark, folder)
    decisions = get_review_decisions(sources["overrides"], sources["invoice"])
    is_before_cutoff = col("reviewed_on") < start_of_day(cutoff)
    model = OwnerSuggestionModel(spark, create_scratch_folder(spark, "model"))
    model.fit(decisions.where(is_before_cutoff))
    return model.score(decisions.where(~is_before_cutoff)).drop("carrier")


def weekly_payment_forecast(
    spark: SparkSession, folder: str, config: RunConfig = PINNED_RUN
) -> DataFrame:
    """Forecast payment amounts per currency for each of the next eight weeks."""
    return forecast_payments(Sources.from_folder(spark, folder), config.run_date)
