"""Business rules for issue classification, owner assignment and the grace period."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from duewatch.config import RunConfig
from duewatch.functions.codes import is_code, starts_with_any
from duewatch.operators.edits import delete_where


class IssueType(NamedTuple):
    """A type of invoice issue, with the category and payment state labels used in reports."""

    category: str
    payment_state: str


# Listed in invoice lifecycle order. Report consumers and stored reviews depend on these labels.
UNANSWERED = IssueType("No 824A OR 824B Received", "Forwarded")
REJECTED = IssueType("824A Received - Reject", "PostConfirmed-Reject")
ACCEPTED = IssueType("824A Accept 824B Not Received", "PostConfirmed-Accept")
LOAD_FAILED = IssueType(
    "824B Validation Error", "Payment Confirmed-824B Validation Error"
)


def not_loaded_issue_type(config: RunConfig) -> IssueType:
    """Return the provider-specific issue type for invoices paid without error but not booked."""
    return IssueType(
        f"824B Not Loaded In {config.provider_label}",
        "Payment Confirmed-824B Not Loaded",
    )


def load_error_owner(error_column: str, config: RunConfig) -> Column:
    """Return the owner of a payment load failure, based on its error message prefix."""
    is_provider_error = starts_with_any(error_column, config.provider_error_prefixes)
    return when(is_provider_error, config.provider_label).otherwise(
        config.customer_label
    )


def classify_issues(stages: DataFrame, config: RunConfig) -> DataFrame:
    """Add `issue_category`, `payment_state` and `issue_owner` from the first matching rule.

    An unpaid invoice whose response is neither accept nor reject matches no rule. Its category and
    state are null, and its owner defaults to the customer.
    """
    customer, provider = map(lit, config.owners)
    has_response = col("post_received") == "YES"
    is_paid = col("close_received") == "YES"
    has_load_error = col("issue_details").isNotNull()
    rules = [
        (~is_paid & ~has_response, UNANSWERED, customer),
        (~is_paid & is_code("result_type", "Reject"), REJECTED, customer),
        (~is_paid & is_code("result_type", "Accept"), ACCEPTED, customer),
        (
            is_paid & has_load_error,
            LOAD_FAILED,
            load_error_owner("issue_details", config),
        ),
        (is_paid, not_loaded_issue_type(config), provider),
    ]
    categories = [
        when(condition, issue_type.category) for condition, issue_type, _ in rules
    ]
    states = [
        when(condition, issue_type.payment_state) for condition, issue_type, _ in rules
    ]
    owners = [when(condition, owner) for condition, _, owner in rules]
    return stages.withColumns(
        {
            "issue_category": coalesce(*categories),
            "payment_state": coalesce(*states),
            "issue_owner": coalesce(*owners, customer),
        }
    )


def reassign_owner(issues: DataFrame, category: str, owner: str) -> DataFrame:
    """Reassign all issues in a category to the given owner."""
    new_owner = when(col("issue_category") == category, owner).otherwise(
        col("issue_owner")
    )
    return issues.withColumn("issue_owner", new_owner)


def is_within_grace_period(
    config: RunConfig, categories: Collection[str] | None = None
) -> Column:
    """Return whether an issue is less than `grace_days` overdue and in an eligible category.

    The default categories are those where the customer has already accepted or paid, since these
    tend to resolve without intervention.
    """
    if categories is None:
        categories = [
            issue_type.category
            for issue_type in (ACCEPTED, LOAD_FAILED, not_loaded_issue_type(config))
        ]
    return (col("days_past_due") < config.grace_days) & col("issue_category").isin(
        *categories
    )


def apply_grace_period(
    issues: DataFrame, config: RunConfig, categories: Collection[str] | None = None
) -> DataFrame:
    """Remove issues within the grace period; issues with a null category are always kept."""
    return delete_where(issues, is_within_grace_period(config, categories))


def meets_min_request_age(config: RunConfig) -> Column:
    """Return whether the payment request is old enough for the issue to be reported."""
    return col("days_since_forwarded") > config.min_age_days
