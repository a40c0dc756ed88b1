"""Audit reports on manual review outcomes and owner reassignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    count,
    desc,
    least,
    struct,
    when,
)

from duewatch.config import RunConfig
from duewatch.functions.codes import normalize_code
from duewatch.functions.logic import all_not_null
from duewatch.functions.money import safe_divide
from duewatch.operators.joins import lookup
from duewatch.operators.ordered import with_running_aggregate
from duewatch.reconciliation.reviews import apply_overrides, get_effective_reviews
from duewatch.storage.scratch import materialize


def review_outcomes(issues: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count distinct reviews by reviewer and outcome.

    A review is 'applied' if it is the invoice's effective review, 'superseded' if another one is,
    'stale' if the invoice is no longer in the reviewed category, and 'no_issue' if the invoice has
    no current issues.
    """
    current_issues = materialize(
        issues.select("inv_id", "issue_category").distinct(), "categories"
    )
    review = struct(*reviews.columns)
    effective_reviews = get_effective_reviews(current_issues, reviews).select(
        "inv_id", review.alias("winner")
    )
    per_invoice = (
        current_issues.groupBy("inv_id")
        .agg(
            collect_set(normalize_code("issue_category")).alias("categories")
        )  # At most five.
        .join(effective_reviews, "inv_id", "left")
    )
    outcome = (
        when(col("categories").isNull(), "no_issue")
        .when(review == col("winner"), "applied")
        .when(
            array_contains("categories", normalize_code("issue_category")), "superseded"
        )
        .otherwise("stale")
    )
    return (
        lookup(reviews.distinct(), per_invoice, ["inv_id"])
        .groupBy(
            normalize_code("reviewed_by").alias("reviewer"), outcome.alias("outcome")
        )
        .agg(
            count("*").alias("review_count"),
            F.max("reviewed_on").alias("last_reviewed_on"),
        )
    )


def owner_reassignments(
    issues: DataFrame, reviews: DataFrame, config: RunConfig
) -> DataFrame:
    """Return each final owner's invoice count and `share` per category and rule-assigned owner."""
    rule_keys = ["issue_category", "rule_owner"]
    assignments = issues.select("inv_id", "issue_category", "issue_owner").distinct()
    assignments = materialize(
        assignments.withColumn("rule_owner", col("issue_owner")), "routed"
    )
    owner_counts = (
        apply_overrides(assignments, reviews, config)
        .groupBy(*rule_keys, normalize_code("issue_owner").alias("final_owner"))
        .agg(count("*").alias("invoice_count"))
    )
    share = safe_divide(col("invoice_count"), col("count"))
    return lookup(
        owner_counts, assignments.groupBy(*rule_keys).count(), rule_keys
    ).select(*owner_counts.columns, share.alias("share"))


def owner_history(reviews: DataFrame) -> DataFrame:
    """Build an SCD Type 2 owner history per invoice and category from the review log.

    Reviews with the same timestamp collapse into one entry with the minimum owner. Consecutive
    entries with the same owner merge into one period. The current period has a null `valid_to`.
    """
    issue_keys = ["inv_id", "category"]
    entries = (
        reviews.where(all_not_null("inv_id", "issue_category", "reviewed_on"))
        .groupBy(
            "inv_id", normalize_code("issue_category").alias("category"), "reviewed_on"
        )
        .agg(F.min(normalize_code("owner_override")).alias("owner"))
    )
    newest_first = [desc("reviewed_on")]
    entry = struct("reviewed_on", "owner")
    with_next = with_running_aggregate(
        entries, issue_keys, newest_first, "next", "min", entry
    )
    changed_on = when(
        ~col("next.owner").eqNullSafe(col("owner")), col("next.reviewed_on")
    )
    with_changes = with_next.withColumn("handover", changed_on).drop("next")
    # Entries that share the same next owner change belong to the same period.
    return (
        with_running_aggregate(
            with_changes, issue_keys, newest_first, "later_handover", "min", "handover"
        )
        .groupBy(
            *issue_keys, least("handover", "later_handover").alias("valid_to"), "owner"
        )
        .agg(F.min("reviewed_on").alias("valid_from"), count("*").alias("entry_count"))
        .select(*issue_keys, "valid_from", "valid_to", "owner", "entry_count")
    )
