"""Apply manual reviews, which override the owner assigned by the business rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from duewatch.config import RunConfig
from duewatch.functions.codes import normalize_code, standardize_spelling
from duewatch.functions.logic import all_not_null
from duewatch.operators.edits import update_from
from duewatch.operators.joins import lookup
from duewatch.operators.ranking import first_per_key
from duewatch.operators.sieve import KeyPrefilter

_ISSUE_KEY = ["inv_id", "category"]
_TIE_BREAKERS = ("owner_override", "reviewed_by", "review_remarks", "issue_category")


def get_effective_reviews(issues: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each invoice's latest review that matches one of its current issue categories.

    Only one review is selected per invoice, even if the invoice is in two categories. Undated
    reviews sort last, and ties are broken by the text columns to keep the result deterministic.
    """
    issue_keys = (
        _with_category(issues)
        .where(all_not_null(*_ISSUE_KEY))
        .select(*_ISSUE_KEY)
        .distinct()
    )
    matched_reviews = lookup(
        _with_category(reviews), issue_keys, _ISSUE_KEY, "inner"
    ).drop("category")
    order_by = [desc_nulls_last("reviewed_on"), *map(asc_nulls_last, _TIE_BREAKERS)]
    return first_per_key(matched_reviews, ["inv_id"], order_by)


def apply_overrides(
    issues: DataFrame, reviews: DataFrame, config: RunConfig
) -> DataFrame:
    """Add the review columns and override the owner of issues that match an effective review.

    Nulls in a review are applied too, so a review can clear an issue's owner. No rows are added or
    removed, and the issues of invoices without any review are not shuffled. `issues` is read three
    times: materialize it first if it is expensive to compute.
    """
    prefilter = KeyPrefilter(reviews, "inv_id")
    with_defaults = _with_category(issues).withColumns(
        {
            "review_remarks": lit(""),
            "reviewed_by": lit(""),
            "reviewed_on": lit(None).cast("timestamp_ntz"),
        }
    )
    overrides = _with_category(
        get_effective_reviews(prefilter.passing(issues), reviews)
    ).select(
        *_ISSUE_KEY,
        standardize_spelling(col("owner_override"), config.owners).alias("issue_owner"),
        "review_remarks",
        "reviewed_by",
        "reviewed_on",
    )
    updated = update_from(prefilter.passing(with_defaults), overrides, _ISSUE_KEY)
    return updated.unionByName(prefilter.held_back(with_defaults)).drop("category")


def _with_category(df: DataFrame) -> DataFrame:
    return df.withColumn("category", normalize_code("issue_category"))
