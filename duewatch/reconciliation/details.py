"""Schema of the detail rows and the constraints that a relational report store enforces."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    length,
    lit,
    struct,
    when,
)

from duewatch.functions.logic import any_of
from duewatch.functions.money import MONEY_TYPE


class DetailField(NamedTuple):
    """A detail column. Constraints are only checked; values are never truncated or dropped."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False


DETAIL_FIELDS = (
    DetailField("vendor", "string", 250, required=True),
    DetailField("issue_category", "string", 250),
    DetailField("issue_owner", "string", 250),
    DetailField("issue_details", "string", 500),
    DetailField("days_past_due", "int"),
    DetailField("days_since_forwarded", "int"),
    DetailField("inv_id", "string", 23, required=True),
    DetailField("inv_key", "string", 50),
    DetailField("amount", MONEY_TYPE),
    DetailField("currency", "string", 50),
    DetailField("forwarded_inv_id", "string", 23, required=True),
    DetailField("payment_state", "string", 250),
    DetailField("due_date", "date"),
    DetailField("forwarded_date", "date"),
    DetailField("forwarded_info", "string", 250),
    DetailField("post_received", "string", 50),
    DetailField("post_date", "date"),
    DetailField("post_action", "string", 250),
    DetailField("post_info", "string", 250),
    DetailField("close_received", "string", 250),
    DetailField("check_num", "string", 100),
    DetailField("close_date", "date"),
    DetailField("close_info", "string", 250),
    DetailField("business_unit", "string", 100),
    DetailField("company_code", "string", 255),
    DetailField("account_number", "string", 255),
    DetailField("vendor_number", "string", 255),
    DetailField("booking_key", "string", 100),
    DetailField("review_remarks", "string", 500),
    DetailField("reviewed_by", "string", 255),
    DetailField("reviewed_on", "timestamp_ntz"),
)
DETAIL_COLUMNS = tuple(field.name for field in DETAIL_FIELDS)
DETAIL_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in DETAIL_FIELDS)


def find_constraint_violations(details: DataFrame) -> DataFrame:
    """Return one row per invoice, column and violated rule ('null' or 'too_long'), if any."""
    checks = []
    for field in DETAIL_FIELDS:
        if field.required:
            checks.append((col(field.name).isNull(), _violation_struct(field, "null")))
        if field.max_length is not None:
            checks.append(
                (
                    length(field.name) > field.max_length,
                    _violation_struct(field, "too_long"),
                )
            )
    violations = array_compact(
        array(*(when(is_violated, violation) for is_violated, violation in checks))
    )
    return (
        details.where(any_of(is_violated for is_violated, _ in checks))
        .select("inv_id", inline(violations))
        .groupBy("inv_id", "column_name", "rule")
        .agg(count("*").alias("row_count"), F.max("length").alias("max_length"))
    )


def _violation_struct(field: DetailField, rule: str) -> Column:
    return struct(
        lit(field.name).alias("column_name"),
        lit(rule).alias("rule"),
        length(field.name).alias("length"),
    )
