"""Orchestrate the steps of the reconciliation pipeline."""

from collections.abc import Collection
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duewatch.config import RunConfig
from duewatch.functions.logic import all_not_null
from duewatch.operators.edits import delete_where
from duewatch.operators.joins import left_join, lookup, salted_left_join
from duewatch.operators.sieve import KeyPrefilter, is_broadcast_enabled, sieved
from duewatch.operators.sizing import (
    KeySkewStats,
    materialize_with_skew_stats,
    materialize_with_count,
    repartition_by_row_count,
)
from duewatch.reconciliation import accounting, messages, reviews, rules
from duewatch.reconciliation.details import DETAIL_COLUMNS
from duewatch.reconciliation.invoices import filter_overdue_invoices
from duewatch.reconciliation.stages import reconcile
from duewatch.session import run_concurrently
from duewatch.sources.catalog import Sources
from duewatch.sources.schemas import FEEDS, SCHEMAS
from duewatch.storage.scratch import materialize

# These columns distinguish the rows of a message and are not needed after deduplication.
_UNREPORTED_COLUMNS = (
    "request_key",
    "request_currency",
    "paid_amount",
    "paid_currency",
)

_NARROW_COLUMNS = (
    "inv_id",
    "vendor",
    "currency",
    "amount",
    "issue_category",
    "issue_owner",
    "days_past_due",
    "days_since_forwarded",
)


class _InvoiceScope(NamedTuple):
    invoices: DataFrame
    sieve: KeyPrefilter


class _CurrentMessages(NamedTuple):
    rows: DataFrame
    census: KeySkewStats


class Reconciliation:
    """A single reconciliation run; each property exposes the result of a pipeline step.

    The steps are: join the stages, classify, apply reviews, apply the grace period, add accounting
    attributes, filter by minimum request age. A review therefore overrides the rule-based owner of
    an issue, but cannot exempt it from the grace period.

    Reused DataFrames are materialized to scratch space on first use: the overdue invoices and
    their messages for `stages`, the issues for `reviewed`, and `bookings` and the enriched issues
    for `details`.
    """

    def __init__(self, sources: Sources, config: RunConfig | None = None) -> None:
        self.sources = sources
        self.config = config or RunConfig()

    @classmethod
    def replay(cls, sources: Sources, config: RunConfig) -> "Reconciliation":
        """Create a run that uses only the messages and reviews dated before its run date."""
        return cls(sources.before(config.run_date), config)

    @classmethod
    def touched_by(
        cls, df: DataFrame, sources: Sources, config: RunConfig
    ) -> "Reconciliation":
        """Create a run limited to the invoices whose `inv_id` appears in `df`.

        The invoices are materialized eagerly so that Spark knows how few there are and can filter
        the message feeds without a shuffle.
        """
        overdue = filter_overdue_invoices(sources["invoice"], config.run_date)
        affected = overdue.join(df.select("inv_id").distinct(), "inv_id")
        return cls(sources.replace(invoice=materialize(affected, "invoices")), config)

    @cached_property
    def overdue(self) -> DataFrame:
        """The open, past-due invoices, forwarded or not."""
        return filter_overdue_invoices(self.sources["invoice"], self.config.run_date)

    @cached_property
    def stages(self) -> DataFrame:
        """The joined request, response and payment for each forwarded overdue invoice.

        Only invoices with skewed message counts use salted joins. For the rest, each task sorts
        its partition of every feed, so partitions are sized by the row count across all feeds.
        """
        non_skewed = self._line_up(crowded=False)
        if not self._current.census.crowded:
            return non_skewed
        return non_skewed.unionByName(self._line_up(crowded=True))

    @cached_property
    def issues(self) -> DataFrame:
        """The stages with their rule-based category, payment state and owner."""
        classified = rules.classify_issues(self.stages, self.config)
        # The provider investigates accepted but unpaid invoices before escalating to the customer.
        return rules.reassign_owner(
            classified, rules.ACCEPTED.category, self.config.provider_label
        )

    @cached_property
    def reviewed(self) -> DataFrame:
        """The issues with manual reviews applied."""
        return self._review(self.issues)

    @cached_property
    def bookings(self) -> DataFrame:
        """The accounting attributes of the overdue invoices, where available."""
        invoices, prefilter = self._scope
        invoice_bookings = accounting.bookings(
            self.sources, invoices, sieved, prefilter.passing
        )
        return materialize(invoice_bookings, "bookings")

    @cached_property
    def details(self) -> DataFrame:
        """The reviewed issues outside the grace period, with their accounting attributes.

        No rule depends on the attributes, so they are joined while the issues are still
        partitioned by invoice. This avoids shuffling the widest rows of the run.
        """
        # Both jobs need the scope, so compute it before running them concurrently.
        spark = self._scope.invoices.sparkSession
        issues, bookings = run_concurrently(
            spark, [lambda: self.issues, lambda: self.bookings]
        )
        join = lookup if self._current.census.crowded else left_join
        reviewed = self._review(accounting.enrich_accounting(issues, bookings, join))
        return rules.apply_grace_period(reviewed, self.config).select(*DETAIL_COLUMNS)

    @cached_property
    def reported(self) -> DataFrame:
        """The details that meet the minimum request age and appear in reports."""
        return self.details.where(rules.meets_min_request_age(self.config))

    @cached_property
    def reportable(self) -> DataFrame:
        """The `issues` eligible for reporting, for jobs that need no reviews or accounting."""
        outside_grace = rules.apply_grace_period(self.issues, self.config)
        return outside_grace.where(rules.meets_min_request_age(self.config))

    @cached_property
    def reported_in_brief(self) -> DataFrame:
        """The `reported` rows without descriptive or accounting columns, for use in summaries."""
        outside_grace = rules.apply_grace_period(
            self._review(self.issues.select(*_NARROW_COLUMNS)), self.config
        )
        return outside_grace.where(rules.meets_min_request_age(self.config))

    def reported_to(self, owners: Collection[str]) -> DataFrame:
        """Return the `reported` rows for `owners`, looking up accounting only for those rows."""
        should_report = rules.meets_min_request_age(self.config) & col(
            "issue_owner"
        ).isin(*owners)
        owner_issues = rules.apply_grace_period(self.reviewed, self.config).where(
            should_report
        )
        return self._book(owner_issues).select(*DETAIL_COLUMNS)

    @cached_property
    def _scope(self) -> _InvoiceScope:
        """The overdue invoices and their prefilter; messages and accounting share one scan."""
        invoices, count = self.overdue, None
        if is_broadcast_enabled(invoices.sparkSession):
            invoices, count = materialize_with_count(invoices, "overdue")
        return _InvoiceScope(invoices, KeyPrefilter(invoices, "inv_id", count))

    @cached_property
    def _current(self) -> _CurrentMessages:
        """The materialized current messages and their skew statistics on `inv_id`.

        Messages are prefiltered during the scan, so those of settled invoices are neither shuffled
        nor sorted. The few false positives are dropped when requests are joined to invoices.
        """
        all_messages = self.sources.messages([*FEEDS, "task_error"])
        invoices, prefilter = self._scope
        if prefilter.is_open:
            in_scope = lookup(
                all_messages, invoices.select("inv_id"), ["inv_id"], "inner"
            )
            current = messages.get_current_messages(in_scope)
        else:
            current = messages.get_current_messages_by_invoice(
                prefilter.passing(all_messages)
            )
        pruned = current.drop(*_UNREPORTED_COLUMNS)
        return _CurrentMessages(
            *materialize_with_skew_stats(pruned, "inv_id", "messages")
        )

    def _line_up(self, *, crowded: bool) -> DataFrame:
        """Build `stages` for the skewed invoices if `crowded` is true, otherwise for the rest."""
        current, skew_stats = self._current
        is_skewed = col("inv_id").isin(skew_stats.crowded)
        subset = (
            current.where(is_skewed) if crowded else delete_where(current, is_skewed)
        )
        join = salted_left_join if crowded else left_join

        def select_feed(table: str, *extra_keys: str) -> DataFrame:
            columns = [
                name for name in SCHEMAS[table].names if name not in _UNREPORTED_COLUMNS
            ]
            df = subset.where(col("feed") == table).select(*columns)
            return (
                df
                if crowded
                else repartition_by_row_count(
                    df, ["inv_id", *extra_keys], skew_stats.rows, to_join=True
                )
            )

        invoices = self._scope.invoices
        requests = (
            select_feed("payment_request")
            .where(all_not_null("msg_id"))
            .join(invoices, "inv_id")
        )
        responses = messages.get_effective_responses(select_feed("post_confirmation"))
        confirmations = select_feed("close_confirmation", "file_name").where(
            all_not_null("msg_id")
        )
        payments = messages.with_load_errors(
            confirmations, select_feed("task_error", "file_name"), join
        )
        return reconcile(requests, responses, payments, self.config, join)

    def _review(self, issues: DataFrame) -> DataFrame:
        materialized = materialize(issues, "issues")
        return reviews.apply_overrides(
            materialized, self.sources["overrides"], self.config
        )

    def _book(self, issues: DataFrame) -> DataFrame:
        materialized = materialize(issues, "owned")
        invoices = materialize(materialized.select("inv_id").distinct(), "invoices")
        bookings = accounting.bookings(self.sources, invoices, sieved)
        return accounting.enrich_accounting(materialized, bookings)


def extract_overdue_sources(sources: Sources, last_run_date: date) -> Sources:
    """Filter the sources to the invoices and messages needed by any run up to `last_run_date`.

    The extract is materialized eagerly, so a series of runs scans the full feeds only once.
    """
    overdue = materialize(
        filter_overdue_invoices(sources["invoice"], last_run_date), "invoices"
    )

    def extract_feed(feed: str) -> DataFrame:
        return materialize(
            lookup(sources[feed], overdue, ["inv_id"], "left_semi"), feed
        )

    feeds = run_concurrently(
        overdue.sparkSession, [partial(extract_feed, feed) for feed in FEEDS]
    )
    return sources.replace(invoice=overdue, **dict(zip(FEEDS, feeds)))
