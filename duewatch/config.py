"""Configuration for a reconciliation run."""

from dataclasses import dataclass, field, replace
from datetime import date
from typing import Literal


@dataclass(frozen=True)
class RunConfig:
    """Business parameters for a run.

    Attributes:
        run_date: As-of date for invoice aging. Defaults to today and is evaluated once, so a run
            that crosses midnight still produces consistent reports.
        grace_days: Days past due before an accepted or paid invoice counts as an issue.
        min_age_days: An issue is reported once its request is more than this many days old.
        customer_label: Name of the party that pays the invoices.
        provider_label: Name of the party that forwards the invoices and books the payments.
        provider_error_prefixes: Load errors with these prefixes are assigned to the provider.
        close_info_isa: Which ISA control number appears in a payment file's description. Worklists
            use the response's ("post") by convention; "close" uses the payment file's own.
    """

    run_date: date = field(default_factory=date.today)
    grace_days: int = 2
    min_age_days: int = 5
    customer_label: str = "Customer"
    provider_label: str = "Provider"
    provider_error_prefixes: tuple[str, ...] = (
        "Invoice has multiple states",
        "mismatch",
    )
    close_info_isa: Literal["post", "close"] = "post"

    def __post_init__(self) -> None:
        if self.close_info_isa not in ("post", "close"):
            raise ValueError(
                f"close_info_isa is 'post' or 'close', not {self.close_info_isa!r}"
            )
        if self.customer_label.rstrip().lower() == self.provider_label.rstrip().lower():
            raise ValueError("customer_label and provider_label must differ")

    @property
    def owners(self) -> tuple[str, str]:
        """The two owners that receive a worklist."""
        return self.customer_label, self.provider_label

    @property
    def answer_hours(self) -> int:
        """Hours the customer has to respond to a request, equal to the minimum reporting age."""
        return 24 * self.min_age_days

    def on(self, run_date: date) -> "RunConfig":
        """Return a copy of this config with the given run date."""
        return replace(self, run_date=run_date)


# Named queries default to a fixed run date so that their results are reproducible.
PINNED_RUN = RunConfig(run_date=date(2024, 2, 1))
