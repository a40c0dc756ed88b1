"""Invoice-to-payment reconciliation on Spark.

Identifies freight invoices that were forwarded for payment but are still open and past due, the
stage at which each is blocked, and who needs to act.
"""

from duewatch.config import RunConfig
from duewatch.plans.publish import ReportStore, publish_reports
from duewatch.plans.reports import payment_visibility
from duewatch.reconciliation.run import Reconciliation
from duewatch.session import build_session
from duewatch.sources.catalog import Sources

__all__ = [
    "Reconciliation",
    "ReportStore",
    "RunConfig",
    "Sources",
    "build_session",
    "payment_visibility",
    "publish_reports",
]
