"""Test audit and analytics queries against small hand-computed examples with nulls, ties and duplicates."""

from collections import Counter
from datetime import date

import pytest

from duewatch.named_queries import NAMED_QUERIES
from tests.support import before_run_date, row_multiset, write_tables

WAITING = "No 824A OR 824B Received"
ACCEPTED = "824A Accept 824B Not Received"
REQUESTS = "payment_request"
ANSWERS = "post_confirmation"
PAYMENTS = "close_confirmation"


@pytest.fixture
def result(spark, tmp_path):
    def run_query(query_name: str, where: str = "true", **tables) -> Counter:
        return row_multiset(
            NAMED_QUERIES[query_name](spark, write_tables(tmp_path, tables)).where(
                where
            )
        )

    return run_query


def table(columns: str, *rows) -> list[dict]:
    """Build row dicts for the space-separated columns; omitted columns get defaults when written."""
    column_names = columns.split()
    return [
        dict(zip(column_names, row if len(column_names) > 1 else [row], strict=True))
        for row in rows
    ]


def as_multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def make_accounting_tables(**bills_by_invoice: list[str]) -> dict:
    """Build tables linking each invoice to a payment copy with one payer line per freight bill."""
    invoice_ids = [
        *bills_by_invoice,
        *(f"copy of {inv_id}" for inv_id in bills_by_invoice),
    ]
    invoice_count = len(bills_by_invoice)
    payer_lines = [
        (f"copy of {inv_id}", fb_id)
        for inv_id, bills in bills_by_invoice.items()
        for fb_id in bills
    ]
    return dict(
        invoice_ext=table("inv_nid inv_id", *enumerate(invoice_ids)),
        invoice_master=table(
            "master_nid inv_nid",
            *((i, i + invoice_count) for i in range(invoice_count)),
        ),
        payer_detail=table("inv_id fb_id", *payer_lines),
    )


def test_superseded_rejects(result):
    post_confirmations = table(
        "inv_id result_type msg_id",
        *[("newer", "Reject", 3), ("newer", "REJECT ", 3), ("newer", "reject", 1)],
        *[("newer", None, 2), ("newer", "Accept", None)],
        *[
            ("tie", "Reject", 1),
            ("tie", "Accept", 1),
            ("no id", "Reject", None),
            ("no id", "x", 1),
        ],
        *[("only rejects", "Reject", 1), (None, "Reject", 1), (None, "Accept", 2)],
    )
    assert result(
        "superseded_rejects", post_confirmation=2 * post_confirmations
    ) == as_multiset(
        ("newer", 3, 2, 3, 2, True),
        ("tie", 2, 1, 1, 1, False),
        ("no id", 2, 0, None, 1, False),
    )


def test_review_outcomes(result):
    reviews = table(
        "inv_id issue_category owner_override reviewed_by reviewed_on",
        ("1", WAITING.upper(), "Bank", "Ann ", before_run_date(3)),
        ("1", WAITING, "Provider", "ann", before_run_date(3)),
        ("1", WAITING, "Bank", "ANN", None),
        ("1", ACCEPTED, "Bank", "bob", before_run_date(1)),
        ("1", None, "Bank", "bob", before_run_date(2)),
        (None, WAITING, "Bank", None, None),
    )
    single_invoice = table("inv_id", "1")
    actual = result(
        "review_outcomes",
        invoice=single_invoice,
        payment_request=single_invoice,
        overrides=2 * reviews,
    )
    assert actual == as_multiset(
        ("ann", "applied", 1, before_run_date(3)),
        ("ann", "superseded", 2, before_run_date(3)),
        ("bob", "stale", 2, before_run_date(1)),
        (None, "no_issue", 1, None),
    )


def test_owner_reassignments(result):
    invoices = table("inv_id", *"1234")
    overrides = [("1", WAITING, "BANK "), ("2", WAITING, None)]
    reviews = table("inv_id issue_category owner_override", *overrides)
    actual = result(
        "owner_reassignments",
        invoice=invoices,
        payment_request=2 * invoices,
        overrides=reviews,
    )
    assert actual == as_multiset(
        (WAITING, "Customer", "bank", 1, 0.25),
        (WAITING, "Customer", None, 1, 0.25),
        (WAITING, "Customer", "customer", 2, 0.5),
    )


def test_owner_history(result):
    assignments = [
        (9, "Bank"),
        (8, "BANK "),
        (7, "Provider"),
        (7, "Carrier"),
        (7, None),
        (6, None),
    ]
    reviews = table(
        "inv_id issue_category reviewed_on owner_override",
        *(("1", "Late ", before_run_date(days), owner) for days, owner in assignments),
        *[
            ("1", "late", None, "x"),
            ("1", None, before_run_date(1), "x"),
            (None, "late", before_run_date(1), "x"),
        ],
    )
    assert result("owner_history", overrides=2 * reviews) == as_multiset(
        ("1", "late", before_run_date(9), before_run_date(7), "bank", 2),
        ("1", "late", before_run_date(7), before_run_date(6), "carrier", 1),
        ("1", "late", before_run_date(6), None, None, 1),
    )


def test_summary_double_counting(result):
    actual = result(
        "summary_double_counting",
        invoice=table(
            "inv_id vendor amount", ("1", "A", 100), ("2", "A", 5), ("3", None, None)
        ),
        payment_request=2 * table("inv_id", *"123"),
        close_confirmation=table(
            "inv_id check_num", ("1", "a"), ("1", "b"), ("1", None)
        ),
    )
    assert actual == as_multiset(
        ("A", "EUR", 4, 2, 1, 305, 105, 200), (None, "EUR", 1, 1, 0, 0, 0, 0)
    )


def test_threshold_sensitivity(result):
    actual = result(
        "threshold_sensitivity",
        invoice=table(
            "inv_id due_ts amount",
            ("accepted", before_run_date(2), 100),
            ("waiting", before_run_date(1), None),
        ),
        payment_request=2
        * table(
            "inv_id file_ts",
            ("accepted", before_run_date(10)),
            ("waiting", before_run_date(5)),
        ),
        post_confirmation=table("inv_id", "accepted"),
    )
    assert actual == as_multiset(
        *[(0, 0, "EUR", 2, 100), (0, 5, "EUR", 1, 100)],
        *[(2, 0, "EUR", 2, 100), (2, 5, "EUR", 1, 100), (7, 0, "EUR", 1, 0)],
    )


def test_resend_hidden_invoices(result):
    requests = table(
        "inv_id msg_id file_ts",
        *[
            ("hidden", 1, before_run_date(6)),
            ("hidden", 2, before_run_date(5)),
            ("hidden", 2, before_run_date(1)),
        ],
        *[
            ("hidden", None, before_run_date(99)),
            ("young", 1, before_run_date(5)),
            ("young", 2, before_run_date(1)),
        ],
        *[
            ("undated", 1, before_run_date(9)),
            ("undated", 2, None),
            ("shown", 2, before_run_date(9)),
            ("shown", 1, before_run_date(1)),
        ],
    )
    invoices = table("inv_id", "hidden", "young", "undated", "shown")
    assert result(
        "resend_hidden_invoices", invoice=invoices, payment_request=2 * requests
    ) == as_multiset(
        (
            "hidden",
            "ACME",
            "EUR",
            100,
            before_run_date(6).date(),
            before_run_date(5).date(),
            2,
            6,
        )
    )


def test_duplicate_payments(result):
    payments = table(
        "inv_id check_num msg_id paid_amount",
        *[("1", "b", 1, 7), ("1", "a", 1, 7), ("1", "c", 1, 7), ("1", None, 1, 7)],
        *[("corrected", "a", 1, 7), ("corrected", "b", 1, 7), ("corrected", "b", 2, 8)],
        *[
            ("again", "a", 1, 7),
            ("again", "a", 2, 7),
            ("fee", "a", 1, -7),
            ("fee", "b", 1, -7),
        ],
    )
    actual = result("duplicate_payments", close_confirmation=2 * payments)
    assert actual == as_multiset(("1", "EUR", 7, 3, "a", "c", 14))


def test_currency_conflicts(result):
    requests = [
        ("1", 1, "GBP"),
        ("1", 2, "usd "),
        ("1", 2, "EUR"),
        ("1", 2, None),
        ("2", 1, "USD"),
    ]
    payments = [("1", None, 4, "CHF"), ("1", "a", 3, "chf"), ("1", "b", None, "SEK")]
    actual = result(
        "currency_conflicts",
        invoice=table("inv_id currency", ("1", "eur "), ("2", None)),
        payment_request=2 * table("inv_id msg_id request_currency", *requests),
        close_confirmation=table("inv_id check_num msg_id paid_currency", *payments),
    )
    assert actual == as_multiset(
        ("1", "request", "USD", "EUR", 100, 2), ("1", "payment", "CHF", "EUR", 100, 4)
    )


def test_check_remittances(result):
    payments = table(
        "inv_id msg_id paid_amount paid_currency file_ts",
        *[
            ("open", 1, 999, "EUR", before_run_date(30)),
            ("open", 2, 50, "EUR", before_run_date(3)),
        ],
        *[
            ("open", 2, -2, "EUR", before_run_date(3)),
            ("closed", 1, 10, "EUR", before_run_date(5)),
        ],
        *[("unknown", 1, 1, "EUR", None), ("other", 1, None, None, None)],
        (None, 1, 9, "EUR", None),
    )
    invoices = table("inv_id status", ("open", "OPEN "), ("closed", "Closed"))
    assert result(
        "check_remittances", invoice=invoices, close_confirmation=2 * payments
    ) == as_multiset(
        ("C1", "EUR", 3, 59, 48, 1, before_run_date(5), before_run_date(3)),
        ("C1", None, 1, 0, 0, 0, None, None),
    )


def test_duplicate_invoices(result):
    invoices = table(
        "inv_id inv_key due_ts vendor",
        *[
            ("a", "K-1", None, "A"),
            ("c", "k 1", before_run_date(1), "A"),
            ("b", "K1é", before_run_date(1), "A"),
        ],
        *[
            ("d", "K1", before_run_date(1), "a"),
            ("e", "--", None, "A"),
            ("f", "", None, "A"),
        ],
        *[("g", "K1", None, None), ("h", "K1", None, None)],
    )
    assert result("duplicate_invoices", invoice=invoices) == as_multiset(
        *(
            (duplicate_id, "b", "A", "EUR", 100, "K1", "Open", 3)
            for duplicate_id in "ac"
        )
    )


def test_feed_file_register(result):
    payments = table(
        "inv_id msg_id file_ts",
        *2 * [("1", 5, before_run_date(1))],
        ("2", 7, before_run_date(2)),
    )
    actual = result(
        "feed_file_register",
        close_confirmation=payments,
        payment_request=table(
            "inv_id msg_id file_ts file_name", (None, None, None, None)
        ),
        task_error=table(
            "inv_id error_message", ("1", ""), ("1", "x"), ("2", None), ("3", "x")
        ),
    )
    assert actual == as_multiset(
        (PAYMENTS, "b", before_run_date(2), 3, 2, 2, 5, 7, 1, 0.5),
        (REQUESTS, None, None, 1, 0, 0, None, None, 0, None),
    )


def test_redelivered_files(result):
    requests = table(
        "file_name isa msg_id inv_id",
        *[
            ("a", "007", 1, "1"),
            ("b", "7", 1, "1"),
            ("b", "7", 9, "2"),
            ("c", "07", 5, None),
        ],
        *[("d", "7 ", 1, "1"), ("e", "7", None, "1"), (None, "7", 0, "1")],
    )
    assert result("redelivered_files", payment_request=2 * requests) == as_multiset(
        (REQUESTS, 7, "b", "a", 2, 1), (REQUESTS, 7, "c", "a", 0, 0)
    )


def test_orphan_messages(result):
    # Synthetic test data with deliberately corrupted IDs.
    actual = result(
        "orphan_messages",
        invoice=table("inv_id", "PREFIX1A", "PREFIX2A", "SHORT"),
        post_confirmation=table(
            "inv_id", "PREFIX1A", " prefix1a ", "a", "a", " ", None
        ),
    )
    assert actual == as_multiset(
        (ANSWERS, " prefix1a ", 1, before_run_date(9), 1, "PREFIX1A"),
        (ANSWERS, "a", 2, before_run_date(9), 2, None),
        (ANSWERS, " ", 1, before_run_date(9), 0, None),
        (ANSWERS, None, 1, before_run_date(9), 0, None),
    )


def test_dangling_ids(result):
    actual = result(
        "dangling_ids",
        invoice=table("inv_id", "1"),
        invoice_ext=table("inv_id inv_nid", ("1", 1)),
        payment_request=table("inv_id", "1", "2", "2", "3", None),
    )
    assert actual == as_multiset(
        ("payment_request.inv_id", "invoice.inv_id", 4, 3, 2),
        ("invoice.inv_id", "invoice_ext.inv_id", 1, 0, 0),
    )


def test_accounting_chain_audit(result):
    accounting_tables = make_accounting_tables(
        lineless=[], billless=["?", None], costless=["x"], ok=[*"yy"], two=[*"yz"]
    )
    accounting_tables["invoice_ext"].append(dict(inv_id="copyless", inv_nid=99))
    invoice_ids = "unknown", "copyless", "lineless", "billless", "costless", "ok", "two"
    actual = result(
        "accounting_chain_audit",
        invoice=table("inv_id", *invoice_ids),
        freight_bill=table("fb_id", *"xyz"),
        cost_element=2 * table("fb_id company_code", ("y", "01"), ("z", None)),
        **accounting_tables,
    )
    assert actual == as_multiset(
        ("unknown", "no_surrogate", 0, 0),
        ("copyless", "no_payment_copy", 0, 0),
        ("lineless", "no_payer_line", 0, 0),
        ("billless", "no_freight_bill", 0, 0),
        ("costless", "no_cost_element", 0, 0),
        ("ok", "ok", 1, 1),
        ("two", "ambiguous", 2, 2),
    )


def test_exposure_by_company(result):
    actual = result(
        "exposure_by_company",
        invoice=table(
            "inv_id amount due_ts",
            ("booked", 100, before_run_date(3)),
            ("unbooked", None, before_run_date(9)),
        ),
        payment_request=table(
            "inv_id isa", ("booked", "1"), ("booked", "2"), ("unbooked", "1")
        ),
        freight_bill=table("fb_id", "x"),
        cost_element=table("fb_id company_code", ("x", "02"), ("x", "01")),
        **make_accounting_tables(booked=["x"]),
    )
    assert actual == as_multiset(
        *[("unit", "EUR", "01", None, 1, 100, 3), ("unit", "EUR", "", "", 1, None, 9)],
        *[
            ("company", "EUR", "01", None, 1, 100, 3),
            ("company", "EUR", "", None, 1, None, 9),
        ],
        ("currency", "EUR", None, None, 2, 100, 9),
    )


def test_open_invoice_aging(result):
    amounts_by_age = {0: 1, 0.1: 2, 30: 4, 31: 8, 60: 16, 61: 32, 90: 64, 91: -128}
    invoices = [
        dict(inv_id=str(days), due_ts=before_run_date(days), amount=amount)
        for days, amount in amounts_by_age.items()
    ]
    invoices += table(
        "inv_id due_ts amount", ("sent", None, 7), ("no amount", None, None)
    )
    invoices += table("inv_id status", ("closed", "Closed"))
    requests = table("inv_id msg_id", ("sent", 1), ("sent", 2), ("0", None))
    assert result(
        "open_invoice_aging", invoice=invoices, payment_request=requests
    ) == as_multiset(
        ("ACME", "EUR", False, 9, 1, 6, 24, 96, -128, 0),
        ("ACME", "EUR", True, 1, 0, 0, 0, 0, 0, 7),
    )


def test_top_overdue_per_carrier(result):
    invoice_specs = dict(
        a=(10, 1), b=(10, 1), c=(10, 2), d=(40, 1), e=(20, 1), f=(10, 1), g=(-5, 1)
    )
    invoices = [
        dict(inv_id=inv_id, amount=amount, due_ts=before_run_date(days), vendor=None)
        for inv_id, (amount, days) in invoice_specs.items()
    ]
    requests = 2 * table("inv_id", *invoice_specs)
    assert result(
        "top_overdue_per_carrier", invoice=invoices, payment_request=requests
    ) == as_multiset(
        (None, "EUR", 1, "d", 40, 1, 0.4),
        (None, "EUR", 2, "e", 20, 1, 0.2),
        (None, "EUR", 3, "c", 10, 2, 0.1),
        (None, "EUR", 4, "a", 10, 1, 0.1),
        (None, "EUR", 5, "b", 10, 1, 0.1),
    )


def test_message_transitions(result):
    columns = "inv_id file_ts"
    requests = [
        ("1", before_run_date(3)),
        ("2", before_run_date(3)),
        ("2", None),
        ("3", before_run_date(3)),
    ]
    post_confirmations = [
        ("1", before_run_date(3), None),
        ("1", before_run_date(3), "ACCEPT"),
        ("2", before_run_date(2), "?"),
    ]
    actual = result(
        "message_transitions",
        payment_request=2 * table(columns, *requests),
        post_confirmation=table(f"{columns} result_type", *post_confirmations),
        close_confirmation=table(columns, ("1", before_run_date(3, minutes=-30))),
    )
    assert actual == as_multiset(
        ("request", "other", 2, 2, 12.0, 24.0),
        ("other", "accept", 1, 1, 0.0, 0.0),
        ("accept", "close", 1, 1, 0.5, 0.5),
    )


def test_stage_funnel(result):
    actual = result(
        "stage_funnel",
        invoice=table(
            "inv_id status due_ts",
            ("1", "Open", before_run_date(1)),
            ("2", "closed ", None),
        ),
        payment_request=2 * table("inv_id msg_id", ("1", None)),
        post_confirmation=table(
            "inv_id result_type", ("1", "Reject"), ("1", "ACCEPT ")
        ),
        close_confirmation=2 * table("inv_id", "2"),
    )
    assert actual == as_multiset(
        (date(2024, 1, 1), "EUR", 1, 1, 1, 1, 0, 0), (None, "EUR", 1, 0, 0, 0, 1, 1)
    )


def test_carrier_scorecard(result):
    requests = [
        ("1", 1, before_run_date(20)),
        ("1", 2, before_run_date(15)),
        ("2", 1, before_run_date(8)),
        ("2", 2, None),
    ]
    actual = result(
        "carrier_scorecard",
        invoice=table(
            "inv_id vendor", ("1", "A"), ("2", "A"), ("3", None), ("unsent", "A")
        ),
        payment_request=2
        * table("inv_id msg_id file_ts", *requests, ("3", None, before_run_date(1))),
        post_confirmation=2 * table("inv_id result_type", ("1", "reject ")),
        close_confirmation=table(
            "inv_id file_ts",
            ("1", before_run_date(9.5)),
            ("1", before_run_date(1)),
            ("2", before_run_date(9)),
        ),
    )
    assert actual == as_multiset(
        ("A", 2, 1, 1, 2, 0.5, 4.5), (None, 1, 0, 0, 0, None, None)
    )


def test_error_reason_ranking(result):
    # Synthetic test data.
    errors = [
        ("1", "Off by 12"),
        ("1", "off by 3"),
        ("2", " OFF\tby\n7 "),
        ("1", None),
        ("1", "b"),
    ]
    actual = result(
        "error_reason_ranking",
        task_error=table("inv_id error_message", *errors, (None, "c")),
        post_confirmation=table(
            "inv_id result_type", ("1", "REJECT "), ("2", "Accept")
        ),
    )
    assert actual == as_multiset(
        ("load", "off by #", 2, 1, 0.5),
        ("load", "", 1, 2, 0.25),
        ("load", "b", 1, 2, 0.25),
        ("reject", "", 1, 1, 1.0),
    )


def test_issue_changes_between_runs(result):
    invoice_ids = "new", "gone", "moved", "same"
    requests = [
        ("new", 1, before_run_date(12)),
        ("gone", 2, before_run_date(5)),
        *((inv_id, 1, before_run_date(13)) for inv_id in invoice_ids[1:]),
    ]
    post_confirmations = [
        ("moved", "Accept", before_run_date(7)),
        ("moved", None, before_run_date(7)),
        ("same", "Accept", None),
    ]
    actual = result(
        "issue_changes_between_runs",
        invoice=table("inv_id", *invoice_ids),
        payment_request=2 * table("inv_id msg_id file_ts", *requests),
        post_confirmation=table("inv_id result_type file_ts", *post_confirmations),
    )
    assert actual == as_multiset(
        ("new", "new", None, WAITING, "ACME", "EUR", 100),
        ("gone", "gone", WAITING, None, "ACME", "EUR", 100),
        ("moved", "moved", WAITING, f"{ACCEPTED}; Unclassified", "ACME", "EUR", 100),
    )


def test_open_payables_rollforward(result):
    status_changes = [
        ("old", "Hold", 999),
        ("1", "Closed", 50),
        ("1", "OPEN ", 40),
        ("1", "Hold", 39),
    ]
    status_changes += [
        ("1", "Closed", 9),
        ("1", "Open", 9),
        ("1", " Closed", 8),
        ("1", "Void", 0),
    ]
    actual = result(
        "open_payables_rollforward",
        where="month >= '2023-12-01'",
        invoice=table("inv_id amount currency", ("old", 5, None), ("1", 100, None)),
        status_change=[
            dict(
                change_id=change_id,
                inv_id=inv_id,
                status=status,
                changed_ts=before_run_date(days),
            )
            for change_id, (inv_id, status, days) in enumerate(status_changes)
        ],
    )
    assert actual == as_multiset(
        (date(2023, 12, 1), None, 5, 100, 0, 0, 0, 105, 2),
        (date(2024, 1, 1), None, 105, 0, 100, 100, 0, 105, 2),
        (date(2024, 2, 1), None, 105, 0, 0, 0, 100, 5, 1),
    )
