"""Test the reconciliation business rules against manually calculated detail rows.

Each scenario defines one invoice. By default, the invoice is open, was due and forwarded ten days
ago, and has no other activity. All scenarios are processed in a single reconciliation run.
"""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from duewatch import Reconciliation, RunConfig, Sources
from duewatch.config import PINNED_RUN
from duewatch.reconciliation.details import DETAIL_FIELDS, find_constraint_violations
from duewatch.reconciliation.owners import get_owner_name
from duewatch.sources.schemas import FEEDS
from tests.support import before_run_date, row_multiset, make_sources, rows

UNANSWERED = "No 824A OR 824B Received"
REJECTED = "824A Received - Reject"
ACCEPTED = "824A Accept 824B Not Received"
FAILED = "824B Validation Error"
NOT_LOADED = "824B Not Loaded In Provider"
NO_ATTRIBUTES = dict(
    booking_key="",
    business_unit="",
    account_number="",
    vendor_number="",
    company_code="",
)


def make_reject(msg_id=1, reason="blocked"):
    return dict(msg_id=msg_id, result_type="Reject", error_message=reason)


def make_review(category, owner, days_ago=3, **fields):
    return (
        dict(
            issue_category=category,
            owner_override=owner,
            reviewed_on=before_run_date(days_ago),
        )
        | fields
    )


def load_error_scenario(message, owner):
    return dict(
        payments=[{}],
        errors=[dict(error_message=message)],
        expect=[dict(issue_category=FAILED, issue_owner=owner, issue_details=message)],
    )


def booking_tag_scenario(tag, expected_key):
    return dict(bills=[dict(booking_tag=tag)], expect=[dict(booking_key=expected_key)])


SCENARIOS = {
    "no answer": dict(
        expect=[
            dict(
                issue_category=UNANSWERED,
                payment_state="Forwarded",
                issue_owner="Customer",
                days_past_due=10,
                forwarded_info="Filename: r - ISA: 1",
                post_received="NO",
                close_received="NO",
                review_remarks="",
                reviewed_on=None,
                **NO_ATTRIBUTES,
            )
        ]
    ),
    "closed": dict(invoice=dict(status="Closed"), expect=[]),
    "status with a leading space": dict(invoice=dict(status=" Open"), expect=[]),
    "status padded and in capitals": dict(invoice=dict(status="OPEN  "), expect=[{}]),
    "due at the start of the run date": dict(
        invoice=dict(due_ts=before_run_date(0)), expect=[]
    ),
    "due a moment earlier": dict(
        invoice=dict(due_ts=before_run_date(microseconds=1)),
        expect=[dict(days_past_due=1)],
    ),
    "no due date": dict(invoice=dict(due_ts=None), expect=[]),
    "never forwarded": dict(requests=[], expect=[]),
    "request without an id": dict(requests=[dict(msg_id=None)], expect=[]),
    "largest id wins over newest time": dict(
        requests=[{}, dict(msg_id=2, file_ts=before_run_date(20))],
        expect=[dict(days_since_forwarded=20)],
    ),
    "repeated request row": dict(requests=[{}, {}], expect=[{}]),
    "request rows that differ unseen": dict(
        requests=[{}, dict(request_key="2")], expect=[{}, {}]
    ),
    "two rejects": dict(
        answers=[make_reject(1, "old"), make_reject(2, "new")],
        expect=[
            dict(
                issue_category=REJECTED,
                issue_owner="Customer",
                post_action="Reject - new",
            )
        ],
    ),
    "reject without a reason": dict(
        answers=[make_reject(reason=None)],
        expect=[dict(issue_category=REJECTED, post_action=None)],
    ),
    "an old accept cancels a new reject": dict(
        answers=[{}, make_reject(2)],
        expect=[dict(issue_category=ACCEPTED, issue_owner="Provider")],
    ),
    "an answer without an id cancels a reject but does not count": dict(
        answers=[dict(msg_id=None), make_reject(2)],
        expect=[dict(issue_category=UNANSWERED)],
    ),
    "a null result cancels a reject and has no grace": dict(
        invoice=dict(due_ts=before_run_date(1)),
        answers=[dict(result_type=None), make_reject(2)],
        expect=[dict(issue_category=None, payment_state=None, issue_owner="Customer")],
    ),
    "two results other than reject": dict(
        answers=[{}, dict(msg_id=2, result_type="Pending")],
        expect=[dict(issue_category=ACCEPTED), dict(issue_category=None)],
    ),
    "answer without a file name": dict(
        answers=[dict(file_name=None)],
        expect=[
            dict(issue_category=UNANSWERED, post_received="NO", post_action="Accept")
        ],
    ),
    "paid after a reject": dict(
        answers=[make_reject()],
        payments=[{}],
        expect=[
            dict(
                issue_owner="Provider",
                post_action="Accept",
                close_info="Filename: b - ISA: 2",
            )
        ],
    ),
    "paid without an answer": dict(
        payments=[{}],
        expect=[dict(issue_category=NOT_LOADED, close_received="YES", close_info=None)],
    ),
    "mismatch error": load_error_scenario("MISMATCH x", "Provider"),
    "multiple states error": load_error_scenario(
        "Invoice has multiple states: 2", "Provider"
    ),
    "mismatch later in the error": load_error_scenario("Amount mismatch", "Customer"),
    "empty error": load_error_scenario("", "Customer"),
    "error of another file": dict(
        payments=[{}],
        errors=[dict(file_name="other", error_message="x")],
        expect=[dict(issue_category=NOT_LOADED)],
    ),
    "reporting a check again clears its error": dict(
        payments=[{}, dict(msg_id=2, file_name="again")],
        errors=[dict(error_message="x")],
        expect=[dict(issue_category=NOT_LOADED)],
    ),
    "two checks": dict(
        payments=[{}, dict(check_num=None)],
        expect=[dict(check_num="C1"), dict(check_num=None)],
    ),
    "no grace for a reject": dict(
        invoice=dict(due_ts=before_run_date(1)), answers=[make_reject()], expect=[{}]
    ),
    "grace for an accept": dict(
        invoice=dict(due_ts=before_run_date(1)), answers=[{}], expect=[]
    ),
    "grace for a payment, even if reviewed": dict(
        invoice=dict(due_ts=before_run_date(1)),
        payments=[{}],
        reviews=[make_review(NOT_LOADED, "Bank")],
        expect=[],
    ),
    "grace ends on the second day": dict(
        invoice=dict(due_ts=before_run_date(2)), answers=[{}], expect=[{}]
    ),
    "a stale review does not hide an older one": dict(
        reviews=[
            make_review(UNANSWERED.upper(), "provider ", 5),
            make_review(REJECTED, "Bank", 1),
        ],
        expect=[
            dict(
                issue_owner="Provider",
                reviewed_by="analyst",
                reviewed_on=before_run_date(5),
            )
        ],
    ),
    "tied reviews": dict(
        reviews=[make_review(UNANSWERED, "Provider"), make_review(UNANSWERED, "Bank")],
        expect=[dict(issue_owner="Bank")],
    ),
    "a review overrules the routing of accepts": dict(
        answers=[{}],
        reviews=[make_review(ACCEPTED, "Customer")],
        expect=[dict(issue_owner="Customer")],
    ),
    "a review's nulls count": dict(
        reviews=[make_review(UNANSWERED, None, review_remarks=None)],
        expect=[dict(issue_owner=None, review_remarks=None)],
    ),
    "one review wins per invoice, not per category": dict(
        payments=[{}, dict(check_num="C2", file_name="clean")],
        errors=[dict(error_message="x")],
        reviews=[make_review(FAILED, "Bank", 5), make_review(NOT_LOADED, "Carrier", 1)],
        expect=[
            dict(issue_category=FAILED, issue_owner="Customer"),
            dict(issue_category=NOT_LOADED, issue_owner="Carrier"),
        ],
    ),
    "marked tag": booking_tag_scenario("Accept|B1", "B1"),
    "markers inside a tag": booking_tag_scenario("xACCEPT|1accept|2", "x12"),
    "unmarked tag": booking_tag_scenario("Reject|B1", ""),
    "chain of nulls": dict(
        bills=[{}], expect=[NO_ATTRIBUTES | dict(business_unit=None)]
    ),
    "no cost element": dict(
        bills=[dict(business_unit="U", codes=[])], expect=[NO_ATTRIBUTES]
    ),
    "audit copy": dict(
        env_type="Audit", bills=[dict(business_unit="U")], expect=[NO_ATTRIBUTES]
    ),
    "all attributes come from the first complete chain": dict(
        bills=[
            dict(business_unit="A", codes=[]),
            dict(business_unit="Z", account_number="9", codes=[None, "8", "7"]),
            dict(business_unit="B", account_number="1", codes=["1"]),
        ],
        expect=[dict(business_unit="Z", account_number="9", company_code="7")],
    ),
    "no carrier and a long number": dict(
        invoice=dict(vendor=None, inv_key="9" * 51),
        expect=[dict(vendor=None, inv_key="9" * 51)],
    ),
}
SCENARIO_INVOICE_IDS = {
    name: f"INV0001{index:016d}" for index, name in enumerate(SCENARIOS)
}


def build_scenario_tables():
    tables = defaultdict(list)
    table_by_section = dict(zip(("requests", "answers", "payments"), FEEDS))
    table_by_section |= {"errors": "task_error", "reviews": "overrides"}
    for nid, (name, scenario) in enumerate(SCENARIOS.items(), start=1):
        master_key, copy_key = dict(inv_id=SCENARIO_INVOICE_IDS[name]), dict(
            inv_id=f"COPY{nid}"
        )
        scenario = {"requests": [{}], "env_type": "Payment", **scenario}
        tables["invoice"].append(master_key | scenario.get("invoice", {}))
        for section, table in table_by_section.items():
            tables[table] += [master_key | row for row in scenario.get(section, [])]
        tables["invoice_ext"] += [
            master_key | dict(inv_nid=nid),
            copy_key | dict(inv_nid=-nid),
        ]
        link = dict(master_nid=nid, inv_nid=-nid, env_type=scenario["env_type"])
        tables["invoice_master"].append(link)
        for index, bill_fields in enumerate(scenario.get("bills", [])):
            bill = dict(fb_id=f"B{nid}-{index}", codes=[None]) | bill_fields
            tables["payer_detail"].append(copy_key | bill)
            tables["freight_bill"].append(bill)
            tables["cost_element"] += [
                bill | dict(company_code=code) for code in bill["codes"]
            ]
    return tables


@pytest.fixture(scope="module")
def run(spark):
    return Reconciliation(make_sources(spark, **build_scenario_tables()), PINNED_RUN)


@pytest.fixture(scope="module")
def details(run):
    return run.details.collect()


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario(details, name):
    expected = SCENARIOS[name]["expect"]
    columns = list(expected[0]) if expected else []
    actual = [
        tuple(row[column] for column in columns)
        for row in details
        if row.inv_id == SCENARIO_INVOICE_IDS[name]
    ]
    assert Counter(actual) == Counter(tuple(row.values()) for row in expected)


def test_details_match_declared_schema(run):
    assert run.details.dtypes == [(field.name, field.type) for field in DETAIL_FIELDS]


def test_constraint_violations_are_reported(run):
    inv_id = SCENARIO_INVOICE_IDS["no carrier and a long number"]
    assert sorted(rows(find_constraint_violations(run.details))) == [
        (inv_id, "inv_key", "too_long", 1, 51),
        (inv_id, "vendor", "null", 1, None),
    ]


def test_config_overrides_labels_grace_period_and_isa_control_number(run):
    config = replace(
        PINNED_RUN, provider_label="Hub", grace_days=0, close_info_isa="close"
    )
    rows_by_id = {
        row.inv_id: row for row in Reconciliation(run.sources, config).details.collect()
    }
    paid_row = rows_by_id[SCENARIO_INVOICE_IDS["paid without an answer"]]
    assert (paid_row.issue_category, paid_row.issue_owner) == (
        "824B Not Loaded In Hub",
        "Hub",
    )
    assert paid_row.close_info == "Filename: b - ISA: 3"
    assert rows_by_id[SCENARIO_INVOICE_IDS["grace for an accept"]].issue_owner == "Hub"


@pytest.mark.parametrize(
    "wrong", [dict(close_info_isa="both"), dict(provider_label="customer ")]
)
def test_invalid_config_raises_value_error(wrong):
    with pytest.raises(ValueError):
        RunConfig(**wrong)


def test_details_are_unaffected_by_duplicate_and_reordered_rows(spark, messy_folder):
    sources = Sources.from_folder(spark, messy_folder)
    unkeyed_tables = [
        *FEEDS,
        "task_error",
        "overrides",
        "invoice_master",
        "payer_detail",
        "cost_element",
    ]
    duplicated = {
        name: sources[name].union(sources[name]).repartition(3)
        for name in unkeyed_tables
    }
    assert row_multiset(
        Reconciliation(sources.replace(**duplicated), PINNED_RUN).details
    ) == row_multiset(Reconciliation(sources, PINNED_RUN).details)


def test_owner_lookup_always_returns_one_row(spark):
    owners_df = make_sources(
        spark, owners=[dict(owner_key="100-1", owner_name="N" * 25)]
    )["owners"]
    assert rows(get_owner_name(owners_df)) == [("100", 1, "N" * 20)]
    assert rows(get_owner_name(owners_df, key_prefix="2")) == [("2", 0, None)]
