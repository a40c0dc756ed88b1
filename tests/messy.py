"""Generate small random source tables that are as dirty as their schemas allow.

All values are synthetic, including the deliberately corrupted texts. They are drawn from small
pools so that nulls, ties, duplicates and boundary values are common. The data is also skewed:
one invoice accounts for a third of the messages.
"""

import random
from datetime import datetime
from decimal import Decimal

from tests.support import Tables, before_run_date

EDGE_CASE_TEXTS = [
    "",
    "  ",
    " padded ",
    'say "no", twice',
    "two\nlines",
    "windows\r\nline",
    "ends in return\r",
    "back\\slash\\",
    "# not a comment",
    "tab\there",
    "Empfänger 12 ungültig 🚚",
    "\\N",
    "null",
    '""',
]
_CARRIERS = (
    ["ACME"] * 8 + ["BOLT"] * 4 + ["acme", "ACME ", "a/b=c", "ŽL7", "", "..", "X" * 300]
)
_CURRENCIES = ["EUR"] * 8 + ["USD", "USD", "eur", "EUR ", ""]
_AMOUNTS = [
    "100",
    "100",
    "100",
    "50",
    "50",
    "0",
    "-25.5",
    "0.0001",
    "33.3333",
    "98765432109.8765",
]
_INVOICE_NUMBERS = [
    "A-1",
    "a1",
    "A 12",
    "A112",
    "A21",
    "B1",
    "1",
    "12",
    "",
    "--",
    "é1",
    "K" * 60,
]
_RESULTS = [
    "Accept",
    "Accept",
    "Reject",
    "Reject",
    "Reject",
    "REJECT ",
    "accept",
    " Reject",
    "Hm",
]
_CONTROL_NUMBERS = [
    "1",
    "000000001",
    "2",
    "5",
    "6",
    "999999999",
    "0000000007",
    "8\n",
    "N/A",
    "٣",
]
_CATEGORIES = [
    "No 824A OR 824B Received",
    "824A Received - Reject",
    "824A ACCEPT 824B NOT RECEIVED",
    "824A Accept 824B Not Received",
    "824B Validation Error ",
    "824B Not Loaded In Provider",
    "Other",
]
_ERRORS = [
    "mismatch 1",
    "MISMATCH  22",
    " mismatch",
    "Invoice has multiple states",
    "e" * 501,
]
_TAGS = [
    "Accept|1",
    "xACCEPT|2accept|3",
    "AccAccept|ept|4",
    "Reject|5",
    "Accept",
    "Accept|",
    "",
]


def generate_messy_tables(seed: int, invoice_count: int = 240) -> Tables:
    rng = random.Random(seed)

    def pick_or_null(pool):
        return None if rng.random() < 0.06 else rng.choice(pool)

    def random_timestamp():
        days = pick_or_null(
            [
                -2,
                0,
                0,
                1,
                1,
                2,
                5,
                5,
                6,
                7,
                8,
                10,
                12,
                14,
                15,
                21,
                45,
                88,
                100,
                160,
                400,
            ]
        )
        if rng.random() < 0.04:
            return rng.choice([datetime(1900, 1, 1), datetime(2023, 3, 12, 2, 30)])
        return (
            None
            if days is None
            else before_run_date(days, microseconds=rng.choice([0, 0, 0, 1, -1]))
        )

    def random_amount():
        text = pick_or_null([*_AMOUNTS, *map(str, range(90, 110))])
        return None if text is None else Decimal(text)

    invoice_ids = [f"INV{i % 2:04d}{i // 2:016d}" for i in range(invoice_count - 3)]
    invoice_ids += ["SHORT", "INV0000" + "7" * 19, ""]
    copy_ids = [f"COPY{i}" for i in range(invoice_count)]
    bill_ids = [f"B{i}" for i in range(invoice_count)]

    def random_invoice_id(hot_share=1 / 3):
        if rng.random() < hot_share:
            return invoice_ids[0]
        valid_id = rng.choice(invoice_ids)
        return pick_or_null(
            [valid_id] * 20
            + [valid_id.lower(), f" {valid_id} ", valid_id[7:23], "UNKNOWN"]
        )

    def random_message(**extra_fields):
        file_fields = dict(
            file_name=pick_or_null(["f1", "f2", "F1", "f3", ""]),
            isa=pick_or_null(_CONTROL_NUMBERS),
        )
        return (
            dict(
                msg_id=pick_or_null(range(-1, 40)),
                inv_id=random_invoice_id(),
                file_ts=random_timestamp(),
                **file_fields,
            )
            | extra_fields
        )

    def generate_with_duplicates(rows_per_invoice, make_row):
        records = [make_row() for _ in range(int(rows_per_invoice * invoice_count))]
        return records + rng.sample(records, len(records) // 10)

    mapped_ids = [inv_id for inv_id in invoice_ids + copy_ids if rng.random() < 0.95]
    invoices = [
        dict(
            inv_id=inv_id,
            status=pick_or_null(
                ["Open"] * 6 + ["OPEN ", " Open", "Closed", "Closed", "closed ", "Void"]
            ),
            due_ts=random_timestamp(),
            vendor=pick_or_null(_CARRIERS),
            inv_key=pick_or_null(_INVOICE_NUMBERS),
            amount=random_amount(),
            currency=pick_or_null(_CURRENCIES),
        )
        for inv_id in invoice_ids
    ]
    invoices[0] |= dict(status="Open", due_ts=before_run_date(200))
    return {
        "invoice": invoices,
        "payment_request": generate_with_duplicates(
            3,
            lambda: random_message(
                request_key=pick_or_null(EDGE_CASE_TEXTS),
                request_currency=pick_or_null(_CURRENCIES),
            ),
        ),
        "post_confirmation": generate_with_duplicates(
            2.5,
            lambda: random_message(
                result_type=pick_or_null(_RESULTS),
                error_message=pick_or_null(EDGE_CASE_TEXTS),
            ),
        ),
        "close_confirmation": generate_with_duplicates(
            1.5,
            lambda: random_message(
                check_num=pick_or_null(
                    [f"C{i}" for i in range(150)] + ["", invoice_ids[1]]
                ),
                paid_amount=random_amount(),
                paid_currency=pick_or_null(_CURRENCIES),
            ),
        ),
        "task_error": generate_with_duplicates(
            2,
            lambda: dict(
                inv_id=random_invoice_id(hot_share=0.02),
                file_name=pick_or_null(["f1", "f2", "f3"]),
                error_message=pick_or_null(_ERRORS * 3 + EDGE_CASE_TEXTS),
            ),
        ),
        "overrides": generate_with_duplicates(
            4,
            lambda: dict(
                inv_id=random_invoice_id(),
                issue_category=pick_or_null(_CATEGORIES),
                owner_override=pick_or_null(
                    ["Customer", "PROVIDER ", "Provider", "Bank", "bank ", ""]
                ),
                review_remarks=pick_or_null(EDGE_CASE_TEXTS),
                reviewed_by=pick_or_null(["ann", "Ann ", "bob"]),
                reviewed_on=random_timestamp(),
            ),
        ),
        "invoice_ext": [
            dict(inv_id=inv_id, inv_nid=nid) for nid, inv_id in enumerate(mapped_ids)
        ],
        "invoice_master": generate_with_duplicates(
            1.7,
            lambda: dict(
                master_nid=pick_or_null(range(invoice_count * 5 // 4)),
                inv_nid=pick_or_null(range(invoice_count * 3 // 4, invoice_count * 2)),
                env_type=pick_or_null(["Payment"] * 4 + ["PAYMENT ", "Audit"]),
            ),
        ),
        "payer_detail": generate_with_duplicates(
            2.5,
            lambda: dict(
                inv_id=pick_or_null(copy_ids),
                fb_id=pick_or_null(bill_ids),
                booking_tag=pick_or_null(_TAGS),
            ),
        ),
        "freight_bill": [
            dict(
                fb_id=bill_id,
                business_unit=pick_or_null(["North", "South", "", "U" * 101]),
                account_number=pick_or_null(["007", "8"]),
                vendor_number=pick_or_null(["009", ""]),
            )
            for bill_id in bill_ids
            if rng.random() < 0.85
        ],
        "cost_element": generate_with_duplicates(
            1.5,
            lambda: dict(
                fb_id=pick_or_null(bill_ids),
                company_code=pick_or_null(["0100", "0200", "0300", ""]),
            ),
        ),
        "owners": [
            dict(
                owner_key=key,
                owner_name=pick_or_null(["A rather long name of an owner", "Short"]),
            )
            for key in ("100-1", "1002", " 100", "200")
        ],
        "status_change": [
            dict(
                change_id=change_id,
                inv_id=random_invoice_id(),
                status=pick_or_null(
                    ["Open", "OPEN ", " Open", "Hold", "Closed", "closed ", "Void"]
                ),
                changed_ts=random_timestamp(),
            )
            for change_id in range(3 * invoice_count)
        ],
    }
