"""Generate small extracts with far more edge cases than real data has.

All people, addresses and malformed values are synthetic. Values have low cardinality, so most
groups contain ties, duplicates and nulls.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from random import Random

from orderlake.schemas import ORDER_COLUMNS

GUEST_CUSTOMER_ID = 7
FIRST_ORDER_ID = 2**53

_STATUSES = [
    "completed",
    " Shipped ",
    "PROCESSING",
    "processing",
    "cancelled",
    " Cancelled",
    None,
]
_UNKNOWN_STATUSES = ["returned", "", "  ", "\tshipped"]
_HEADER = ",".join(ORDER_COLUMNS)
_NOON = datetime(2026, 7, 31, 12)
# Just before daylight saving time skips an hour in the test session's time zone.
_DST_TRANSITION = datetime(2026, 3, 8, 1, 45)


def generate_edge_case_extracts(
    pass_checks: bool = False, seed: int = 1
) -> dict[str, list[dict]]:
    """Generate rows for every extract, keyed by extract name.

    With `pass_checks`, the order history and initial dimensions pass the data quality checks.
    """
    rng = Random(seed)
    history = _generate_order_history(rng, pass_checks)
    customers = _generate_customers(rng, pass_checks)
    next_customers = [
        row for row in customers if rng.random() < 0.5
    ] + _generate_customers(rng, False)[::2]
    files, records = _generate_order_files(rng, history)
    return {
        "order_history": history,
        "crm_customers": customers,
        "crm_customers_next": next_customers,
        "product_catalog": _generate_catalog(rng, pass_checks),
        "catalog_responses": _generate_responses(rng),
        "inventory_feed": _generate_inventory(rng, pass_checks),
        "inventory_archive": _generate_inventory_archive(rng),
        "order_requests": _generate_requests(rng),
        "landing_files": files,
        "landing_orders": records,
        "ingestion_control": _generate_ledger(),
    }


def _maybe_null(rng: Random, value: object, null_rate: float = 0.06) -> object:
    return None if rng.random() < null_rate else value


def _generate_order_history(rng: Random, pass_checks: bool) -> list[dict]:
    null_rate = 0 if pass_checks else 0.06
    rows = []
    for _ in range(450):
        customer_id = _maybe_null(
            rng, rng.choice([GUEST_CUSTOMER_ID, rng.randrange(1, 45)]), null_rate
        )
        base_time = rng.choice(
            [_DST_TRANSITION, _NOON, _NOON - timedelta(rng.randrange(170))]
        )
        order_date = base_time + timedelta(
            seconds=rng.choice([0, 0, 60, 60.000001, 1800, 3601, -86400])
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            quantity = rng.choice([1, 1, 2, 5, 0, -1])
            price = Decimal(rng.choice(["10", "10.005", "0.004", "99.995", "0"]))
            amount = quantity * price + Decimal(
                rng.choice(["0", "0", "0.01", "-0.015", "3"])
            )
            updated_at = order_date + timedelta(hours=rng.choice([0, 0, 1, -48]))
            rows.append(
                {
                    "order_id": FIRST_ORDER_ID + 3 * len(rows),
                    "customer_id": customer_id,
                    "product_id": _maybe_null(
                        rng, rng.choice([1, rng.randrange(18)]), null_rate
                    ),
                    "quantity": _maybe_null(rng, quantity, null_rate),
                    "unit_price": _maybe_null(rng, price),
                    "discount_pct": _maybe_null(
                        rng, Decimal(rng.choice([0, 0, 5, "12.5"]))
                    ),
                    "total_amount": _maybe_null(
                        rng, abs(amount) if pass_checks else amount
                    ),
                    "status": rng.choice(
                        _STATUSES * 3 + ([] if pass_checks else _UNKNOWN_STATUSES)
                    ),
                    "order_date": _maybe_null(rng, order_date),
                    "updated_at": _maybe_null(rng, updated_at),
                }
            )
    rng.shuffle(rows)
    return rows


def _generate_customers(rng: Random, pass_checks: bool) -> list[dict]:
    ids = list(range(1, 40)) + (
        []
        if pass_checks
        else [GUEST_CUSTOMER_ID, GUEST_CUSTOMER_ID, 3, 4, 5, None, None]
    )
    rows = [
        {
            "customer_id": customer_id,
            "first_name": rng.choice(["Ada", " Ada ", "Zoë", "", None]),
            "last_name": rng.choice(["Test", "\tTest", "O'Test, Jr."]),
            "email": rng.choice(
                [f" É{rng.randrange(40)}@Example.test"] * 6 + ["", " "]
            ),
            "state": rng.choice(["tx", " TX ", "CA", "ñm", "", None]),
            "membership_tier": rng.choice(["Basic", " Plus", "plus", None]),
            "created_at": rng.choice(
                ["2026-07-31", " 2025-02-28T23:59:59-06:00", " ", None]
            ),
        }
        for customer_id in ids
    ]
    return rows if pass_checks else [*rows, *rows[:2], {**rows[2], "email": None}]


def _generate_catalog(rng: Random, pass_checks: bool) -> list[dict]:
    ids = list(range(1, 16)) + ([] if pass_checks else [1, 1, 2, 3, None, None])
    rng.shuffle(ids)
    return [
        {
            "record_no": record_no,
            "product_id": product_id,
            "product_name": rng.choice([f' "Ré" {product_id} ', "A\\B", "", None]),
            "category": rng.choice(
                ["Belts", " Belts ", "belts", "Écharpes", "Hats", "", None]
            ),
            "price": _maybe_null(
                rng, Decimal(rng.choice(["10", "10.005", "0.994"])), 0.15
            ),
            "active": rng.choice([True, True, False, None]),
        }
        for record_no, product_id in enumerate(ids)
    ]


def _generate_responses(rng: Random) -> list[dict]:
    def generate_page() -> str:
        records = [
            {
                "product_id": _maybe_null(rng, rng.randrange(1, 9)),
                "product_name": rng.choice([" Belt ", None]),
                "price": rng.choice([10, 10, " 10.004", 10.005, None]),
                "active": rng.choice([True, True, " ON", "t", 0]),
                "colour": {"name": "red"},
            }
            for _ in range(rng.randrange(7))
        ]
        return json.dumps(records)

    bad_responses = {
        2: (500, "[]"),
        4: (None, None),
        5: (200, '[{"product_id": 1'),
        7: (200, '{"product_id": 1}'),
        9: (200, '[{"price": "1e3"}]'),
        10: (200, "[1]"),
    }
    rows = []
    for day in range(1, 11):
        responses = [
            (200, generate_page()),
            (304, generate_page()),
            bad_responses.get(day, (200, "[]")),
        ]
        for page_number, (status, body) in enumerate(responses):
            rows.append(
                {
                    "response_id": len(rows),
                    "pull_date": date(2026, 7, 28) + timedelta(day),
                    "url": f"https://catalog.example.test/products?page={page_number}",
                    "http_status": status,
                    "body": body,
                }
            )
    return rows


def _generate_stock_row(rng: Random, null_rate: float) -> dict:
    warehouses = ["Dallas", " Dallas", "DALLAS", "Reno", "Évry", ""]
    return {
        "product_id": _maybe_null(rng, rng.randrange(1, 20), null_rate),
        "warehouse": _maybe_null(rng, rng.choice(warehouses), null_rate),
        "reorder_level": rng.choice([0, 5, 10, 10, -1, None]),
    }


def _generate_inventory(rng: Random, pass_checks: bool) -> list[dict]:
    quantities = ["0", "0.5", "2.5", "3.5", "10", "11", "40", "90", "-2"]
    timestamps = [
        "2026-07-31T00:00:00",
        "2026-07-30 23:59:59.999999Z",
        "2027-01-01",
        "",
        None,
    ]
    return [
        {
            **_generate_stock_row(rng, 0 if pass_checks else 0.06),
            "quantity_on_hand": _maybe_null(rng, Decimal(rng.choice(quantities))),
            "last_updated": rng.choice(timestamps),
        }
        for _ in range(110)
    ]


def _generate_inventory_archive(rng: Random) -> list[dict]:
    return [
        {
            **_generate_stock_row(rng, 0.06),
            "snapshot_date": date(2026, 7, 31) - timedelta(weeks=rng.randrange(9)),
            "quantity_on_hand": rng.choice([0, 0, 0, 4, 10, 50, -1, None]),
        }
        for _ in range(700)
    ]


def _generate_requests(rng: Random) -> list[dict]:
    rows = [
        {
            "request_id": request_id,
            "batch_date": date(2026, 8, rng.randrange(14, 18)),
            "customer_id": _maybe_null(rng, GUEST_CUSTOMER_ID),
            "product_id": rng.randrange(1, 16),
            "quantity": _maybe_null(rng, rng.choice([1, 3, -2])),
            "discount_pct": _maybe_null(rng, Decimal(rng.choice([0, "12.5", 150, -5]))),
            "status": rng.choice(_STATUSES),
            "order_date": _maybe_null(rng, datetime(2026, 8, 14, 9, 0, 0, 1)),
        }
        for request_id in rng.sample(range(1000), 60)
    ]
    rows[0].update(batch_date=date(2026, 8, 15), product_id=None)
    return rows


def _generate_order_files(
    rng: Random, history: list[dict]
) -> tuple[list[dict], list[dict]]:
    order_ids = [row["order_id"] for row in history[:40]] + list(range(1, 21))

    def make_order(order_id: int | None, day: int, **changes: str | None) -> dict:
        updated_at = _NOON + timedelta(
            hours=24 * day + rng.choice([0, 0, -48, -49, -72, -400])
        )
        suffix = rng.choice(["", "", "Z", ".5+02:00"])
        return {
            "order_id": order_id,
            "customer_id": rng.choice([GUEST_CUSTOMER_ID, 3, 99]),
            "product_id": rng.choice([1, 2, 99]),
            "quantity": rng.choice(["1", "2.0", " 2.5", "+3.5"]),
            "unit_price": rng.choice(["10", "10.005", " ", None]),
            "discount_pct": rng.choice(["0", "12.345"]),
            "total_amount": rng.choice(["10", "0.005", "-0.004", ""]),
            "status": rng.choice([*_STATUSES, ""]),
            "order_date": rng.choice(["2026-07-31", "2026-03-08 02:30:00", None]),
            "updated_at": _maybe_null(rng, updated_at.isoformat() + suffix),
            "extra_value": rng.choice(['a "note",\nin two lines', "C:\\", None]),
            **changes,
        }

    def make_batch(day: int, *extra_rows: dict) -> list[dict]:
        return [
            *(make_order(order_id, day) for order_id in rng.sample(order_ids, 25)),
            *extra_rows,
        ]

    repeated_batch = make_batch(1)
    invalid_orders = [
        make_order(70, 5, status="returned"),
        make_order(71, 5, total_amount="-0.005"),
    ]
    file_contents = {
        "orders_2026-07-31.csv": (_HEADER, make_batch(0)),
        "orders_2026-08-01.csv": (_HEADER, repeated_batch),
        "orders_2026-08-02 é+.csv": (
            ",".join(["note", *reversed(ORDER_COLUMNS)]),
            make_batch(4),
        ),
        "orders_2026-08-03.csv": (
            _HEADER,
            [*repeated_batch, *invalid_orders, make_order(72, 5, quantity=" ")],
        ),
        "orders_2026-08-04.csv": (
            _HEADER,
            make_batch(4, make_order(80, 4), make_order(80, 4)),
        ),
        "orders_2026-08-05.csv": (
            _HEADER,
            make_batch(5, make_order(None, 5), make_order(None, 5)),
        ),
        "orders_2026-08-06.csv": (
            _HEADER,
            make_batch(6, make_order(81, 6, unit_price="1e3")),
        ),
        "orders_2026-08-07.csv": (
            _HEADER,
            make_batch(7, make_order(82, 7, updated_at="2026-02-30")),
        ),
        "orders_2026-08-08.csv": (_HEADER.replace("status", "Status"), make_batch(8)),
        "orders_2026-08-09.csv": (_HEADER, []),
        "orders_2026-08-10.csv": (None, []),
        "Orders_draft.csv": (_HEADER, repeated_batch),
    }
    files = [
        {
            "file_name": name,
            "header_line": header,
            "modified_at": _utc_timestamp(-index),
        }
        for index, (name, (header, _)) in enumerate(file_contents.items())
    ]
    records = [
        {**row, "file_name": name}
        for name, (_, rows) in file_contents.items()
        for row in rows
    ]
    rng.shuffle(records)
    return files, [{**row, "line_id": index} for index, row in enumerate(records)]


def _generate_ledger() -> list[dict]:
    file_states = {
        "orders_2026-07-30.csv": ("FAILED", None, "gone from the folder"),
        "orders_2026-07-31.csv": ("SUCCESS", 3, None),
        "orders_2026-08-01.csv": ("RUNNING", None, None),
        "orders_2026-08-03.csv": ("success", 4, "a status in the wrong case"),
        "orders_2026-08-04.csv": ("FAILED", 5, ""),
    }
    return [
        {
            "file_name": name,
            "source_name": "backfill",
            "status": status,
            "started_at": _utc_timestamp(0),
            "row_count": row_count,
            "error_message": message,
        }
        for name, (status, row_count, message) in file_states.items()
    ]


def _utc_timestamp(offset_hours: int) -> datetime:
    return _NOON.replace(tzinfo=timezone.utc) + timedelta(hours=offset_hours)
