"""Generate a small edge-case archive: low-cardinality keys, many nulls, ties, duplicates and boundary values.

All data, including the corrupted text and the addresses, is synthetic.
"""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterator, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.dimensions import CARRIER_TERMS, DIMENSIONS
from tillhouse.facts import FEEDS, Feed
from tillhouse.operators.changes import CHANGE_TYPES
from tillhouse.sources.archive import DELIVERY_SCANS, LANDING_FILES

NOON = datetime(2025, 8, 30, 12)
DAYS = [
    date(2025, 8, 30),
    date(2025, 9, 1),
    date(2025, 11, 30),
    date(2025, 12, 1),
    date(2025, 12, 31),
]
# Boundary cases: some loads are exactly seven days apart, others seven days plus one microsecond.
LOAD_TIMES = [
    datetime(2025, 8, 25),
    datetime(2025, 9, 1),
    datetime(2025, 9, 8, microsecond=1),
    datetime(2025, 11, 20, 2),
    datetime(2025, 12, 15),
    datetime(2025, 12, 22),
]
CODES = ["toys", " TOYS ", "Öko", "", "  ", "gone"]
AMOUNTS = [Decimal(text) for text in ("0.00", "0.05", "-3.10", "12.50", "1250.00")]

RAW_VALUES = {
    "order_id": [-1, *range(40), 2**63 - 1],
    "item_seq": [0, 1, 2, 3],
    "shipment_id": [1, 2],
    "return_id": list(range(30)),
    "customer_id": list(range(-1, 12)),
    "product_id": [-1, 0, 1, 2, 3, 4],
    "dt": DAYS,
    "order_ts": [
        NOON + timedelta(minutes=minutes)
        for minutes in (0, 30, 60, 90.01, 120, 2140, 2170, 30_000)
    ],
    "quantity": [
        "1",
        "4",
        "Two",
        " two",
        "3.0",
        " 2 ",
        "2.9",
        "-1",
        "+7",
        "-0.5",
        "0",
        "three",
        "1234567890",
        "",
    ],
    "unit_price": [
        "1250",
        "7",
        "₹1,250",
        " 12 each",
        "$12.50",
        "-5",
        "n/a",
        "१२",
        "0000000001",
        "1.2.3",
        "",
    ],
    "unit_price_currency": ["INR", "INR", "USD", "inr"],
    "discount_pct": ["10%", "0", " 15 ", "7.5%", "-5%", "none", ""],
    "tax_amount": AMOUNTS,
    "refund_amount": AMOUNTS,
    "price": AMOUNTS,
    "channel": ["web", "app", "WEB", " app", "Store"],
    "coupon_code": ["SAVE10", "save10", " FÊTE ", ""],
    "order_dt": [
        "2025-08-30",
        " 2025-09-01 ",
        "2025-12-31",
        "31-12-2024",
        "2025-02-30",
        "2025-8-3",
        "n/a",
        "",
    ],
    "return_ts": [
        "2025-09-14 23:59:59",
        "2025-09-14T23:59:59Z",
        " 2025-09-14 23:59:59.000 ",
        "2025-09-15 00:00:00",
        "2025-08-30 01:00:00.5",
        "2025-08-29 10:00:00",
        "2025-09-14 24:00:00",
        "2025-09-14",
        "",
    ],
    "carrier": ["bluedart", " BlueDart ", "\tDelhivery", "DHL\xa0", "Colissimo é", ""],
    "reason": ["damaged", " Damaged ", 'too "small", really', "размер", "  "],
    "rescued_data": [
        '{"dt":"31-12-2025","warehouse":" WH-1"}',
        '{"dt":"30-02-2025"}',
        '{"Warehouse":null,"a.b":{"dt":"01-01-2025"}}',
        '{"dt":"31-12-2025"',
        '{"dt":"31-12-2025"} and more',
        '[{"dt":"31-12-2025"}]',
        "{}",
        "",
    ],
    "email": [
        *(f"user{i}@example.com" for i in range(6)),
        " User1@Example.com ",
        "n/a",
        "",
    ],
    "shipping_address": [
        *(f"{i} Example Road" for i in range(6)),
        " 1 EXAMPLE ROAD",
        "",
    ],
    "country": ["in", " IN", "de", ""],
    "registered_at": [NOON],
    "delivered_at": [NOON + timedelta(days=days) for days in (-1, 2.4999, 2.5, 4, 200)],
    "agreed_days": [0, 2, 150],
    **dict.fromkeys(
        ["sku", "category_code", "brand_code", "category_name", "brand_name"], CODES
    ),
}
CLEANED_VALUES = {
    **RAW_VALUES,
    "order_id": list(range(8)),
    "quantity": [-1, 0, 1, 3],
    "unit_price": AMOUNTS,
    "discount_pct": [Decimal("10.00"), Decimal("7.50"), Decimal("0.00")],
    "order_dt": DAYS,
    "return_ts": [NOON + timedelta(days=days) for days in (-1, 15, 16)],
    "carrier": ["BLUEDART", "DHL", "É", ""],
}
EXTRA_FIELDS = [
    "#123",
    "007",
    " 5",
    "1" * 22,
    "12,40",
    "1.005",
    "31-12-2024",
    'say "hi"',
    '"',
]


def _sample_row(
    rng: random.Random, values_by_column: Mapping[str, Sequence], columns: Sequence[str]
) -> dict:
    return {
        column: None if rng.random() < 0.07 else rng.choice(values_by_column[column])
        for column in columns
    }


def _generate_records(
    rng: random.Random, columns: Sequence[str], count: int
) -> Iterator[dict]:
    for record_id in range(-count, 0):
        lineage = {
            "record_id": record_id,
            "file_path": rng.choice("abc"),
            "ingested_at": rng.choice(LOAD_TIMES),
        }
        yield from [{**_sample_row(rng, RAW_VALUES, columns), **lineage}] * rng.choice(
            [1, 1, 1, 3]
        )


def _generate_changes(rng: random.Random, feed: Feed) -> Iterator[dict]:
    for _ in range(250):
        version = rng.choice([0, 1, 1000, 1001, 1200, 1201])
        commit = {
            "commit_version": version,
            "commit_timestamp": NOON + timedelta(hours=version // 2),
        }
        row = {
            **_sample_row(rng, CLEANED_VALUES, feed.columns),
            "change_type": rng.choice([*CHANGE_TYPES, "INSERT"]),
        }
        yield from [{**row, **commit}] * rng.choice([1, 1, 1, 2])


def _generate_file_text(rng: random.Random, feed: Feed) -> str:
    columns = list(feed.columns)
    header = rng.choice(
        [
            columns,
            columns,
            columns[::-1],
            columns[:-1],
            [*columns[:2], "sku", *columns[2:]],
        ]
    )
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerows([[]] * rng.choice([0, 0, 2]))
    writer.writerow(
        [column.upper() if rng.random() < 0.03 else column for column in header]
    )
    for _ in range(rng.choice([0, 5, 20])):
        values = _sample_row(rng, RAW_VALUES, header).values()
        fields = [
            rng.choice(EXTRA_FIELDS) if rng.random() < 0.04 else value
            for value in values
        ]
        writer.writerow(
            rng.choice([fields] * 6 + [fields[:-2], [*fields, "", "surplus"], []])
        )
    return rng.choice(["", "\ufeff"]) + rng.choice(
        [buffer.getvalue(), buffer.getvalue().rstrip("\r\n")]
    )


def _generate_files(rng: random.Random) -> Iterator[dict]:
    for feed in FEEDS:
        texts = [
            "",
            "\n\r\n",
            "\ufeff",
            *(_generate_file_text(rng, feed) for _ in range(14)),
        ]
        for file_index, text in enumerate(texts):
            name = (
                rng.choice(["part", "_part", ".part", "a b+c%20", "é[1]*" * 30])
                + f"-{file_index}"
            )
            suffix = rng.choice([".csv"] * 6 + [".CSV", ".csv.tmp"])
            path = f"{feed.name}/odd/{name}{suffix}"
            yield {
                "file_path": path,
                "feed": feed.name,
                "modified_at": rng.choice(LOAD_TIMES[:3]),
                "file_text": text,
            }


def write_edge_case_archive(
    output_dir: Path, source_dir: str, keep_rows: bool = False, seed: int = 11
) -> str:
    """Write edge-case rows using the table schemas in ``source_dir``, including the source rows if ``keep_rows`` is set."""
    rng = random.Random(seed)
    tables = {LANDING_FILES: _generate_files(rng)}
    for feed, count in zip(FEEDS, (300, 80, 250)):
        tables[feed.bronze_archive] = _generate_records(
            rng, [*feed.columns, "rescued_data"], count
        )
        tables[feed.changes_archive] = _generate_changes(rng, feed)
    for dimension in (*DIMENSIONS, CARRIER_TERMS):
        tables[dimension.archive] = _generate_records(rng, dimension.columns, 25)
    tables[DELIVERY_SCANS] = _generate_records(
        rng, ["order_id", "shipment_id", "delivered_at"], 80
    )
    for name, rows in tables.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(list(rows), source_table.schema)
        pq.write_table(
            (
                pa.concat_tables([source_table, edge_case_table])
                if keep_rows
                else edge_case_table
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
