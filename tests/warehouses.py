"""Helpers for building small test warehouses. All values, including the edge-case strings, are synthetic."""

from __future__ import annotations

import csv
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nearstock.config import CANCELLATION_STATUSES
from nearstock.functions.dates import key_of
from nearstock.sources.schemas import (
    FORECASTS,
    ORDER_FLAGS,
    PRODUCT_LABELS,
    TABLES,
    TEXT,
    build_schema,
)

FULFILMENT_CENTRES = [f"fc{number:02}" for number in range(1, 14)]
SLOTS_PER_TIER = {"l1": 5, "l2": 8, "z1": 10, "z2": 12, "n1": 2}
SLOTS = [
    f"{tier}_{number}"
    for tier, count in SLOTS_PER_TIER.items()
    for number in range(1, count + 1)
]


def _extend_schema(schema: StructType, columns: Sequence[str]) -> StructType:
    return StructType(
        [
            *schema,
            *build_schema(
                **{name: TEXT for name in columns if name not in schema.names}
            ),
        ]
    )


WIDE_COLUMNS = {"geo_dim": SLOTS, "policy_sheet": FULFILMENT_CENTRES}
SCHEMAS = {
    name: _extend_schema(schema, WIDE_COLUMNS.get(name, []))
    for name, schema in TABLES.items()
}

EDGE_CASE_STRINGS = [
    "",
    " ",
    "NA",
    " padded ",
    'a "quote", a comma',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
]
EDGE_CASE_STRINGS += ["é", "e\N{COMBINING ACUTE ACCENT}", "～", "😀"]
INVALID_DATE_KEYS = [
    0,
    -20170530,
    20170431,
    20170229,
    20171301,
    20170500,
    20170532,
    99999999,
    2017053,
]


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write one Parquet file with the table's schema. Missing columns are null and extra columns are strings."""
    schema = _extend_schema(
        SCHEMAS[table], sorted({name for row in rows for name in row})
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_warehouse(warehouse_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write every warehouse table as Parquet and return the directory path. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(warehouse_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(warehouse_dir)


def write_csv_export(
    path: Path, columns: Sequence[str], rows: Sequence[Mapping]
) -> None:
    """Write a CSV file in the planning tools' export format, with nulls encoded as NA."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv_rows = [
            ["NA" if row.get(name) is None else row[name] for name in columns]
            for row in rows
        ]
        csv.writer(file, lineterminator="\n").writerows([columns, *csv_rows])


def _date_range(start: date, count: int, step: int = 1) -> list[date]:
    return [start + timedelta(days=step * i) for i in range(count)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Sample rows from small value pools so that nulls, duplicates, ties, conflicts and boundary dates co-occur."""
    rng = random.Random(seed)
    skus = [f"P{number}" for number in range(14)] + ["p1", "", " ", "NA", "～", "😀"]
    pincodes = [f"0{number}" for number in range(10, 24)]
    centres = [*FULFILMENT_CENTRES[:4]] * 3 + ["fc13", "fc14", "FC03", ""]
    amounts = [
        Decimal(text)
        for text in ("0.00", "0.01", "19.99", "-5.50", "12345678901234.56")
    ]
    counts = [-2, 0, 1, 1, 2, 3, 5, 9, 20]
    boundary_dates = [
        date(2017, 2, 28),
        date(2017, 3, 25),
        date(2017, 3, 26),
        date(2017, 4, 1),
        date(2017, 5, 6),
    ]
    march_dates = _date_range(date(2017, 3, 1), 6, 6)
    reporting_dates = _date_range(date(2017, 5, 26), 10)
    dates = (
        boundary_dates
        + march_dates * 2
        + reporting_dates
        + _date_range(date(2017, 8, 24), 10, 2)
    )
    date_keys = [key_of(day) for day in dates] * 2 + INVALID_DATE_KEYS
    po_date_keys = [
        key_of(day) for day in _date_range(date(2017, 3, 1), 96)
    ] + INVALID_DATE_KEYS
    load_times = [
        datetime(2017, 4, 1) + timedelta(days=30 * month, microseconds=micros)
        for month in range(5)
        for micros in (0, 1)
    ]
    column_pools = {
        "sku": skus,
        "pincode": [*pincodes, "10", "unknown", ""],
        "fc": centres,
        "hosted_fc": centres,
        "bu": ["Home", "Tech", "tech", "", "NA"],
        "category": ["Lamps", "Toys", "toys", ""],
        "brand": ["Acme", "acme", "é", ""],
        "vertical": ["Desk", "～", "😀"],
        "title": EDGE_CASE_STRINGS,
        "geo_zone": ["East", "West", ""],
        "city_tier": ["Metro", "Tier 1"],
        "order_item_id": range(120),
        "shipment_id": range(2),
        "unit_id": range(400),
        "po_id": range(150),
        "product_key": range(34),
        "seller_key": range(6),
        "geo_key": range(22),
        "category_id": [1] * 12 + [21651, 21726],
        "item_type": ["physical"] * 12 + ["PHYSICAL", " physical", "digital"],
        "movement_type": ["national", "national", "National", "local"],
        "sla": [-1.0, 0.0, 1.0, 1.5, 2.5, 3.0, 7.25],
        "date_serial": [*range(42882, 42891)] * 6
        + [*range(42868, 42882)]
        + [-1, 0, 1, 2958465, 2958466],
        "week_num": [18, 18, 19],
        "month_num": [4, 5],
        "po_status": ["approved", "approved", "cancelled", "Cancelled", " closed "],
        "line_status": ["approved", "completed"] * 4 + ["Completed", "draft"],
        "created_at": [
            datetime(2016, 10, 31, 23, 59, 59, 999999),
            datetime(2016, 11, 1),
        ]
        + [datetime(2017, 4, 30) + timedelta(hours=12 * step) for step in range(70)],
        "file_date": _date_range(date(2017, 3, 28), 10, 7) + [date(2017, 5, 17)],
        "reco_date": [
            f"{day.day}/{day.month}/{day.year}"
            for day in _date_range(date(2017, 4, 22), 45)
        ]
        + ["23/05/2017", "16/5/2017 10:00", "16/5/20179", "9/5/2017\nx"]
        + [" 9/5/2017", "31/4/2017", "2017-05-23", "23/5/17", ""],
        "sheet": ["tax", "vendor", "u2s", "lead_time", "lead_time"] * 3
        + ["lead_floor", "min_depth", "exclusion", "Tax"],
        "setting": ["3", "6", " 10.5 ", "40", "NA"],
        "loaded_at": load_times,
        **dict.fromkeys(["offer_flag", "is_first_party"], [1, 1, 1, 1, 0, 2]),
        **dict.fromkeys(ORDER_FLAGS, [0] * 60 + [1, 2]),
        **dict.fromkeys(
            [
                "approve_date_key",
                "approve_max_date_key",
                "reserve_date_key",
                "date_key",
            ],
            date_keys,
        ),
        **dict.fromkeys(["initiated_date_key", "updated_date_key"], po_date_keys),
        **dict.fromkeys(
            ["qty_generated", "qty_recommended", *FORECASTS],
            [0.0, 0.1, 0.2, 1.5, 4.0, 30.0, -1.0],
        ),
    }
    type_pools = {"string": ["a", "b", ""], "bigint": counts, "decimal(18,2)": amounts}

    def generate_rows(
        table: str,
        count: int,
        non_null: Sequence[str] = (),
        id_col: str | None = None,
        **overrides,
    ) -> list[dict]:
        def sample_value(field):
            if field.name not in ("loaded_at", *non_null) and rng.random() < 0.04:
                return None
            return rng.choice(
                overrides.get(field.name)
                or column_pools.get(field.name)
                or type_pools[field.dataType.simpleString()]
            )

        rows = [
            {field.name: sample_value(field) for field in SCHEMAS[table]}
            for _ in range(count)
        ]
        if id_col:
            return [
                {**row, id_col: row_id} for row_id, row in enumerate(rows + rows[:2])
            ]
        return rows + rng.choices(rows, k=count // 8)

    slot_pools = dict.fromkeys(
        SCHEMAS["geo_dim"].names[7:], ["", "0"] * 140 + centres + [" "]
    )
    gate_values = (
        ["1"] * 20 + ["0"] * 8 + [" 0", "1.0", "2", "-1", "-0", "yes", "1e0", "1\n", ""]
    )
    lead_time_values = [
        "0",
        "0",
        "7",
        "7.5",
        " 14 ",
        "21",
        "28",
        "28.1",
        "57",
        "0.5",
        "-3",
        "9" * 25,
        "tbd",
        ".5",
        "NaN",
        "",
    ]
    sheets = generate_rows("policy_sheet", 110, non_null=["sheet"])
    for row in sheets:
        cell_values = lead_time_values if row["sheet"] == "lead_time" else gate_values
        row.update({centre: rng.choice(cell_values) for centre in FULFILMENT_CENTRES})
    # Keep labels consistent across most of a SKU's sales rows; otherwise every SKU would have the same minimum labels.
    sales = generate_rows("sales_day", 1200, units=[*counts, 30, 40])
    labels_by_sku = {}
    for row in sales[:1170]:
        row.update(
            labels_by_sku.setdefault(
                row["sku"], {label: row[label] for label in PRODUCT_LABELS}
            )
        )
    order_statuses = ["delivered", "returned", "cancelled"] * 3 + [
        "Cancelled",
        "created",
        "on_hold",
        "shipped",
    ]
    unit_statuses = ["reserved", "delivered", "dispatched"] * 4 + [
        *CANCELLATION_STATUSES,
        "",
    ]
    return {
        "order_unit": generate_rows(
            "order_unit", 900, non_null=["order_item_id"], unit_status=order_statuses
        ),
        "fulfilment_unit": generate_rows(
            "fulfilment_unit", 900, non_null=["unit_id"], unit_status=unit_statuses
        ),
        "return_fact": generate_rows(
            "return_fact", 90, non_null=["order_item_id"], order_item_id=range(60, 130)
        ),
        "offer_fact": generate_rows("offer_fact", 400, non_null=["order_item_id"]),
        "po_fact": generate_rows(
            "po_fact", 900, non_null=["po_id", "created_at"], id_col="po_line_id"
        ),
        "product_dim": [
            *generate_rows("product_dim", 28, id_col="product_key"),
            {"product_key": 30},
        ],
        "seller_dim": [
            {"seller_key": key, "is_first_party": flag}
            for key, flag in enumerate([1, 1, 1, 0, None])
        ],
        "geo_dim": generate_rows(
            "geo_dim",
            18,
            non_null=["pincode"],
            id_col="geo_key",
            pincode=pincodes,
            **slot_pools,
        ),
        "sales_day": sales,
        "inventory": generate_rows("inventory", 1200, stock=[*counts, 0, 0, 0]),
        "recommendation": generate_rows("recommendation", 1200, non_null=["file_date"]),
        "policy_sheet": sheets,
    }
