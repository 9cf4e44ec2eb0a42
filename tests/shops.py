"""Synthetic shop datasets for tests. All names, addresses and phone numbers are fictitious."""

import csv
import io
import itertools
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampNTZType

from tillscope.operators.staff import StaffRules
from tillscope.sources.schemas import (
    EXPORT_FIELDS,
    INPUT_SCHEMAS,
    LINE_COLUMNS,
    LONG,
    TEXT,
    build_schema,
)

SCHEMAS = INPUT_SCHEMAS | {
    "promo_sheet": StructType(
        [*INPUT_SCHEMAS["promo_sheet"], *build_schema(channel=TEXT)]
    ),
    "product_catalog": StructType(
        [*INPUT_SCHEMAS["product_catalog"], *build_schema(product_line=TEXT)]
    ),
}
LINE_SCHEMA = build_schema(row_seq=LONG, **LINE_COLUMNS)


def _coerce_value(value: object, data_type: object) -> object:
    if value is not None and isinstance(data_type, DecimalType):
        return Decimal(str(value))
    if isinstance(value, str) and isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(value)
    if isinstance(value, str) and isinstance(data_type, DateType):
        return date.fromisoformat(value)
    return value


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from partial rows. Missing columns are null, except `row_seq`, which counts from 1."""
    numbered_rows = [
        {"row_seq": position, **row} for position, row in enumerate(rows, start=1)
    ]
    columns = {
        field.name: [
            _coerce_value(row.get(field.name), field.dataType) for row in numbered_rows
        ]
        for field in schema
    }
    return pa.table(columns, schema=to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, rows: list[dict]
) -> DataFrame:
    """Build a DataFrame with `make_arrow_table`. `schema` is a StructType or the name of an input table."""
    schema = SCHEMAS[schema] if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def staff_rules(spark: SparkSession, **texts_by_kind: list[str]) -> StaffRules:
    """Build staff rules from the match texts given for each rule kind."""
    rules = [
        {"rule_kind": kind, "match_text": text}
        for kind, texts in texts_by_kind.items()
        for text in texts
    ]
    return StaffRules.from_table(make_dataframe(spark, "staff_rules", rules))


def write_shop(
    folder: Path, lists: dict[str, list] | None = None, **tables: list[dict]
) -> str:
    """Write the input tables as Parquet. Omitted tables are empty; `lists` holds the audience sheet's columns."""
    folder.mkdir(exist_ok=True)
    lists = lists or {"unsent": []}
    tables["audience_sheet"] = [
        dict(zip(lists, cells)) for cells in itertools.zip_longest(*lists.values())
    ]
    schemas = SCHEMAS | {
        "audience_sheet": build_schema(row_seq=LONG, **dict.fromkeys(lists, TEXT))
    }
    for name, schema in schemas.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def row(
    order_id: str | None,
    sku: str | None = "A",
    quantity: int | None = 1,
    price: object = 10,
    **overrides: object,
) -> dict:
    """Build an order export row with default values."""
    defaults = {"email": "ann@shop.example", "created_timestamp": "2020-03-11 12:00:00"}
    return {
        "transaction_id": order_id,
        "sku": sku,
        "sku_qty": quantity,
        "sku_baseprice": price,
        **defaults,
        **overrides,
    }


def line(order_id: str, sku: str | None = "A", **overrides: object) -> dict:
    """Build a retail line item for the transaction master with default values."""
    return row(order_id, sku, sku_wholesale=0, sku_free=0, sku_revenue=10.0) | overrides


def csv_bytes(
    records: list[list], encoding: str = "utf-8", line_terminator: str = "\n"
) -> bytes:
    """Serialize records to CSV bytes. An empty record produces a blank line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(records)
    return buffer.getvalue().encode(encoding)


SKUS = ["A", "B", "C", "D", "E", "F", "G", "H", "1:2", "é", "￮", "\U0001f9f4"]
EDGE_CASE_SKUS = [None, "", " ", "a", "A ", "All", "ALL"]
EMAILS = [f"buyer{number}@shop.example" for number in range(40)]
STAFF_EMAILS = ["\tboss@shop.example ", "x@staff.example"]
EDGE_CASE_EMAILS = [
    None,
    "",
    "NotRecorded",
    " notrecorded\t",
    "BUYER1@shop.example",
    *STAFF_EMAILS,
]
EDGE_CASE_PHONES = ["000-000-0000", "n/a", "123 456"]
ITEM_NAMES = [
    None,
    "",
    "Tulip Sunscreen SPF 30 - 6.5 FL OZ",
    "WHOLESALE Lip Bundle 3 x 30 ml",
    'Cooling Gel, 2 Gel Packs "0g"',
    "Face Wash 1.2.5oz\r\nnote: c\\o, back door",
    "Crème Scrub 4  oz 12g.",
]
PROMOS = [
    "Mother's Day",
    "[Test] a.b",
    'The "Big", `One`',
    "é",
    "￮",
    "\U0001f381",
    "",
    "plain",
    "late",
    "unlisted",
]


def _make_edge_case_order(rng: random.Random, order_id: str) -> list[dict]:
    created_at = datetime(2024, 3, 10, 2, 30) + timedelta(
        days=rng.choice([*range(0, 297, 3), *range(100, 130)])
    )
    email = rng.choice([*EMAILS, *EDGE_CASE_EMAILS, *["relay@shop.example"] * 15])
    skus = rng.choice(
        [["A", "B"], ["B", "C", "A"], ["C", "D"], ["D", "E"], [], []]
    ) + rng.sample(SKUS + EDGE_CASE_SKUS, 1)
    rows = [
        row(
            rng.choice([order_id] * 30 + [None]),
            sku,
            rng.choice([1, 1, 1, 2, 3, 0, -1, None]),
            rng.choice(
                ["10", "10", "20", "0.01", "33.33", "12.50", "8", "8", "0", "-5", None]
            ),
            email=rng.choice([email] * 12 + [None, EMAILS[0]]),
            created_timestamp=rng.choice(
                [created_at] * 12
                + [None, created_at + timedelta(days=31, microseconds=1)]
            ),
            item_name=rng.choices(ITEM_NAMES, [3, 1, 5, 1, 5, 5, 5])[0],
        )
        for sku in skus
    ]
    for header_row in rng.choices(rows, k=rng.choice([1, 1, 1, 1, 0, 2])):
        header_row.update(
            subtotal=rng.choice(["20", "30", "10", "18", "0", "-1"]),
            trans_discount_amount=rng.choice([None, "0", "2.50", "10", "20", "-1"]),
            trans_taxes=rng.choice([None, "0", "1.11"]),
            shipping_method=rng.choice(
                [None, "Free Shipping", "free shipping", "Standard"]
            ),
            discount_code=rng.choice(
                [None, "", "SAVE", " save ", "none", "Other", "UNKNOWN"]
            ),
            financial_status=rng.choice([None, "paid", "refunded"]),
            shipping_street=rng.choice([None, "1 Staff Way", *["2 Main St"] * 10]),
            billing_name=rng.choice(
                [
                    None,
                    "",
                    "Zoë  Ek",
                    " zoë\tek",
                    *(f"Name {number}" for number in range(400)),
                ]
            ),
            billing_street=rng.choice(
                [None, "", "2 Main St", "2 Main St", "2 MAIN ST\t", "3 Side St"]
            ),
            billing_phone=rng.choice(
                [None] * 9 + [*EDGE_CASE_PHONES, f"+999 100 {rng.randrange(400)}"]
            ),
            billing_city=rng.choice([None, "", "Glusakur", "Bikrolath"]),
            billing_province=rng.choice([None, "", 'North, "Upper"\n']),
        )
    return rows + rng.choices(rows, k=rng.choice([0, 0, 0, 1]))


def _make_edge_case_files(rng: random.Random, rows: list[dict]) -> list[dict]:
    # Unparseable values and malformed records are injected deliberately.
    edge_case_timestamps = ["2023-02-30 10:00:00", "3/10/2023", "3/10/2023 24:00"]
    dirty_values = [
        "two",
        "$5",
        "1,000.00",
        "1.234",
        "NaN",
        *edge_case_timestamps,
        " 1",
        "9" * 25,
    ]
    contents = [b"", b"\xef\xbb\xbf", b"Name,Email\n#1,ann@shop.example\n"]
    for start in range(0, len(rows) + 1, 40):
        fields = rng.sample(
            [*EXPORT_FIELDS, ("Notes", "item_name", TEXT)], len(EXPORT_FIELDS) + 1
        )
        records = [[header for header, _, _ in fields]]
        for source_row in rows[start : start + 40]:
            record = [
                (
                    rng.choice(dirty_values)
                    if rng.random() < 0.02
                    else source_row.get(name)
                )
                for _, name, _ in fields
            ]
            records.append(
                rng.choice([record] * 12 + [record[1:], [*record, ""], [], [" "]])
            )
        contents.append(
            csv_bytes(
                records, rng.choice(["utf-8", "utf-8-sig"]), rng.choice(["\n", "\r\n"])
            )
        )
    contents += [contents[0], contents[3], contents[3], contents[4].rstrip(b"\r\n")]
    rng.shuffle(contents)
    return [
        {"file_id": 3 * index, "file_name": "kiosk.csv", "file_bytes": content}
        for index, content in enumerate(contents)
    ]


def _make_edge_case_address_books() -> list[dict]:
    full_book = [
        ["EMAIL", "Billing Name", "Billing Zip", "Billing Province", "Notes"],
        ["zoe@shop.example", " Zoë \x85", "'00123", "", 'two\r\nlines, "quoted" \\'],
        [],
        ["short@shop.example", "Too Few"],
        ["", "", "", "", ""],
    ]
    books = [
        full_book,
        full_book,
        [["Billing Name", "EMAIL"], ["Åsa", "asa@shop.example"]],
        [],
    ]
    contents = [csv_bytes(book, "latin-1", "\r\n") for book in books]
    return [
        {"file_id": index, "file_name": "book.csv", "file_bytes": content}
        for index, content in enumerate(contents)
    ]


def _make_edge_case_promo(rng: random.Random, event_name: str | None) -> dict:
    start = date(2024, 6, 1) + timedelta(rng.randrange(50))
    end = start + timedelta(rng.choice([0, 1, 6, 20, -1]))

    def make_date_string(day: date) -> str | None:
        us_date = f"{day.month}/{day.day}/{day.year}"
        valid_dates = [str(day), f" {day} 00:00:00 ", us_date, f"{us_date} 9:30"]
        return rng.choice([*valid_dates * 3, None, "TBD", "2024-02-30"])

    return {
        "event_name": event_name,
        "start_date": make_date_string(start),
        "end_date": make_date_string(end),
        "code": rng.choice([None, "SAVE", " Save", "['OTHER']", ""]),
        "content": rng.choice([None, "Don't miss [it]", 'a "b",\nc']),
        "stated_audience": rng.choice(
            [None, "", " 120 ", "1,200", "~5", "7.5", "1e3", "NaN"]
        ),
        "channel": rng.choice([None, "email"]),
    }


def make_edge_case_shop(seed: int) -> dict:
    """Generate `write_shop` keyword arguments for a dataset in which every edge case occurs frequently."""
    rng = random.Random(seed)
    export = [
        record
        for number in range(700)
        for record in _make_edge_case_order(rng, f"#{number}")
    ]
    rng.shuffle(export)
    reexports = [
        {
            **record,
            "exported_at": datetime(2025, 1, export_day),
            "sku": rng.choice([record["sku"]] * 9 + ["NEW"]),
        }
        for export_day in (13, 6, 20, 27)
        for number in rng.sample(range(670, 710), 20)
        for record in _make_edge_case_order(rng, f"#{number}")
    ]
    reexports = [
        {**record, "row_seq": position} for position, record in enumerate(reexports)
    ]
    categories = [
        "SUNSCREEN",
        "BALM",
        "LOTION",
        "SCRUB",
        "OTHER",
        "Last Chance",
        "balm",
        None,
    ]
    brands = ["Acme", "acme", "A.c`me", "", "email", None]
    return {
        "order_export": [
            {**record, "row_seq": 7 * position - 100}
            for position, record in enumerate(export)
        ][::-1],
        "order_reexports": reexports + rng.sample(reexports, 30),
        "export_files": _make_edge_case_files(rng, export[:200]),
        "address_books": _make_edge_case_address_books(),
        "promo_sheet": [
            _make_edge_case_promo(rng, name) for name in [*PROMOS[:-1], None] * 2
        ],
        "promo_products": [
            {"event_name": name, "sku": sku}
            for name in [*PROMOS, None]
            for sku in rng.choices(SKUS[:5] * 2 + SKUS + EDGE_CASE_SKUS, k=6)
        ],
        "lists": {
            name: rng.choices(
                EMAILS + EDGE_CASE_EMAILS + [" ", "relay@shop.example"], k=60
            )
            for name in PROMOS[:5] + PROMOS[-2:]
        },
        "product_catalog": [
            {
                "sku": sku,
                "hier1_type": categories[index % len(categories)],
                "product_line": brands[index % len(brands)],
            }
            for index, sku in enumerate([*SKUS, "never sold"])
        ],
        "staff_rules": [
            {"rule_kind": kind, "match_text": text}
            for kind, text in [
                ("email_contains", "@staff."),
                ("email_contains", "r.@"),
                ("email_equals", "boss@shop.example"),
                ("email_equals", "boss@shop.example"),
                ("street_equals", "1 Staff Way"),
                ("unheard_of", "2 Main St"),
            ]
        ],
        "mailing_holdouts": [
            {"event_name": name, "email": email}
            for name in [*PROMOS, None]
            for email in rng.choices(
                EMAILS + EDGE_CASE_EMAILS + [" ", "never ordered"],
                k=rng.choice([3, 60]),
            )
        ],
    }
