"""Schemas of the input tables and the stored master tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(38, 2)
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return `df`, or raise `MissingColumnsError` listing every missing column."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
    return df


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The components of a billing or shipping address, as named in the export's headers.
ADDRESS_PARTS = (
    "Name",
    "Street",
    "Address1",
    "Address2",
    "Company",
    "City",
    "Zip",
    "Province",
    "Country",
    "Phone",
)
ADDRESS_FIELDS = [
    (f"{kind} {part}", f"{kind}_{part}".lower(), TEXT)
    for kind in ("Billing", "Shipping")
    for part in ADDRESS_PARTS
]
ADDRESS_COLUMNS = [column for _, column, _ in ADDRESS_FIELDS]

# The (CSV header, column name, data type) of each field in an order export.
EXPORT_FIELDS = [
    ("Name", "transaction_id", TEXT),
    ("Email", "email", TEXT),
    ("Created at", "created_timestamp", TIMESTAMP),
    ("Lineitem quantity", "sku_qty", LONG),
    ("Lineitem price", "sku_baseprice", MONEY),
    ("Lineitem sku", "sku", TEXT),
    ("Lineitem name", "item_name", TEXT),
    ("Subtotal", "subtotal", MONEY),
    ("Financial Status", "financial_status", TEXT),
    ("Paid at", "paid_timestamp", TIMESTAMP),
    ("Fulfillment Status", "fulfillment", TEXT),
    ("Currency", "currency", TEXT),
    ("Discount Code", "discount_code", TEXT),
    ("Source", "source", TEXT),
    ("Discount Amount", "trans_discount_amount", MONEY),
    ("Taxes", "trans_taxes", MONEY),
    ("Shipping Method", "shipping_method", TEXT),
    *ADDRESS_FIELDS,
]
EXPORT_COLUMNS = {column: data_type for _, column, data_type in EXPORT_FIELDS}

DELIVERED_FILES_SCHEMA = build_schema(
    file_id=LONG, file_name=TEXT, file_bytes=BinaryType()
)

# The required columns of each input. Sheets and the catalog may have extra columns.
INPUT_SCHEMAS = {
    "order_export": build_schema(row_seq=LONG, **EXPORT_COLUMNS),
    "order_reexports": build_schema(
        row_seq=LONG, exported_at=TIMESTAMP, **EXPORT_COLUMNS
    ),
    "export_files": DELIVERED_FILES_SCHEMA,
    "address_books": DELIVERED_FILES_SCHEMA,
    "promo_sheet": build_schema(
        row_seq=LONG,
        event_name=TEXT,
        start_date=TEXT,
        end_date=TEXT,
        code=TEXT,
        content=TEXT,
        stated_audience=TEXT,
    ),
    "promo_products": build_schema(event_name=TEXT, sku=TEXT),
    "audience_sheet": build_schema(row_seq=LONG),
    "product_catalog": build_schema(sku=TEXT, hier1_type=TEXT),
    "staff_rules": build_schema(rule_kind=TEXT, match_text=TEXT),
    "mailing_holdouts": build_schema(event_name=TEXT, email=TEXT),
}

# The columns of a priced line item, excluding those that give its position in the export.
LINE_COLUMNS = {
    "transaction_id": TEXT,
    "email": TEXT,
    "created_timestamp": TIMESTAMP,
    "sku_qty": LONG,
    "sku_baseprice": MONEY,
    "sku": TEXT,
    "sku_wholesale": INT,
    "sku_free": INT,
    "financial_status": TEXT,
    "paid_timestamp": TIMESTAMP,
    "fulfillment": TEXT,
    "currency": TEXT,
    "discount_code": TEXT,
    "source": TEXT,
    "shipping_method": TEXT,
    "sku_shipping_cost": DOUBLE,
    "sku_revenue": DOUBLE,
    "nominal_perc_discount": DOUBLE,
    "actual_perc_discount": DOUBLE,
}

# The columns that the analyses read from each master table.
MASTER_SCHEMAS = {
    "transaction_master": build_schema(row_seq=LONG, **LINE_COLUMNS),
    "sales_and_events": build_schema(
        **LINE_COLUMNS, sale_date=DATE, events=ArrayType(TEXT), numevents=INT
    ),
    "event_master_concise": build_schema(
        row_seq=LONG,
        event_name=TEXT,
        start_date=DATE,
        end_date=DATE,
        code=TEXT,
        content=TEXT,
        stated_audience=TEXT,
        day_index=INT,
        event_date=DATE,
        sku=TEXT,
    ),
    "customer_master": build_schema(
        email=TEXT,
        billing_province=TEXT,
        tot_trans_count=LONG,
        last_trans_date=TIMESTAMP,
    ),
}
