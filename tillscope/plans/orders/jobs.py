"""Jobs that ingest, price and validate orders."""

from pyspark.sql import DataFrame, SparkSession

from tillscope.incremental.ingest import OrderIngest
from tillscope.operators import audits, returns, transactions
from tillscope.plans.output import resolve_output_dir, publish_table
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop
from tillscope.sources import deliveries


def transaction_master(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    export_path: str | None = None,
) -> DataFrame:
    """Store each customer order line with its net revenue after its share of discount and free shipping."""
    return publish_table(
        Shop(spark, input_dir, settings, export_path=export_path).lines,
        output_dir,
        "transaction_master",
    )


def line_tax_allocation(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate discount, tax and shipping cost to order lines for accounting, including staff and anonymous orders."""
    lines = transactions.price_lines(Shop(spark, input_dir).export, settings=settings)
    amount_cols = [
        "line_gross",
        "order_gross",
        "sku_discount",
        "sku_tax",
        "sku_shipping_cost",
    ]
    return lines.select("row_seq", "transaction_id", "sku", *amount_cols)


def excluded_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the export rows excluded from the transaction master, with the exclusion reason."""
    shop = Shop(spark, input_dir)
    return publish_table(
        audits.excluded_lines(shop.export, shop.staff), output_dir, "excluded_lines"
    )


def order_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check that each order has exactly one header row, no duplicate rows and a subtotal that matches its lines."""
    return audits.order_reconciliation(Shop(spark, input_dir).export)


def order_export_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally ingest new CSV exports into the typed order table and quarantine malformed data."""
    ingest = OrderIngest(spark, resolve_output_dir(spark, output_dir))
    ingest.load(Shop(spark, input_dir).read("export_files"))
    return ingest.orders()


def export_files_to_transactions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the CSV exports and write the transaction master. An order may span multiple files."""
    staff = Shop(spark, input_dir).staff
    output_dir = resolve_output_dir(spark, output_dir)
    orders = order_export_ingest(spark, input_dir, output_dir)
    lines = transactions.transaction_master(
        orders, staff, settings, deliveries.RECORD_ORDER
    )
    return publish_table(lines, output_dir, "transaction_master")


def export_file_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each export file's status (loaded, duplicate or rejected), malformed records and unparseable values."""
    return deliveries.audit_export_files(Shop(spark, input_dir).read("export_files"))


def export_extra_fields(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    field_name: str | None = None,
) -> DataFrame:
    """Ingest the CSV exports and return the values of columns that are not in the order table schema."""
    ingest = OrderIngest(spark, resolve_output_dir(spark, output_dir))
    ingest.load(Shop(spark, input_dir).read("export_files"))
    return ingest.extra_cells(field_name)


def returns_to_purchases(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match returned units to the customer's earlier purchases (FIFO), with days to return and reversed revenue."""
    return returns.match_returns_to_purchases(Shop(spark, input_dir, settings).lines)
