"""Intermediate pricing steps, for tracing line revenue back to the order export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillscope.functions import dates, money, text
from tillscope.operators import transactions
from tillscope.settings import DEFAULTS, Settings
from tillscope.shop import Shop

FLAG_WHOLESALE_SQL = """
SELECT row_seq, item_name, coalesce(item_name ILIKE '%wholesale%', false)::INT AS sku_wholesale FROM order_export
"""
FLAG_FREE_SQL = "SELECT row_seq, sku_baseprice, coalesce(sku_baseprice = 0, false)::INT AS sku_free FROM order_export"
SALE_DAY_SQL = "SELECT row_seq, created_timestamp, created_timestamp::DATE AS sale_date FROM order_export"
LINE_GROSS_SQL = """
SELECT row_seq, sku_qty, sku_baseprice, sku_qty * sku_baseprice::DECIMAL(38, 2) AS line_gross FROM order_export
"""
ORDER_LINES_SQL = """
SELECT row_seq, transaction_id, email, created_timestamp, sku_qty, sku_baseprice, sku, sku_wholesale, sku_free
FROM priced_lines
"""
FILL_HEADER_DEFAULTS_SQL = """
SELECT row_seq, coalesce(discount_code, 'NONE') AS discount_code,
    coalesce(shipping_method, 'UNKNOWN') AS shipping_method, coalesce(trans_discount_amount, 0) AS trans_discount_amount
FROM order_export WHERE subtotal > 0
"""
ORDER_HEADERS_SQL = """
SELECT transaction_id, financial_status, paid_timestamp, fulfillment, currency, f.discount_code, source,
    f.trans_discount_amount, trans_taxes, f.shipping_method
FROM order_export JOIN fill_header_defaults f USING (row_seq)
WHERE transaction_id IS NOT NULL
QUALIFY row_seq = min(row_seq) OVER (PARTITION BY transaction_id)
"""
ATTACH_ORDER_HEADER_SQL = """
SELECT row_seq, transaction_id, sku, h.* EXCLUDE (transaction_id)
FROM order_lines LEFT JOIN order_headers h USING (transaction_id)
"""
ORDER_GROSS_TOTAL_SQL = (
    "SELECT row_seq, line_gross, order_gross, transaction_id FROM priced_lines"
)
ALLOCATE_DISCOUNT_SQL = "SELECT row_seq, line_gross, order_gross, trans_discount_amount, sku_discount FROM priced_lines"
ALLOCATE_TAX_SQL = (
    "SELECT row_seq, line_gross, order_gross, trans_taxes, sku_tax FROM priced_lines"
)
ALLOCATE_SHIPPING_SQL = "SELECT row_seq, line_gross, order_gross, shipping_method, sku_shipping_cost FROM priced_lines"
NET_REVENUE_SQL = """
SELECT row_seq, line_gross, order_gross, sku_discount, sku_shipping_cost, sku_revenue FROM priced_lines
"""
NOMINAL_DISCOUNT_PCT_SQL = """
SELECT row_seq, line_gross, order_gross, sku_discount, nominal_perc_discount FROM priced_lines
"""
ACTUAL_DISCOUNT_PCT_SQL = """
SELECT row_seq, line_gross, order_gross, sku_discount, sku_shipping_cost, actual_perc_discount FROM priced_lines
"""
DROP_MISSING_EMAIL_SQL = "SELECT row_seq, transaction_id, email FROM priced_lines WHERE email <> 'NotRecorded'"
EXCLUDE_STAFF_ORDERS_SQL = (
    "SELECT row_seq, transaction_id, email FROM transaction_master"
)


def _select_priced_lines(
    spark: SparkSession, input_dir: str, settings: Settings, *columns: str
) -> DataFrame:
    lines = transactions.price_lines(
        Shop(spark, input_dir, settings).export, settings=settings
    )
    return lines.select("row_seq", "line_gross", "order_gross", *columns)


def flag_wholesale(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each export row's item name and the wholesale flag derived from it."""
    flag = text.flag_wholesale(col("item_name"), settings.wholesale_keyword)
    return Shop(spark, input_dir, settings).export.select(
        "row_seq", "item_name", flag.alias("sku_wholesale")
    )


def flag_free(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each export row's price and the free-item flag derived from it."""
    flag = money.flag_free(col("sku_baseprice"), settings.free_price_limit)
    return Shop(spark, input_dir, settings).export.select(
        "row_seq", "sku_baseprice", flag.alias("sku_free")
    )


def sale_day(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each export row's timestamp and the sale date used for reporting."""
    return Shop(spark, input_dir, settings).export.select(
        "row_seq", "created_timestamp", dates.sale_day()
    )


def line_gross(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each export row's quantity, price and gross amount."""
    gross = money.line_gross().alias("line_gross")
    return Shop(spark, input_dir, settings).export.select(
        "row_seq", "sku_qty", "sku_baseprice", gross
    )


def order_lines(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the export rows that can be priced, before the join to order headers."""
    return transactions.order_lines(
        Shop(spark, input_dir, settings).export, settings
    ).drop("item_name")


def fill_header_defaults(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill missing discount codes, shipping methods and discount amounts with defaults on candidate header rows."""
    header_candidates = Shop(spark, input_dir, settings).export.filter(
        transactions.is_header()
    )
    return transactions.fill_header_defaults(header_candidates).select(
        "row_seq", *transactions.HEADER_DEFAULTS
    )


def order_headers(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the order-level fields for each order that has a header row."""
    headers = transactions.order_headers(
        Shop(spark, input_dir, settings).export.filter(transactions.is_header())
    )
    return headers.select("transaction_id", *transactions.HEADER_COLUMNS)


def attach_order_header(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each order line to its order's header fields."""
    export = Shop(spark, input_dir, settings).export
    lines = transactions.attach_order_header(
        transactions.order_lines(export), transactions.order_headers(export)
    )
    return lines.select(
        "row_seq", "transaction_id", "sku", *transactions.HEADER_COLUMNS
    )


def order_gross_total(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the line and order gross amounts, whose ratio is used to prorate all order-level amounts."""
    return _select_priced_lines(spark, input_dir, settings, "transaction_id")


def allocate_discount(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each line's prorated share of the order discount."""
    return _select_priced_lines(
        spark, input_dir, settings, "trans_discount_amount", "sku_discount"
    )


def allocate_tax(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each line's prorated share of the order tax."""
    return _select_priced_lines(spark, input_dir, settings, "trans_taxes", "sku_tax")


def allocate_shipping(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Each line's part of what free shipping cost the shop."""
    return _select_priced_lines(
        spark, input_dir, settings, "shipping_method", "sku_shipping_cost"
    )


def net_revenue(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the gross-to-net revenue breakdown for each line."""
    return _select_priced_lines(
        spark, input_dir, settings, "sku_discount", "sku_shipping_cost", "sku_revenue"
    )


def nominal_discount_pct(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each line's nominal (customer-facing) discount percentage."""
    return _select_priced_lines(
        spark, input_dir, settings, "sku_discount", "nominal_perc_discount"
    )


def actual_discount_pct(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each line's effective discount percentage, including shipping paid by the shop."""
    return _select_priced_lines(
        spark,
        input_dir,
        settings,
        "sku_discount",
        "sku_shipping_cost",
        "actual_perc_discount",
    )


def drop_missing_email(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter out order lines with no customer email."""
    lines = transactions.drop_missing_email(
        transactions.order_lines(Shop(spark, input_dir, settings).export)
    )
    return lines.select("row_seq", "transaction_id", "email")


def exclude_staff_orders(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter out staff orders in addition to lines with no customer email."""
    return Shop(spark, input_dir, settings).purchases.select(
        "row_seq", "transaction_id", "email"
    )


def retail_lines(
    spark: SparkSession, input_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the transaction master, excluding wholesale lines and free items."""
    return transactions.retail_lines(Shop(spark, input_dir, settings).lines)
