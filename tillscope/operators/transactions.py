"""Transform the order export into priced order lines.

The export has one row per order line, with order-level fields populated only on each order's first row. Pricing
aggregates the export to one row per order and joins the result back to the lines. Unlike a window partitioned by
order, this uses map-side partial aggregation and a salted join, so large orders are distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, when

from tillscope.functions import money
from tillscope.functions.text import flag_wholesale
from tillscope.operators.staff import EMPTY_STAFF_RULES, StaffRules
from tillscope.scaling.joins import (
    lookup_table,
    salted_join,
    salt_bitmask,
    skew_join,
    with_salt,
)
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources.schemas import LINE_COLUMNS

# Sentinel written by the source system when the customer provided no email.
MISSING_EMAIL = "NotRecorded"
# Placeholder in the transaction master for orders without a discount code.
NO_DISCOUNT_CODE = "NONE"

HEADER_COLUMNS = (
    "financial_status",
    "paid_timestamp",
    "fulfillment",
    "currency",
    "discount_code",
    "source",
    "trans_discount_amount",
    "trans_taxes",
    "shipping_method",
)
# Header fields needed only by the full transaction master. Aggregated as a single struct for performance.
DESCRIPTIVE_COLUMNS = (
    "financial_status",
    "paid_timestamp",
    "fulfillment",
    "currency",
    "source",
    "shipping_method",
)
# Defaults for null header fields. Null taxes mean unknown and are not filled.
HEADER_DEFAULTS = {
    "discount_code": NO_DISCOUNT_CODE,
    "shipping_method": "UNKNOWN",
    "trans_discount_amount": 0,
}

FILE_ORDER = ("row_seq",)


def is_priceable() -> Column:
    """Return a predicate for export rows that can be priced, including returns (negative quantities)."""
    return col("sku_baseprice") >= 0


def is_header() -> Column:
    """Return a predicate for export rows that are eligible to be the order header."""
    return col("subtotal") > 0


def has_email() -> Column:
    """Return a predicate for rows with a customer email. Never evaluates to null."""
    return col("email").isNotNull() & (col("email") != MISSING_EMAIL)


def is_retail() -> Column:
    """Return a predicate for priced lines that are neither wholesale nor free."""
    return (col("sku_wholesale") == 0) & (col("sku_free") == 0)


def retail_lines(lines: DataFrame) -> DataFrame:
    """Filter out wholesale and free lines."""
    return lines.filter(is_retail())


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with a non-null `created_timestamp`."""
    return lines.filter(col("created_timestamp").isNotNull())


def line_flags(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the `sku_wholesale` and `sku_free` flag expressions for export rows."""
    return {
        "sku_wholesale": flag_wholesale(col("item_name"), settings.wholesale_keyword),
        "sku_free": money.flag_free(col("sku_baseprice"), settings.free_price_limit),
    }


def order_lines(
    export: DataFrame,
    settings: Settings = DEFAULTS,
    sort_cols: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Select line-level columns and the wholesale and free flags for rows with an order ID and a valid price."""
    return export.filter(col("transaction_id").isNotNull() & is_priceable()).select(
        *sort_cols,
        "transaction_id",
        "email",
        "created_timestamp",
        "sku_qty",
        "sku_baseprice",
        "sku",
        "item_name",
        *(flag.alias(name) for name, flag in line_flags(settings).items()),
    )


def fill_header_defaults(export: DataFrame) -> DataFrame:
    """Fill null discount codes, shipping methods and discount amounts with their defaults."""
    return export.withColumns(
        {name: coalesce(name, lit(value)) for name, value in HEADER_DEFAULTS.items()}
    )


def order_gross_total(gross: Column) -> Column:
    """Return an aggregate that sums `gross` over an order's priceable lines, before any filtering by email."""
    return F.sum(when(is_priceable(), gross))


def _get_header_candidates(
    export: DataFrame, staff: StaffRules, sort_cols: Sequence[str]
) -> DataFrame:
    """Return rows with an order ID, setting `header_position` on those eligible to be the order header."""
    position = struct(*sort_cols) if len(sort_cols) > 1 else col(sort_cols[0])
    return (
        fill_header_defaults(staff.mark_streets(export))
        .filter(col("transaction_id").isNotNull())
        .withColumn("header_position", when(is_header(), position))
    )


def _order_aggregates(settings: Settings) -> dict[str, Column]:
    """Return aggregate expressions for header fields and order totals over the output of `_get_header_candidates`."""
    fields = {
        name: col(name) for name in HEADER_COLUMNS if name not in DESCRIPTIVE_COLUMNS
    } | {
        "descriptive": struct(*DESCRIPTIVE_COLUMNS),
        "ships_free": col("shipping_method") == settings.free_shipping_method,
        "ships_to_staff": col("is_staff_street"),
    }
    return {
        name: min_by(value, "header_position") for name, value in fields.items()
    } | {
        "order_gross": order_gross_total(money.line_gross()),
        "order_cents": order_gross_total(money.line_gross_cents()),
    }


def order_headers(
    export: DataFrame,
    staff: StaffRules = EMPTY_STAFF_RULES,
    settings: Settings = DEFAULTS,
    sort_cols: Sequence[str] = FILE_ORDER,
) -> DataFrame:
    """Aggregate the export to one row per order, with its header fields and `order_gross`.

    The header is the order's first row with a positive subtotal; the fields are null if there is none. String
    predicates are evaluated before aggregation, so reports that need only amounts aggregate and shuffle only
    fixed-width values.
    """
    return (
        with_salt(_get_header_candidates(export, staff, sort_cols), sort_cols)
        .groupBy("transaction_id")
        .agg(
            *(
                agg_expr.alias(name)
                for name, agg_expr in _order_aggregates(settings).items()
            ),
            salt_bitmask(),
        )
        .select("*", "descriptive.*")
        .drop("descriptive")
    )


def attach_order_header(
    df: DataFrame, headers: DataFrame, sort_cols: Sequence[str] = FILE_ORDER
) -> DataFrame:
    """Join each row to its order header. The rows must be a subset of those passed to `order_headers`."""
    return salted_join(with_salt(df, sort_cols), headers, "transaction_id")


def _join_lines_with_headers(
    export: DataFrame,
    staff: StaffRules,
    settings: Settings,
    sort_cols: Sequence[str],
    lot: str | None,
) -> DataFrame:
    if lot is None:
        headers = order_headers(export, staff, settings, sort_cols)
        return attach_order_header(
            order_lines(export, settings, sort_cols), headers, sort_cols
        )
    window = Window.partitionBy(lot, "transaction_id")
    header = struct(
        *(
            agg_expr.over(window).alias(name)
            for name, agg_expr in _order_aggregates(settings).items()
        )
    )
    with_header = _get_header_candidates(export, staff, sort_cols).withColumn(
        "header", header
    )
    lines = order_lines(with_header, settings, [*sort_cols, "header"])
    return lines.select("*", "header.*", "header.descriptive.*").drop(
        "header", "descriptive"
    )


def price_lines(
    export: DataFrame,
    staff: StaffRules = EMPTY_STAFF_RULES,
    settings: Settings = DEFAULTS,
    sort_cols: Sequence[str] = FILE_ORDER,
    lot: str | None = None,
) -> DataFrame:
    """Add header fields to `order_lines` and allocate each order's discount, tax and shipping across its lines."""
    gross = money.line_gross_cents()
    allocation_basis = gross, col("order_cents")
    discount = money.to_cents("trans_discount_amount")
    shipping = money.absorbed_shipping_cost(
        col("ships_free"), gross, settings.free_shipping_cost
    )
    return _join_lines_with_headers(
        export, staff, settings, sort_cols, lot
    ).withColumns(
        {
            "line_gross": money.line_gross(),
            "sku_discount": money.allocate(discount, *allocation_basis),
            "sku_tax": money.allocate(money.to_cents("trans_taxes"), *allocation_basis),
            "sku_shipping_cost": money.allocate_shipping(shipping, *allocation_basis),
            "sku_revenue": money.net_revenue(discount, shipping, *allocation_basis),
            "nominal_perc_discount": money.nominal_discount_pct(
                discount, *allocation_basis
            ),
            "actual_perc_discount": money.actual_discount_pct(
                discount, shipping, *allocation_basis
            ),
        }
    )


def drop_missing_email(lines: DataFrame) -> DataFrame:
    """Filter out lines without a customer email."""
    return lines.filter(has_email())


def exclude_staff_orders(lines: DataFrame, staff: StaffRules) -> DataFrame:
    """Filter out lines that have a staff email or whose order is flagged `ships_to_staff`."""
    is_staff = col("is_staff_email") | col("ships_to_staff").eqNullSafe(True)
    return staff.mark_emails(lines).filter(~is_staff).drop("is_staff_email")


def transaction_master(
    export: DataFrame,
    staff: StaffRules = EMPTY_STAFF_RULES,
    settings: Settings = DEFAULTS,
    sort_cols: Sequence[str] = FILE_ORDER,
    lot: str | None = None,
) -> DataFrame:
    """Compute net revenue and discount percentages per customer order line, regardless of payment status or currency.

    Args:
        export: Rows of the order export.
        staff: Rules that identify staff orders.
        settings: The shop's pricing rules.
        sort_cols: Columns that uniquely identify rows and define their order. They come first in the output.
        lot: Optional column by which `export` is already partitioned into small groups of complete orders. If set,
            lines are priced within their existing partitions, without a shuffle.
    """
    lines = price_lines(export, staff, settings, sort_cols, lot)
    return exclude_staff_orders(drop_missing_email(lines), staff).select(
        *sort_cols, *LINE_COLUMNS
    )


def flag_staff_shipments(
    df: DataFrame, export: DataFrame, staff: StaffRules
) -> DataFrame:
    """Add `ships_to_staff`, true if the order header has a staff street address, without pricing the lines.

    Headers are resolved only for the few orders that contain a staff address, which avoids shuffling the export.
    """
    ships_to_staff = col("is_staff_street").alias("ships_to_staff")
    header_rows = staff.mark_streets(export.filter(is_header())).select(
        "transaction_id", "row_seq", ships_to_staff
    )
    candidate_orders = lookup_table(
        header_rows.filter("ships_to_staff").select("transaction_id").distinct()
    )
    shipments = (
        skew_join(header_rows, candidate_orders, "transaction_id", "left_semi")
        .groupBy("transaction_id")
        .agg(min_by("ships_to_staff", "row_seq").alias("ships_to_staff"))
    )
    return skew_join(df, lookup_table(shipments), "transaction_id", "left")


def get_customer_purchases(
    export: DataFrame,
    staff: StaffRules = EMPTY_STAFF_RULES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the transaction master rows with only line-level columns, for jobs that do not need revenue."""
    lines = flag_staff_shipments(
        drop_missing_email(order_lines(export, settings)), export, staff
    )
    return exclude_staff_orders(lines, staff).drop("ships_to_staff")
