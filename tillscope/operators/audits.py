"""Data quality checks that explain which order export rows the transaction master includes and excludes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    lit,
    octet_length,
    sha2,
    unhex,
    when,
)

from tillscope.functions.measures import first_where, total
from tillscope.functions.money import line_gross
from tillscope.operators.staff import StaffRules
from tillscope.operators.transactions import (
    has_email,
    is_priceable,
    flag_staff_shipments,
)
from tillscope.sources.schemas import EXPORT_COLUMNS, MONEY_TOTAL


def excluded_lines(export: DataFrame, staff: StaffRules) -> DataFrame:
    """Return the export rows excluded from the transaction master, each with the first applicable `reason`."""
    reason = (
        when(F.col("transaction_id").isNull(), "no_order_id")
        .when(F.col("sku_baseprice").isNull(), "no_price")
        .when(~is_priceable(), "negative_price")
        .when(~has_email(), "no_email")
        .when(F.col("is_staff_email"), "staff_email")
        .when(F.col("ships_to_staff"), "staff_street")
    )
    return (
        flag_staff_shipments(staff.mark_emails(export), export, staff)
        .select("row_seq", "transaction_id", "email", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def _row_digest() -> Column:
    """Return the SHA-256 digest of an export row. Fields are length-prefixed to keep the serialization unambiguous."""
    values = (F.col(name).cast("string") for name in EXPORT_COLUMNS)
    fields = (
        coalesce(concat(octet_length(col).cast("string"), lit(":"), col), lit("-"))
        for col in values
    )
    return unhex(sha2(concat(*fields), 256))


def order_reconciliation(export: DataFrame) -> DataFrame:
    """Check that each order has exactly one header row and that its subtotal equals its line total minus its discount.

    Duplicate rows are identified by digest, so no task has to buffer or shuffle names and addresses.
    """
    distinct_rows = (
        export.filter(F.col("transaction_id").isNotNull())
        .groupBy(
            "transaction_id",
            "subtotal",
            "trans_discount_amount",
            _row_digest().alias("digest"),
        )
        .agg(
            count("*").alias("copies"),
            F.min("row_seq").alias("row_seq"),
            F.sum(line_gross()).alias("gross"),
        )
    )
    is_header_row = F.col("subtotal").isNotNull()
    header_gross = F.col("subtotal") + coalesce("trans_discount_amount", lit(0))
    orders = distinct_rows.groupBy("transaction_id").agg(
        total("copies").alias("row_count"),
        total("copies", where=is_header_row).alias("top_rows"),
        total(F.col("copies") - 1).alias("repeated_rows"),
        total("gross").alias("line_total"),
        (first_where(header_gross, is_header_row) - total("gross"))
        .cast(MONEY_TOTAL)
        .alias("difference"),
    )
    status = (
        when(F.col("top_rows") == 0, "no_top_row")
        .when(F.col("top_rows") > 1, "several_top_rows")
        .when(F.col("difference") != 0, "mismatch")
        .otherwise("ok")
    )
    return orders.withColumn("status", status)
