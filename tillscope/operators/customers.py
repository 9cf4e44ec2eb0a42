"""Customer master and purchase statistics. Customers are keyed by email, without normalization.

Orders can be heavily skewed toward a single email, so all aggregations here support map-side partial aggregation:
first by email and order, then by email.
"""

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from tillscope.functions.measures import first_non_null, total
from tillscope.operators.products import attach_product_group, get_distinct_groups
from tillscope.operators.transactions import retail_lines
from tillscope.scaling.joins import lookup_table, skew_join
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources.schemas import ADDRESS_COLUMNS, MONEY_TOTAL


def transcount_columns(groups: Iterable[str]) -> dict[str, str]:
    """Map each product group to a unique, sanitized column name that is valid in every file format."""
    columns: dict[str, str] = {}
    used_names: set[str] = set()
    for group in groups:
        name = base_name = "transcount_" + re.sub(r"[^a-z0-9]+", "_", group.lower())
        suffix = 1
        while name in used_names:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used_names.add(name)
        columns[group] = name
    return columns


def customer_sales_stats(
    lines: DataFrame,
    catalog: DataFrame,
    level: str | None = None,
    groups: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each customer's order count and latest order timestamp, over orders containing a catalog product.

    If a catalog `level` is given, also count orders for each of `groups` (default: all groups at that level), and
    exclude customers who bought no product with a group at that level.
    """
    if groups is None:
        groups = [] if level is None else get_distinct_groups(catalog, level)
    columns = transcount_columns(groups)
    has_group = lit(True) if level is None else col(level).isNotNull()
    orders = (
        attach_product_group(lines, catalog)
        .groupBy("email", "transaction_id")
        .agg(
            F.max("created_timestamp").alias("created_timestamp"),
            bool_or(has_group).alias("has_group"),
            *(
                bool_or(col(level) == group).alias(name)
                for group, name in columns.items()
            ),
        )
    )
    customers = orders.groupBy("email").agg(
        count("*").alias("tot_trans_count"),
        F.max("created_timestamp").alias("last_trans_date"),
        bool_or("has_group").alias("has_group"),
        *(count_if(name).alias(name) for name in columns.values()),
    )
    return customers.filter("has_group").drop("has_group")


def customer_category_stats(
    lines: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return `customer_sales_stats` with an order count for each configured category."""
    return customer_sales_stats(lines, catalog, "hier1_type", settings.categories)


def group_order_counts(lines: DataFrame, catalog: DataFrame, level: str) -> DataFrame:
    """Count distinct orders per customer and purchased product group at the catalog `level`, as `order_count`."""
    return (
        attach_product_group(lines, catalog)
        .filter(col(level).isNotNull())
        .groupBy("email", level)
        .agg(count_distinct("transaction_id").alias("order_count"))
    )


def orders_by_group(
    counts: DataFrame, level: str, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot `group_order_counts` to one row per customer, using the given `transcount_columns` mapping."""
    if not columns:
        return counts.select("email").distinct()
    pivoted = counts.groupBy("email").pivot(level, list(columns)).sum("order_count")
    return pivoted.toDF("email", *columns.values()).fillna(0)


def unpivot_order_counts(
    pivoted: DataFrame, level: str, columns: Mapping[str, str]
) -> DataFrame:
    """Unpivot `orders_by_group` to one row per customer and product group, including zero counts."""
    structs = array(
        *(
            struct(lit(group), col(name).alias("order_count"))
            for group, name in columns.items()
        )
    )
    return pivoted.select(
        "email",
        inline(structs.cast(f"array<struct<`{level}`: string, order_count: bigint>>")),
    )


def qualifying_orders(export: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all export rows for orders with at least one retail line.

    Anti-joining against the few non-retail orders avoids shuffling the wide rows, provided those IDs fit in memory.
    """
    order_rows = export.filter(col("transaction_id").isNotNull())
    without_retail = (
        order_rows.select("transaction_id", lit(False).alias("is_retail"))
        .union(retail_lines(lines).select("transaction_id", lit(True)))
        .groupBy("transaction_id")
        .agg(bool_or("is_retail").alias("has_retail"))
        .filter(~col("has_retail"))
    )
    return skew_join(
        order_rows,
        lookup_table(without_retail.select("transaction_id")),
        "transaction_id",
        "left_anti",
    )


def customer_spend(export: DataFrame) -> DataFrame:
    """Compute `total_spend` per email, taking one subtotal per order so duplicate header rows count only once."""
    subtotals = (
        export.filter(col("email").isNotNull())
        .groupBy("email", "transaction_id")
        .agg(first_non_null("subtotal").alias("subtotal"))
    )
    return subtotals.groupBy("email").agg(
        total("subtotal").cast(MONEY_TOTAL).alias("total_spend")
    )


def customer_profile(
    export: DataFrame, fields: Sequence[str] = ADDRESS_COLUMNS
) -> DataFrame:
    """Return the first non-null value of each address field for every email with address data.

    Fields may come from different orders.
    """
    return (
        export.filter(col("email").isNotNull() & coalesce(*fields).isNotNull())
        .groupBy("email")
        .agg(*(first_non_null(name).alias(name) for name in fields))
    )


def enrich_customers(profile: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join addresses from `profile` onto the statistics and spend in `totals`, with profile columns first."""
    return totals.join(profile, "email", "left").select(
        *profile.columns, *totals.drop("email").columns
    )


def export_record_stats(export: DataFrame) -> DataFrame:
    """Return each email's export row count as `record_count` and its minimum `row_seq` as `first_record_no`."""
    return export.groupBy("email").agg(
        count("*").alias("record_count"), F.min("row_seq").alias("first_record_no")
    )
