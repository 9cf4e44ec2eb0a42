"""Break down year-over-year revenue change by the segments that meet a minimum support threshold."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, grouping, min_by, when

from tillscope.functions.measures import total
from tillscope.operators.transactions import is_header
from tillscope.scaling.iceberg import iceberg_cube
from tillscope.scaling.scratch import materialize_with_metrics

ORDER_DIMENSIONS = ["source", "billing_province", "discount_code"]
CATEGORY_COLUMN = "hier1_type"
REVENUE_COLUMNS = ["revenue_before", "revenue_after"]


def aggregate_revenue_by_dimensions(
    lines: DataFrame, export: DataFrame, catalog: DataFrame, year: int
) -> DataFrame:
    """Aggregate orders and revenue for `year` and the prior year by order dimensions, both overall and `by_category`.

    An order has one channel, province and discount code, but may span several categories. Counting it once overall and
    once per category keeps `orders` additive across all other dimensions.
    """
    sale_year = F.year("created_timestamp")
    order_keys = ["transaction_id", "source", "discount_code"]
    revenue_sums = [F.sum(name).alias(name) for name in REVENUE_COLUMNS]
    orders = (
        lines.filter(sale_year.between(year - 1, year))
        .join(catalog.select("sku", CATEGORY_COLUMN), "sku", "left")
        .groupingSets(
            [order_keys, [*order_keys, CATEGORY_COLUMN]], *order_keys, CATEGORY_COLUMN
        )
        .agg(
            (grouping(CATEGORY_COLUMN) == 0).alias("by_category"),
            *(
                total("sku_revenue", sale_year == period).alias(name)
                for name, period in zip(REVENUE_COLUMNS, (year - 1, year))
            ),
        )
    )
    province = min_by("billing_province", "row_seq").alias("billing_province")
    headers = export.filter(is_header()).groupBy("transaction_id").agg(province)
    grouped = orders.join(headers, "transaction_id", "left").groupBy(
        *ORDER_DIMENSIONS, "by_category", CATEGORY_COLUMN
    )
    return grouped.agg(count("*").alias("orders"), *revenue_sums)


def find_revenue_change_drivers(
    aggregates: DataFrame, min_orders: int = 6, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return segments of `aggregate_revenue_by_dimensions` with at least `min_orders` and `min_share` of all orders.

    `dimensions` lists a segment's grouping columns and is empty for the grand total. Null counts as a distinct value.
    """
    aggregates, metrics = materialize_with_metrics(
        aggregates, orders=total("orders", where=~col("by_category"))
    )
    min_support = max(min_orders, math.ceil(min_share * metrics["orders"]))
    segments = iceberg_cube(
        aggregates,
        ORDER_DIMENSIONS,
        "orders",
        min_support,
        within=["by_category", CATEGORY_COLUMN],
    )
    dimensions = when(
        col("by_category"), array_append("fixed", CATEGORY_COLUMN)
    ).otherwise(col("fixed"))
    change = (col("revenue_after") - col("revenue_before")).alias("revenue_change")
    return segments.select(
        dimensions.alias("dimensions"),
        *ORDER_DIMENSIONS,
        CATEGORY_COLUMN,
        "orders",
        *REVENUE_COLUMNS,
        change,
    )
