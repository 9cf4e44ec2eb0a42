"""Reports built from the stored master tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from tillscope.functions.measures import total
from tillscope.operators import (
    attribution,
    cross_sell,
    customers,
    lift,
    products,
    series,
)
from tillscope.plans.output import publish_table
from tillscope.scaling.scratch import materialize
from tillscope.shop import Shop
from tillscope.sources.masters import CALENDAR, LINES


class ReportSpec(NamedTuple):
    """A report's build function, the master tables it reads, and the column summed for its check total."""

    build: Callable[[Shop], DataFrame]
    masters: tuple[str, ...]
    check_column: str


def _build_promo_master(shop: Shop) -> DataFrame:
    return lift.promo_master(shop.lines, shop.offers, shop.settings)


def _build_promo_period_report(shop: Shop) -> DataFrame:
    return lift.promo_period_report(shop.lines, shop.offers, shop.settings)


def _build_event_conversions(shop: Shop) -> DataFrame:
    return attribution.event_conversions(
        shop.lines, shop.offers_with_lists, shop.audience
    )


def _build_sales_series_from_master(shop: Shop) -> DataFrame:
    return series.sales_series(shop.masters.read("sales_and_events"))


def _build_gap_opportunities(shop: Shop) -> DataFrame:
    customer_groups_df = cross_sell.customer_groups(
        shop.lines, shop.catalog, shop.settings.hierarchy_level
    )
    return cross_sell.gap_opportunities(
        shop.basket_rules, customer_groups_df, shop.customers, shop.settings
    )


def _build_customer_sales_stats(shop: Shop) -> DataFrame:
    return customers.customer_sales_stats(shop.lines, shop.catalog)


# Reports exported by the nightly batch.
REPORTS = {
    "promo_master": ReportSpec(
        _build_promo_master, (LINES, CALENDAR), "during_daily_rev"
    ),
    "sales_series": ReportSpec(
        _build_sales_series_from_master, ("sales_and_events",), "revenue"
    ),
    "basket_correlations": ReportSpec(
        lambda shop: shop.basket_rules, (LINES,), "confidence"
    ),
    "gap_opportunities": ReportSpec(
        _build_gap_opportunities, (LINES, "customer_master"), "confidence"
    ),
}

# Reports refreshed after follow-up exports, in addition to the pivot table from `write_pivot`.
REFRESHED_REPORTS = {
    "sales_and_events": ReportSpec(
        lambda shop: shop.tagged_lines, (LINES, CALENDAR), "numevents"
    ),
    "event_conversions": ReportSpec(
        _build_event_conversions, (LINES, CALENDAR), "sku_qty"
    ),
    "promo_master": REPORTS["promo_master"],
    "promo_period_report": ReportSpec(
        _build_promo_period_report, (LINES, CALENDAR), "sku_revenue"
    ),
    "sales_series": ReportSpec(
        lambda shop: series.sales_series(shop.tagged_lines),
        (LINES, CALENDAR),
        "revenue",
    ),
    "basket_correlations": REPORTS["basket_correlations"],
    "customer_sales_stats": ReportSpec(
        _build_customer_sales_stats, (LINES,), "tot_trans_count"
    ),
}
PIVOT_TABLE_NAME = "customer_line_pivot"


def write_pivot(shop: Shop, level: str, output_dir: str | None) -> DataFrame:
    """Write order counts per customer, with one column per `level` group that has sales, and return them unpivoted."""
    counts_df = materialize(
        customers.group_order_counts(shop.purchases, shop.catalog, level)
    )
    pivot_columns = customers.transcount_columns(
        products.get_distinct_groups(counts_df, level)
    )
    pivot_df = publish_table(
        customers.orders_by_group(counts_df, level, pivot_columns),
        output_dir,
        PIVOT_TABLE_NAME,
    )
    return customers.unpivot_order_counts(pivot_df, level, pivot_columns)


def summarize_report(
    name: str, report_df: DataFrame, check_column: Column | str
) -> DataFrame:
    """Return a single row with the report's name, row count and check total."""
    check_total = total(check_column).cast("double").alias("check_total")
    return report_df.agg(
        lit(name).alias("report_name"), count("*").alias("row_count"), check_total
    )
