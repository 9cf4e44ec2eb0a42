"""Sketch estimates match the exact results within their error bounds."""

import math

import pytest

from tests.support import data_dir, sql_rows
from tillscope.plans.baskets.jobs import approx_frequent_pairs
from tillscope.plans.promotions.jobs import approx_audience_overlap
from tillscope.plans.sales.jobs import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def index_by_pair(rows):
    return {tuple(row[:2]): tuple(row[2:]) for row in rows}


def test_distinct_buyers(spark, folder):
    query = """
        SELECT hier1_type, date_trunc('month', created_timestamp)::DATE AS sale_month, count(DISTINCT email)
        FROM transaction_master JOIN product_catalog USING (sku)
        WHERE hier1_type IS NOT NULL AND created_timestamp IS NOT NULL
        GROUP BY CUBE (hier1_type, sale_month)
    """
    exact = index_by_pair(sql_rows(folder, query))
    estimated = index_by_pair(approx_distinct_buyers(spark, folder).collect())
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[group] == pytest.approx(buyers, rel=0.05, abs=2)
        for group, buyers in exact.items()
    )


def test_audience_overlap(spark, folder):
    query = "SELECT event_name, list(email) FROM audience_unpivot GROUP BY ALL"
    audiences = {name: set(emails) for name, emails in sql_rows(folder, query)}
    exact = {
        (a, b): (len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a in audiences
        for b in audiences
        if a < b
    }
    estimated = index_by_pair(approx_audience_overlap(spark, folder).collect())
    assert estimated.keys() == exact.keys()
    assert all(
        estimated[pair] == pytest.approx(counts, abs=0.05 * counts[0])
        for pair, counts in exact.items()
    )


def test_order_value_quantiles(spark, folder):
    query = """
        SELECT sale_month, list(value ORDER BY value), list(depth ORDER BY depth)
        FROM (
            SELECT date_trunc('month', created_timestamp)::DATE AS sale_month, transaction_id,
                coalesce(sum(sku_qty * sku_baseprice), 0)::DOUBLE AS value,
                coalesce(max(actual_perc_discount), 0) AS depth
            FROM transaction_master WHERE created_timestamp IS NOT NULL GROUP BY ALL
        )
        GROUP BY sale_month ORDER BY sale_month
    """
    monthly_rows = sorted(approx_order_value_quantiles(spark, folder).collect())
    for (month, order_count, *estimates), (exact_month, values, discounts) in zip(
        monthly_rows, sql_rows(folder, query), strict=True
    ):
        assert (month, order_count) == (exact_month, len(values))
        for estimate, quantile, sorted_values in zip(
            estimates, (0.5, 0.9, 0.99, 0.9), (values, values, values, discounts)
        ):
            min_rank = math.floor((quantile - 0.005) * order_count)
            max_rank = math.ceil((quantile + 0.005) * order_count)
            assert (
                sorted_values[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_values[min(max_rank, order_count - 1)]
            )
