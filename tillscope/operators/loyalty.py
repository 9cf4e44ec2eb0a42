"""Customer loyalty metrics: RFM scores, cohort retention, repurchase intervals and next-purchase transitions.

Standard windows partitioned by customer are used only after aggregating to days or months, which bounds the
partition size. `SlicedWindow` is used where a single customer can have many rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    inline,
    lag,
    lit,
    months_between,
    percentile,
    posexplode,
    row_number,
    struct,
)

from tillscope.functions.dates import sale_day, sale_month
from tillscope.functions.measures import sorted_set, total
from tillscope.functions.money import line_gross
from tillscope.operators.baskets import map_lines_to_items
from tillscope.operators.transactions import filter_dated_lines, retail_lines
from tillscope.scaling.ordering import SlicedWindow
from tillscope.scaling.scratch import materialize
from tillscope.sources.schemas import MONEY_TOTAL

SCORE_LEVELS = 5


def compute_customer_rfm(lines: DataFrame) -> DataFrame:
    """Compute each retail customer's `recency_days` as of the shop's latest sale, order `frequency` and gross spend."""
    customers = materialize(
        retail_lines(filter_dated_lines(lines))
        .groupBy("email")
        .agg(
            F.max(sale_day()).alias("last_day"),
            count_distinct("transaction_id").alias("frequency"),
            total(line_gross()).alias("monetary"),
        )
    )
    recency = datediff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        "email", recency.alias("recency_days"), "frequency", "monetary"
    )


def _compute_score_thresholds(
    customers: DataFrame, measures: dict[str, Column]
) -> DataFrame:
    """Compute the quintile thresholds (`merit`) a customer must exceed to reach each level above 1 of each `score`."""
    measure_structs = [
        struct(lit(score).alias("score"), measure.cast(MONEY_TOTAL).alias("merit"))
        for score, measure in measures.items()
    ]
    histogram = (
        customers.select(inline(array(*measure_structs)))
        .groupBy("score", "merit")
        .count()
    )
    window = SlicedWindow(["score"], ["merit"])
    cumulative_counts = window.running_total(
        window.cut(histogram), "count", "no_better"
    )
    scaled_target_rank = col("step") * col("customers")
    return (
        cumulative_counts.withColumn("customers", customers.agg(count("*")).scalar())
        .withColumn("step", explode(lit(list(range(1, SCORE_LEVELS)))))
        .filter(SCORE_LEVELS * col("no_better") >= scaled_target_rank)
        .filter(SCORE_LEVELS * (col("no_better") - col("count")) < scaled_target_rank)
        .select("score", "merit")
    )


def compute_rfm_scores(lines: DataFrame) -> DataFrame:
    """Score each `compute_customer_rfm` measure from 1 to 5 by the fraction of customers who rank strictly lower.

    Only the twelve exact quintile thresholds are collected to the driver; customers are never globally sorted.
    """
    customers = compute_customer_rfm(lines)
    measures = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    scores = dict.fromkeys(measures, lit(1))
    for score, threshold in _compute_score_thresholds(customers, measures).collect():
        scores[score] += (measures[score] > threshold).cast("int")
    return customers.withColumns(scores)


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by monthly acquisition cohort and month offset."""
    monthly_revenue = (
        retail_lines(filter_dated_lines(lines))
        .groupBy("email", sale_month())
        .agg(total("sku_revenue").alias("revenue"))
    )
    cohorts = (
        monthly_revenue.withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("email"))
        )
        .groupBy(
            "cohort_month",
            months_between("sale_month", "cohort_month")
            .cast("int")
            .alias("month_offset"),
        )
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    retention = (col("active_customers") / col("cohort_size")).alias("retention")
    return cohorts.select(
        "cohort_month",
        "month_offset",
        "cohort_size",
        "active_customers",
        retention,
        "revenue",
    )


def repurchase_intervals(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the mean and exact percentiles of days between a customer's consecutive purchases, per category."""
    purchases = map_lines_to_items(
        retail_lines(filter_dated_lines(lines)), catalog, "hier1_type"
    )
    window = Window.partitionBy("email", "hier1_type").orderBy("sale_date")
    histogram = (
        purchases.select("email", col("item").alias("hier1_type"), sale_day())
        .distinct()
        .withColumn("gap", datediff("sale_date", lag("sale_date").over(window)))
        .withColumn("is_first_gap", row_number().over(window) == 2)
        .filter(col("gap").isNotNull())
        .groupBy("hier1_type", "gap")
        .agg(count("*").alias("gaps"), count_if("is_first_gap").alias("customers"))
    )
    return histogram.groupBy("hier1_type").agg(
        F.sum("customers").alias("repeat_customers"),
        F.sum("gaps").alias("gap_count"),
        (F.sum(col("gap") * col("gaps")) / F.sum("gaps")).alias("mean_days"),
        percentile("gap", 0.5, col("gaps")).alias("median_days"),
        percentile("gap", 0.9, col("gaps")).alias("p90_days"),
    )


def next_purchase_transitions(
    lines: DataFrame, catalog: DataFrame, level: str = "hier1_type"
) -> DataFrame:
    """Compute `from_item` to `to_item` transition counts and probabilities over each customer's consecutive orders."""
    purchases = (
        map_lines_to_items(retail_lines(filter_dated_lines(lines)), catalog, level)
        .groupBy("email", "transaction_id")
        .agg(
            F.min("created_timestamp").alias("created_timestamp"),
            sorted_set("item").alias("items"),
        )
    )
    window = SlicedWindow(["email"], ["created_timestamp", "transaction_id"])
    transitions = (
        window.lag(window.cut(purchases), "items", "items_before")
        .groupBy("items_before", "items")
        .count()
    )
    pairs = (
        transitions.withColumn("from_item", explode("items_before"))
        .select("from_item", "count", posexplode("items").alias("place", "to_item"))
        .groupBy("from_item", "to_item")
        .agg(
            total("count").alias("step_count"),
            total("count", where=col("place") == 0).alias("steps_led"),
        )
    )
    # Each transition has exactly one `to_item` at position 0, so summing `steps_led` counts it once per `from_item`.
    from_count = F.sum("steps_led").over(Window.partitionBy("from_item"))
    transition_counts = pairs.select(
        "from_item", "to_item", "step_count", from_count.alias("from_count")
    )
    return transition_counts.withColumn(
        "probability", col("step_count") / col("from_count")
    )
