"""Match returned units to earlier purchases in FIFO order, without iterating over a queue.

The units a customer bought of each product are numbered sequentially. Each purchase covers a range of these numbers,
and each return consumes the lowest remaining range. Matching then reduces to an interval overlap join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, least, lit, when

from tillscope.functions.dates import sale_day
from tillscope.scaling.joins import lookup_table, skew_join
from tillscope.scaling.ordered_joins import overlap_join
from tillscope.scaling.ordering import Running, SlicedWindow
from tillscope.scaling.scratch import materialize

RETURN_MATCH_KEYS = ["email", "sku"]


def compute_unit_ranges(lines: DataFrame) -> DataFrame:
    """Compute each line's unit range (`start`, `stop`) and `unmatched` units, for email and SKU pairs with a return.

    A return matches nothing once the customer's purchased units are exhausted. The cumulative unmatched quantity is
    therefore the running maximum of the excess of returned units over purchased units.
    """
    window = SlicedWindow(RETURN_MATCH_KEYS, ["created_timestamp", "row_seq"])
    quantity = col("sku_qty")
    movements = lines.dropna(subset=[*RETURN_MATCH_KEYS, "created_timestamp"]).filter(
        quantity != 0
    )
    movements = movements.select(
        *RETURN_MATCH_KEYS, *window.order, "sku_qty", "sku_revenue"
    )
    keys_with_returns = lookup_table(
        movements.filter(quantity < 0).select(*RETURN_MATCH_KEYS).distinct()
    )
    totals = window.running(
        window.cut(
            skew_join(movements, keys_with_returns, RETURN_MATCH_KEYS, "left_semi")
        ),
        bought=Running.total(greatest(quantity, lit(0)), inclusive=False),
        returned=Running.total(greatest(-quantity, lit(0)), inclusive=False),
    )
    excess_returns = col("returned") - col("bought") - quantity
    totals = window.running(
        materialize(totals), lost=Running.maximum(excess_returns, inclusive=False)
    )

    fifo_offset = col("returned") - greatest("lost", lit(0))
    start = when(quantity > 0, col("bought")).otherwise(fifo_offset)
    stop = when(quantity > 0, col("bought") + quantity).otherwise(
        least(fifo_offset - quantity, "bought")
    )
    ranges = {
        "start": start,
        "stop": stop,
        "unmatched": F.abs(quantity) - (stop - start),
        "sale_date": sale_day(),
    }
    return totals.withColumns(ranges).select(*movements.columns, *ranges)


def match_returns_to_purchases(lines: DataFrame) -> DataFrame:
    """Match each return to earlier purchases, reporting the matched `units`, days kept and original revenue.

    Units with no earlier purchase go in one extra row with null purchase columns and never match later purchases, so a
    return's rows always sum to its quantity. Lines without a SKU, timestamp or quantity are excluded.
    """
    ranges = materialize(compute_unit_ranges(lines))
    returns = ranges.filter(col("sku_qty") < 0).withColumnRenamed(
        "row_seq", "return_row_seq"
    )
    matched = overlap_join(
        returns, ranges.filter(col("sku_qty") > 0), RETURN_MATCH_KEYS
    ).select(
        "left.return_row_seq",
        col("right.row_seq").alias("purchase_row_seq"),
        "left.email",
        "left.sku",
        col("overlap").alias("units"),
        datediff("left.sale_date", "right.sale_date").alias("days_kept"),
        (col("overlap") * col("right.sku_revenue") / col("right.sku_qty")).alias(
            "purchase_revenue"
        ),
    )
    unmatched = returns.select(
        "return_row_seq", *RETURN_MATCH_KEYS, col("unmatched").alias("units")
    ).filter(col("units") > 0)
    return matched.unionByName(unmatched, allowMissingColumns=True)
