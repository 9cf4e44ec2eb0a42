"""Pre-aggregation of the order export to one row per order and email, so customer jobs scan its lines only once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    when,
)

from tillscope.functions.measures import first_non_null, sorted_set, total
from tillscope.operators.customers import (
    customer_profile,
    enrich_customers,
    transcount_columns,
)
from tillscope.operators.staff import StaffRules
from tillscope.operators.transactions import (
    has_email,
    is_header,
    is_priceable,
    is_retail,
    line_flags,
)
from tillscope.scaling.joins import SparseLookup
from tillscope.scaling.scratch import materialize
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources.schemas import ADDRESS_COLUMNS, MONEY_TOTAL, require_columns

FLAGS_PER_BITMASK = 63


def _alias_measures(measures: dict[str, Column]) -> list[Column]:
    return [measure.alias(name) for name, measure in measures.items()]


def _pack_flags(
    flags: dict[str, Column],
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Pack boolean flags into bitmasks. Return the bitmask columns and each flag's unpack expression, keyed by name."""
    bitmasks, unpacked = {}, {}
    for index, (name, flag) in enumerate(flags.items()):
        mask_col = f"flags_{index // FLAGS_PER_BITMASK}"
        bit = 1 << index % FLAGS_PER_BITMASK
        bitmasks[mask_col] = bitmasks.get(mask_col, lit(0).cast("long")) + when(
            flag, bit
        ).otherwise(0)
        unpacked[name] = col(mask_col).bitwiseAND(bit) != 0
    return bitmasks, unpacked


class CustomerOrders:
    """Purchases aggregated by order and email, used to derive the customer master, baskets and owned groups.

    Args:
        export: The order export, used for addresses.
        rows: Input rows prepared by `from_export` or `from_lines`. Create instances through one of those methods.
        level: The catalog column that defines product groups. Required only for `basket_items` and `customer_groups`.
    """

    def __init__(
        self,
        export: DataFrame,
        rows: DataFrame,
        catalog: DataFrame,
        settings: Settings,
        level: str | None = None,
    ) -> None:
        self._export = export.filter(col("transaction_id").isNotNull())
        self._counts = transcount_columns(settings.categories)
        item = col(level) if level else lit(None)
        # Precompute each SKU's flags on the catalog, so aggregating them per order only takes a bitwise OR.
        bitmasks, flags = _pack_flags(
            {
                "in_catalog": lit(True),
                "has_category": col("hier1_type").isNotNull(),
                **{
                    name: col("hier1_type") == group
                    for group, name in self._counts.items()
                },
            }
        )
        sku_lookup = require_columns(
            catalog, [level or "sku"], "product_catalog"
        ).select("sku", item.alias("item"), *_alias_measures(bitmasks))
        rows = rows.filter(col("transaction_id").isNotNull())
        is_line = col("is_line")
        measures = {
            "header": F.min(when(is_header(), col("row_seq"))),
            "staff_header": F.min(
                when(is_header() & col("is_staff_street"), col("row_seq"))
            ),
            "subtotal": first_non_null("subtotal"),
            "has_retail": bool_or(is_line & is_retail()),
            "last_trans_date": F.max(
                when(is_line & flags["in_catalog"], col("created_timestamp"))
            ),
            **{mask_col: bit_or(when(is_line, col(mask_col))) for mask_col in bitmasks},
        }
        if level:
            measures["owned"] = collect_set(when(is_line, col("item")))
            measures["items"] = collect_set(when(is_line & is_retail(), col("item")))
        orders = materialize(
            rows.join(sku_lookup, "sku", "left")
            .groupBy("transaction_id", "email")
            .agg(*_alias_measures(measures))
        )

        exclusion_flags = orders.groupBy("transaction_id").agg(
            (F.min("header") == F.min("staff_header"))
            .eqNullSafe(True)
            .alias("ships_to_staff"),
            (count_if("has_retail") == 0).alias("lacks_retail"),
        )
        # Build the lookup from the few non-qualifying orders to avoid shuffling the rest.
        unqualified = exclusion_flags.filter(
            col("ships_to_staff") | col("lacks_retail")
        )
        self._unqualified = SparseLookup(unqualified, "transaction_id")
        flagged_orders = self._unqualified.attach_to(orders).withColumns(flags)
        self._orders = flagged_orders.filter(~col("ships_to_staff").eqNullSafe(True))

    @classmethod
    def from_export(
        cls,
        export: DataFrame,
        catalog: DataFrame,
        staff: StaffRules,
        settings: Settings,
        level: str | None = None,
    ) -> "CustomerOrders":
        """Build from the raw export, flagging the rows that belong in the transaction master."""
        rows = staff.mark_streets(staff.mark_emails(export)).withColumns(
            line_flags(settings)
        )
        is_line = is_priceable() & has_email() & ~col("is_staff_email")
        return cls(
            export, rows.withColumn("is_line", is_line), catalog, settings, level
        )

    @classmethod
    def from_lines(
        cls,
        export: DataFrame,
        lines: DataFrame,
        catalog: DataFrame,
        settings: Settings = DEFAULTS,
    ) -> "CustomerOrders":
        """Build using purchases from the stored transaction master and subtotals from the corresponding export."""
        order_keys = ["transaction_id", "email"]
        sales = lines.select(
            *order_keys,
            "created_timestamp",
            "sku",
            *line_flags(),
            lit(True).alias("is_line"),
        )
        subtotals = export.select(
            *order_keys, "row_seq", "subtotal", lit(False).alias("is_line")
        )
        rows = sales.unionByName(subtotals, allowMissingColumns=True).withColumn(
            "is_staff_street", lit(False)
        )
        return cls(export, rows, catalog, settings)

    def customer_master(
        self, address_fields: Sequence[str] = ADDRESS_COLUMNS
    ) -> DataFrame:
        """Return addresses, purchase statistics and total spend for every customer with a retail order.

        Addresses require one extra scan of the export, pruned to the requested `address_fields`.
        """
        qualifies = col("lacks_retail").isNull()
        stats = {
            "tot_trans_count": count_if("in_catalog"),
            "last_trans_date": F.max("last_trans_date"),
            **{name: count_if(name) for name in self._counts.values()},
        }
        totals = (
            self._orders.filter(col("email").isNotNull())
            .groupBy("email")
            .agg(
                *(
                    when(bool_or("has_category"), value).alias(name)
                    for name, value in stats.items()
                ),
                total("subtotal", where=qualifies)
                .cast(MONEY_TOTAL)
                .alias("total_spend"),
                bool_or(qualifies).alias("qualifies"),
            )
        )
        qualifying = self._unqualified.drop_from(self._export)
        return enrich_customers(
            customer_profile(qualifying, address_fields),
            totals.filter("qualifies").drop("qualifies"),
        )

    def basket_items(self) -> DataFrame:
        """Return the product groups in each order's basket, equivalent to `baskets.basket_items`."""
        return self._united("items", by="transaction_id")

    def customer_groups(self) -> DataFrame:
        """Return each customer's purchased product groups, equivalent to `cross_sell.customer_groups`."""
        return self._united("owned", by="email")

    def _united(self, column: str, by: str) -> DataFrame:
        return (
            self._orders.select(by, explode(column).alias(column))
            .groupBy(by)
            .agg(sorted_set(column).alias(column))
        )
