"""Order line pricing: gross amounts and pro rata allocation of order-level discount, tax and shipping.

Allocations take whole cents (see `to_cents`), which sum exactly in floating point, and return currency units. Results
are therefore independent of row order, a fully discounted line nets exactly 0, and a 12.5% discount is an exact
rounding tie. A line with zero gross is allocated 0; otherwise a null amount, or an order whose lines sum to zero,
returns null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, try_divide, when

from tillscope.settings import DEFAULTS


def flag_free(price: Column, threshold: Decimal = DEFAULTS.free_price_limit) -> Column:
    """Return 1 for a free item (`0 <= price < threshold`), else 0."""
    return when((price >= 0) & (price < threshold), 1).otherwise(0)


def line_gross() -> Column:
    """Return quantity times unit price, as a decimal."""
    return (col("sku_qty") * col("sku_baseprice")).cast("decimal(38,2)")


def to_cents(column_name: str) -> Column:
    """Convert a monetary column to whole cents."""
    return rint(col(column_name).cast("double") * 100)


def line_gross_cents() -> Column:
    """Return quantity times unit price, in cents."""
    return col("sku_qty") * to_cents("sku_baseprice")


def _guard_zero_or_null_gross(gross: Column, value: Column) -> Column:
    # Adding 0.0 normalizes the -0.0 that a returned item can produce.
    return when(gross == 0, 0.0).when(gross.isNotNull(), value + 0.0)


def allocate(amount: Column, gross: Column, order_gross: Column) -> Column:
    """Allocate an order-level amount, such as discount or tax, to a line in proportion to its gross."""
    return _guard_zero_or_null_gross(
        gross, try_divide(amount * gross, order_gross * 100)
    )


def absorbed_shipping_cost(
    is_free_shipping: Column, gross: Column, cost: Decimal = DEFAULTS.free_shipping_cost
) -> Column:
    """Return the order's shipping cost in cents for a line with free shipping and positive gross, else 0."""
    return when(is_free_shipping & (gross > 0), float(cost * 100)).otherwise(0.0)


def allocate_shipping(shipping: Column, gross: Column, order_gross: Column) -> Column:
    """Allocate `absorbed_shipping_cost` to a line, returning 0, never null, when there is no cost."""
    return when(shipping == 0, 0.0).otherwise(allocate(shipping, gross, order_gross))


def net_revenue(
    discount: Column, shipping: Column, gross: Column, order_gross: Column
) -> Column:
    """Return a line's pro rata share of order gross, net of discount and shipping. Tax is ignored."""
    return allocate(order_gross - discount - shipping, gross, order_gross)


def nominal_discount_pct(
    discount: Column, gross: Column, order_gross: Column
) -> Column:
    """Return the customer-facing discount as a whole percentage of gross, rounded half to even."""
    return _guard_zero_or_null_gross(
        gross, rint(try_divide(discount * 100, order_gross))
    )


def actual_discount_pct(
    discount: Column, shipping: Column, gross: Column, order_gross: Column
) -> Column:
    """The discount that the shop bears: the nominal one plus the cost of free shipping."""
    return nominal_discount_pct(discount + shipping, gross, order_gross)
