"""A shop's input tables and the derived tables shared by most jobs."""

from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillscope.incremental.upserts import merged_export
from tillscope.operators import (
    attribution,
    baskets,
    customers,
    products,
    promotions,
    transactions,
)
from tillscope.operators.customer_orders import CustomerOrders
from tillscope.operators.staff import StaffRules
from tillscope.scaling.scratch import materialize, materialize_as_table
from tillscope.settings import DEFAULTS, Settings
from tillscope.sources import files
from tillscope.sources.inputs import resolve_input_path, read_input
from tillscope.sources.masters import CALENDAR, LINES, MasterFolder
from tillscope.sources.schemas import LONG, MASTER_SCHEMAS, build_schema
from tillscope.sources.tables import MissingTableError

PLAN_SHEETS = ("promo_sheet", "promo_products", "audience_sheet")


class _LockedCachedProperty(cached_property):
    """A thread-safe cached property, so that concurrent table writes compute the value only once."""

    def __get__(self, shop: "Shop | None", owner: type | None = None):
        if shop is None:
            return self
        with shop._locks.setdefault(self.attrname, Lock()):
            return super().__get__(shop, owner)


@dataclass
class Shop:
    """The tables in an input directory. Each is loaded and checked for required columns on first access.

    Attributes:
        masters_dir: If set, read lines, offers and customers from the masters stored here instead of the raw inputs.
        plan_dir: Directory containing the three promotion plan sheets, if they are not in `input_dir`.
        export_path: Path to the order export file or directory, if it is not in `input_dir`.
    """

    spark: SparkSession
    input_dir: str
    settings: Settings = DEFAULTS
    masters_dir: str | None = None
    plan_dir: str | None = None
    export_path: str | None = None
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)
    _locks: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    def read(self, name: str) -> DataFrame:
        """Return an input table by name, loading it on first access."""
        if name not in self._opened:
            if self._is_derived(name):
                self._opened[name] = materialize_as_table(
                    products.to_catalog(self.products)
                )
            else:
                self._opened[name] = read_input(
                    self.spark, self._path_of(name), name, self.settings
                )
        return self._opened[name]

    def with_masters(self, masters_dir: str) -> "Shop":
        """Return a copy backed by the masters in `masters_dir`. Inputs that are already loaded are reused."""
        new_shop = replace(self, masters_dir=masters_dir)
        new_shop._opened.update(
            (name, df)
            for name, df in self._opened.items()
            if not self._is_derived(name)
        )
        return new_shop

    def stamp(self, names: Iterable[str]) -> str:
        """Return a fingerprint that changes whenever the settings or any of the named inputs change."""
        paths = (self._path_of(name) for name in names if not self._is_derived(name))
        return "|".join(
            [repr(self.settings), *(files.stamp(self.spark, path) for path in paths)]
        )

    def has(self, name: str) -> bool:
        """Return whether the named input exists."""
        try:
            return bool(self._path_of(name))
        except MissingTableError:
            return False

    def _path_of(self, name: str) -> str:
        if name == "order_export" and self.export_path:
            if not files.exists(self.spark, self.export_path):
                raise MissingTableError(
                    f"Input {name} is missing: nothing at {self.export_path}"
                )
            return self.export_path
        return resolve_input_path(
            self.spark,
            self.plan_dir if self.plan_dir and name in PLAN_SHEETS else self.input_dir,
            name,
        )

    def _is_derived(self, name: str) -> bool:
        return name == "product_catalog" and self.settings.keyword_catalog

    @property
    def export(self) -> DataFrame:
        """The order export, one row per order line."""
        return self.read("order_export")

    @property
    def reexports(self) -> DataFrame:
        """Follow-up exports of orders that were changed or missed."""
        return self.read("order_reexports")

    @property
    def catalog(self) -> DataFrame:
        """The product hierarchy, one row per SKU."""
        return self.read("product_catalog")

    @cached_property
    def staff(self) -> StaffRules:
        """The rules for identifying staff orders."""
        return StaffRules.from_table(self.read("staff_rules"))

    @property
    def promo_sheet(self) -> DataFrame:
        """The raw promotion sheet, as entered by the planner."""
        return self.read("promo_sheet")

    @property
    def promo_products(self) -> DataFrame:
        """The raw promotion-to-product mapping, as entered by the planner."""
        return self.read("promo_products")

    @property
    def audience_sheet(self) -> DataFrame:
        """The mailing lists, one per column."""
        return self.read("audience_sheet")

    @cached_property
    def masters(self) -> MasterFolder | None:
        """The master table store, or None if `masters_dir` is not set."""
        return (
            MasterFolder(self.spark, self.masters_dir, self.settings)
            if self.masters_dir
            else None
        )

    @_LockedCachedProperty
    def orders(self) -> DataFrame:
        """The order export, including any follow-up exports that were merged into the stored masters."""
        if self.masters and (amendments := self.masters.amendments()).exists():
            return merged_export(self.export, amendments.read())
        return self.export

    @cached_property
    def lines(self) -> DataFrame:
        """The transaction master."""
        if self.masters:
            return self.masters.read(LINES)
        return transactions.transaction_master(self.export, self.staff, self.settings)

    @cached_property
    def purchases(self) -> DataFrame:
        """The transaction master rows without prices or header fields, which makes them much cheaper to compute."""
        if self.masters:
            return self.lines
        return transactions.get_customer_purchases(
            self.export, self.staff, self.settings
        )

    @cached_property
    def products(self) -> DataFrame:
        """The product master."""
        return products.product_master(self.orders, self.settings)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer master. When read from stored masters, it has only the statistics and the billing province."""
        if self.masters:
            pivot_schema = build_schema(
                **dict.fromkeys(
                    customers.transcount_columns(self.settings.categories).values(),
                    LONG,
                )
            )
            return self.masters.read(
                "customer_master",
                StructType([*MASTER_SCHEMAS["customer_master"], *pivot_schema]),
            )
        return CustomerOrders.from_export(
            self.export, self.catalog, self.staff, self.settings
        ).customer_master()

    def customers_of_lines(self) -> DataFrame:
        """Rebuild the full customer master from the orders and their lines."""
        return CustomerOrders.from_lines(
            self.orders, self.purchases, self.catalog, self.settings
        ).customer_master()

    @cached_property
    def audience(self) -> DataFrame:
        """One row per mailing list and recipient."""
        return promotions.unpivot_audience(self.audience_sheet)

    @_LockedCachedProperty
    def stored_audience(self) -> DataFrame:
        """The `audience`, materialized in scratch storage for jobs that read it several times."""
        return materialize_as_table(self.audience)

    @_LockedCachedProperty
    def basket_rules(self) -> DataFrame:
        """The basket correlations, materialized in scratch storage for downstream reports."""
        return materialize(
            baskets.basket_correlations(
                self.lines, self.catalog, self.settings.hierarchy_level
            )
        )

    @cached_property
    def scope(self) -> DataFrame:
        """One row per promotion name and covered SKU."""
        return promotions.expand_product_wildcard(self.promo_products, self.catalog)

    @cached_property
    def offers(self) -> DataFrame:
        """One row per valid promotion sheet row and covered SKU."""
        if self.masters:
            return promotions.extract_offers(self.masters.read(CALENDAR))
        scheduled_promos = promotions.get_scheduled_promos(
            self.promo_sheet, self.settings
        )
        return promotions.attach_promo_products(scheduled_promos, self.scope)

    @cached_property
    def offers_with_lists(self) -> DataFrame:
        """The offers that have a column in the audience sheet. Only their sales can count as conversions."""
        return self.offers.filter(
            self.offers.event_name.isin(
                promotions.get_mailing_list_names(self.audience_sheet)
            )
        )

    @cached_property
    def tagged_lines(self) -> DataFrame:
        """The transaction master with the promotions that covered each line."""
        return attribution.sales_and_events(self.lines, self.offers)
