"""Shop-specific business rules and job configuration."""

from dataclasses import dataclass
from decimal import Decimal

# Maps item name keywords to categories. If several keywords match, the last entry takes precedence.
CATEGORY_KEYWORDS = (
    ("sunscreen", "SUNSCREEN"),
    ("moist", "MOISTURIZER"),
    ("lotion", "LOTION"),
    ("cooling", "LOTION"),
    ("wash", "BODYWASH"),
    ("clean", "CLEANSER"),
    ("scrub", "SCRUB"),
    ("lip", "BALM"),
    ("bundle", "BUNDLE"),
)

# Maps categories to product families.
CATEGORY_FAMILIES = (
    ("SUNSCREEN", "SUNPROTECTION"),
    ("MOISTURIZER", "DRYNESS"),
    ("LOTION", "DRYNESS"),
    ("BODYWASH", "CLEANSING"),
    ("CLEANSER", "CLEANSING"),
    ("SCRUB", "CLEANSING"),
    ("BUNDLE", "BUNDLE"),
)

# Default category and family when no rule matches.
UNCLASSIFIED = "OTHER"

CSV_ENCODINGS = UTF_8, LATIN_1 = "UTF-8", "ISO-8859-1"

POSITIVE_SETTINGS = (
    "baseline_days",
    "session_gap_minutes",
    "followup_days",
    "refill_days",
    "orders_per_partition",
    "days_per_partition",
    "key_buckets",
)


@dataclass(frozen=True)
class Settings:
    """Job configuration for a shop.

    Attributes:
        wholesale_keyword: A line is wholesale if its item name contains this keyword (case-insensitive).
        free_price_limit: A line is a giveaway if its unit price is below this threshold.
        free_shipping_method: The shipping method for which the shop pays the carrier.
        free_shipping_cost: The shop's shipping cost per free-shipping order.
        category_keywords: Pairs of lower-case keyword and category, in ascending order of precedence.
        category_families: Pairs of category and family.
        keyword_catalog: Derive the catalog from the product master's categories, for shops that do not maintain one.
        open_ended_days: Days from start to end for a promotion without a parseable end date.
        baseline_days: Length of the comparison periods before and after a promotion.
        exact_window: By default a comparison period spans `baseline_days + 1` days but is averaged over
            `baseline_days`, which keeps lifts comparable with the shop's earlier reports and shows flat sales as
            -12.5%. Set this to make the period exactly `baseline_days` long.
        per_period_discount: Measure discount depth within each period instead of over all time.
        discount_percentile: The percentile of line discounts that is reported as discount depth.
        hierarchy_level: The catalog column by which baskets are grouped.
        rule_min_count: Minimum number of shared baskets for a cross-sell rule (exclusive).
        rule_min_confidence: Minimum confidence for a cross-sell rule (exclusive).
        csv_encoding: Encoding of CSV inputs and masters: 'UTF-8', or 'ISO-8859-1' for Latin-1.
        csv_multi_line: Leave unset to detect multiline records automatically and still read large files in parallel.
            Otherwise it is passed to Spark's CSV reader as `multiLine`, which uses one task per file when true.
        session_gap_minutes: A longer gap between a customer's orders starts a new shopping session.
        followup_days: Maximum number of days after an order for a follow-up export to match it.
        refill_days: A customer is overdue after more than this many days without buying a category again.
        stream_delay_minutes: Watermark delay relative to the latest event time seen. Rows that arrive later are
            still included, but are reported and processed through a slower path.
        orders_per_partition: Number of consecutive order numbers per partition of a merge target table.
        days_per_partition: Number of days per partition of a time-partitioned table.
        key_buckets: Number of partitions for tables partitioned by customer. None of the three partitioning settings
            can be changed for an existing table.
    """

    wholesale_keyword: str = "wholesale"
    free_price_limit: Decimal = Decimal("0.01")
    free_shipping_method: str = "Free Shipping"
    free_shipping_cost: Decimal = Decimal("10")
    category_keywords: tuple[tuple[str, str], ...] = CATEGORY_KEYWORDS
    category_families: tuple[tuple[str, str], ...] = CATEGORY_FAMILIES
    keyword_catalog: bool = False
    open_ended_days: int = 7
    baseline_days: int = 7
    exact_window: bool = False
    per_period_discount: bool = False
    discount_percentile: float = 0.9
    hierarchy_level: str = "hier1_type"
    rule_min_count: int = 5
    rule_min_confidence: float = 0.5
    csv_encoding: str = UTF_8
    csv_multi_line: bool | None = None
    session_gap_minutes: int = 30
    followup_days: int = 180
    refill_days: int = 90
    stream_delay_minutes: int = 24 * 60
    orders_per_partition: int = 100_000
    days_per_partition: int = 92
    key_buckets: int = 8

    def __post_init__(self) -> None:
        for name in POSITIVE_SETTINGS:
            if getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must be at least 1, not {getattr(self, name)}"
                )
        if self.stream_delay_minutes < 0:
            raise ValueError(
                f"stream_delay_minutes must not be negative, but is {self.stream_delay_minutes}"
            )
        if not 0 <= self.discount_percentile <= 1:
            raise ValueError(
                f"discount_percentile must lie between 0 and 1, not {self.discount_percentile}"
            )
        if self.csv_encoding not in CSV_ENCODINGS:
            raise ValueError(
                f"csv_encoding must be {' or '.join(CSV_ENCODINGS)}, not {self.csv_encoding}"
            )

    @property
    def baseline_span(self) -> int:
        """The actual number of days in a comparison period."""
        return self.baseline_days if self.exact_window else self.baseline_days + 1

    @property
    def categories(self) -> list[str]:
        """All categories that the keyword rules can assign, in alphabetical order."""
        return sorted(
            {category for _, category in self.category_keywords} | {UNCLASSIFIED}
        )


DEFAULTS = Settings()
