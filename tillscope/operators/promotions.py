"""Transform the promotion plan, which defines each promotion's products, recipients and dates.

A plan has three sheets: promotions with their dates, their products, and their mailing lists. Column names refer to
a promotion as an event. Most operators work on *offers*: one row per valid sheet row and SKU, with an inclusive date
range. Days, products and recipients are expanded into rows only when the output requires that grain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from tillscope.functions.dates import (
    date_range,
    default_end_date,
    parse_sheet_date,
    promo_length,
)
from tillscope.functions.measures import sorted_set
from tillscope.functions.text import clean_label, named, parse_audience_size
from tillscope.operators.series import fill_daily_gaps
from tillscope.scaling.joins import lookup_table, spread
from tillscope.settings import DEFAULTS, Settings

# Wildcard in the product sheet that matches every product in the catalog.
ALL_PRODUCTS = "All"
# Placeholder shown in reports for text fields left empty in the plan.
UNKNOWN = "UNKNOWN"


def clean_promo_dates(
    promo_sheet: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the promotion dates. An unparseable start becomes null and an unparseable end gets the default."""
    parsed = promo_sheet.withColumns(
        {name: parse_sheet_date(col(name)) for name in ("start_date", "end_date")}
    )
    return parsed.withColumn(
        "end_date",
        default_end_date(col("start_date"), col("end_date"), settings.open_ended_days),
    )


def _promo_validation_error() -> Column:
    return (
        when(col("event_name").isNull(), "no_name")
        .when(col("start_date").isNull(), "bad_start")
        .when(col("end_date") < col("start_date"), "reversed")
    )


def get_scheduled_promos(
    promo_sheet: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sheet rows that have a name and a valid date range, with parsed dates and any extra columns."""
    return clean_promo_dates(promo_sheet, settings).filter(
        col("event_name").isNotNull() & (col("start_date") <= col("end_date"))
    )


def fill_unknown(promos: DataFrame) -> DataFrame:
    """Replace nulls in all string columns with 'UNKNOWN'."""
    string_columns = [name for name, dtype in promos.dtypes if dtype == "string"]
    return promos.withColumns(
        {name: coalesce(named(name), lit(UNKNOWN)) for name in string_columns}
    )


def get_mailing_list_names(audience_sheet: DataFrame) -> list[str]:
    """Return the mailing list names from the audience sheet's column headers."""
    return [name for name in audience_sheet.columns if name != "row_seq"]


def unpivot_audience_sheet(audience_sheet: DataFrame) -> DataFrame:
    """Unpivot the wide audience sheet to `event_name` and `email`, dropping blanks and keeping duplicates."""
    list_columns = [
        named(name).cast("string").alias(name)
        for name in get_mailing_list_names(audience_sheet)
    ]
    if not list_columns:
        return audience_sheet.sparkSession.createDataFrame(
            [], "event_name string, email string"
        )
    return audience_sheet.unpivot([], list_columns, "event_name", "email").filter(
        trim("email") != ""
    )


def unpivot_audience(audience_sheet: DataFrame) -> DataFrame:
    """Return one row per mailing list and recipient. Emails are not trimmed, so padded variants stay distinct."""
    return unpivot_audience_sheet(audience_sheet).distinct()


def count_recipients(audience: DataFrame) -> DataFrame:
    """Count the recipients on each mailing list."""
    return audience.groupBy("event_name").agg(count("*").alias("recipient_count"))


def clean_promo_products(products: DataFrame) -> DataFrame:
    """Keep product sheet rows that have both a promotion name and a SKU."""
    return products.select("event_name", "sku").filter(
        col("event_name").isNotNull() & (col("sku") != "")
    )


def expand_product_wildcard(products: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each promotion's distinct SKUs, expanding 'All' to every catalog SKU. Non-catalog SKUs are kept.

    Each catalog SKU gets two join keys, its own value and the wildcard, which makes the expansion an equi-join.
    """
    catalog_keys = catalog.select(
        col("sku").alias("catalog_sku"),
        explode(array("sku", lit(ALL_PRODUCTS))).alias("sku"),
    )
    in_catalog = col("catalog_sku").isNotNull()
    return (
        clean_promo_products(products)
        .join(catalog_keys, "sku", "left")
        .filter(in_catalog | (col("sku") != ALL_PRODUCTS))
        .select(
            "event_name",
            coalesce("catalog_sku", "sku").alias("sku"),
            in_catalog.alias("in_catalog"),
        )
        .distinct()
    )


def attach_promo_products(promos: DataFrame, scope: DataFrame) -> DataFrame:
    """Build offers by joining `promos` to their SKUs on `event_name`. Promotions without products are dropped."""
    return promos.join(scope.select("event_name", "sku"), "event_name").select(
        *map(named, promos.columns), "sku"
    )


def explode_promo_days(promos: DataFrame) -> DataFrame:
    """Explode each date range into one row per day, adding `event_date` and a zero-based `day_index`."""
    days = date_range(col("start_date"), col("end_date"))
    return promos.select("*", posexplode(days).alias("day_index", "event_date"))


def _get_sheet_columns(offers: DataFrame) -> list[Column]:
    return [named(name) for name in offers.columns if name != "sku"]


def get_promo_days(promos: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct combinations of `event_name`, the given columns and each active `sale_date`."""
    return (
        explode_promo_days(promos)
        .select("event_name", *columns, col("event_date").alias("sale_date"))
        .distinct()
    )


def filter_mailed_offers(offers: DataFrame, audience: DataFrame) -> DataFrame:
    """Keep offers whose promotion has at least one recipient."""
    return offers.join(
        audience.select("event_name").distinct(), "event_name", "left_semi"
    )


def extract_offers(concise_master: DataFrame) -> DataFrame:
    """Reconstruct the offers from a stored concise event master."""
    return concise_master.filter(col("day_index") == 0).drop("day_index", "event_date")


def attach_audience(promos: DataFrame, audience: DataFrame) -> DataFrame:
    """Join `promos` to their recipients on `event_name`. A row without recipients is kept once, with a null `email`.

    Recipients are repartitioned evenly first, so the fan-out of the largest mailing list is shared by all tasks.
    """
    unmailed_promos = promos.select("event_name").subtract(
        audience.select("event_name").distinct()
    )
    recipients = spread(
        audience.unionByName(unmailed_promos, allowMissingColumns=True),
        "event_name",
        "email",
    )
    return recipients.join(lookup_table(promos), "event_name").select(
        *map(named, promos.columns), "email"
    )


def event_master_verbose(offers: DataFrame, audience: DataFrame) -> DataFrame:
    """Build the recipient-level event master: one row per sheet row, day, recipient and SKU."""
    daily_offers = explode_promo_days(attach_audience(offers, audience))
    return daily_offers.select(
        *_get_sheet_columns(offers), "day_index", "event_date", "email", "sku"
    )


def event_master_concise(offers: DataFrame, audience: DataFrame) -> DataFrame:
    """Build the promotion calendar: one row per sheet row, day and SKU, with the recipient count.

    Here `event_length` excludes the end date, so it is 0 for a one-day promotion.
    """
    offers_with_counts = fill_unknown(offers).join(
        count_recipients(audience), "event_name", "left"
    )
    return explode_promo_days(offers_with_counts).select(
        *_get_sheet_columns(offers),
        "day_index",
        "event_date",
        "sku",
        coalesce("recipient_count", lit(0)).alias("recipient_count"),
        promo_length("start_date", "end_date", inclusive=False).alias("event_length"),
    )


def get_first_promo_definition(offers: DataFrame) -> DataFrame:
    """Return one row per promotion name, taken from its first valid sheet row. The analyses ignore later dates."""
    attributes = struct("start_date", "end_date", "stated_audience", "content", "code")
    first_definitions = offers.groupBy("event_name").agg(
        min_by(attributes, "row_seq").alias("first")
    )
    return fill_unknown(first_definitions.select("event_name", "first.*")).select(
        "event_name",
        "start_date",
        "end_date",
        promo_length("start_date", "end_date").alias("event_length"),
        parse_audience_size(col("stated_audience")).alias("numaudience"),
        clean_label(col("content")).alias("content"),
        clean_label(col("code")).alias("code"),
    )


def get_promoted_skus(offers: DataFrame) -> DataFrame:
    """Return one row per promotion name and SKU, with `promoted` set to true to flag matches in a left join."""
    return offers.select("event_name", "sku", lit(True).alias("promoted")).distinct()


def promo_product_pairs(offers: DataFrame) -> DataFrame:
    """Return one row per promotion name and SKU, with the dates of the promotion's first valid sheet row."""
    return offers.groupBy("event_name", "sku").agg(
        *(min_by(name, "row_seq").alias(name) for name in ("start_date", "end_date"))
    )


def active_promos(offers: DataFrame) -> DataFrame:
    """Collect the sorted distinct names of active promotions into `events`, per promoted SKU and `sale_date`."""
    return (
        explode_promo_days(offers)
        .groupBy("sku", col("event_date").alias("sale_date"))
        .agg(sorted_set("event_name").alias("events"))
    )


def active_promo_calendar(offers: DataFrame) -> DataFrame:
    """Return every day of the plan with its promotions and counts of promoted SKUs and SKUs with stacked offers."""
    daily_promos = (
        active_promos(offers)
        .groupBy("sale_date")
        .agg(
            sort_array(array_distinct(flatten(collect_set("events")))).alias("events"),
            count("*").alias("sku_count"),
            count_if(size("events") > 1).alias("stacked_sku_count"),
        )
    )
    events = coalesce("events", array())
    return fill_daily_gaps(daily_promos).select(
        col("sale_date").alias("event_date"),
        events.alias("events"),
        size(events).alias("numevents"),
        "sku_count",
        "stacked_sku_count",
    )


def validate_promo_plan(
    promo_sheet: DataFrame,
    scope: DataFrame,
    audience: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each sheet row with parsed dates, recipient and SKU counts, and a `status` of 'ok' or an error code."""
    sku_counts = scope.groupBy("event_name").agg(count("*").alias("sku_count"))
    status = coalesce(
        _promo_validation_error(),
        when(col("sku_count").isNull(), "no_products"),
        lit("ok"),
    )
    return (
        clean_promo_dates(promo_sheet, settings)
        .select("row_seq", "event_name", "start_date", "end_date", "stated_audience")
        .join(count_recipients(audience), "event_name", "left")
        .join(sku_counts, "event_name", "left")
        .select(
            "row_seq",
            "event_name",
            "start_date",
            "end_date",
            parse_audience_size(col("stated_audience")).alias("numaudience"),
            coalesce("recipient_count", lit(0)).alias("recipient_count"),
            coalesce("sku_count", lit(0)).alias("sku_count"),
            status.alias("status"),
        )
    )


def unknown_promo_names(
    promo_sheet: DataFrame, products: DataFrame, audience_sheet: DataFrame
) -> DataFrame:
    """Find audience columns and product rows with no match in the promotion sheet, which usually indicates a typo."""
    list_names = lit(get_mailing_list_names(audience_sheet)).cast("array<string>")
    audience_refs = promo_sheet.sparkSession.range(1, numPartitions=1).select(
        lit("audience_sheet").alias("sheet"), explode(list_names).alias("event_name")
    )
    product_refs = products.select(
        lit("promo_products").alias("sheet"), "event_name", "sku"
    )
    all_refs = product_refs.unionByName(audience_refs, allowMissingColumns=True)
    return all_refs.join(promo_sheet, "event_name", "left_anti").select(
        "sheet", "event_name", "sku"
    )
