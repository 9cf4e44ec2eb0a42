"""Column expressions for cleaning and classifying text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    trim,
    when,
)

from tillscope.settings import (
    CATEGORY_FAMILIES,
    CATEGORY_KEYWORDS,
    DEFAULTS,
    UNCLASSIFIED,
)

WHITESPACE = " \t\n\r\v\f"
DECIMAL_PATTERN = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
PACK_SIZE_PATTERN = r"(?i)(?<![0-9])([0-9]++(?:\.[0-9]++)?) ?(fl oz|oz|ml|g)(?![a-z])"


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping the dots and backticks that data-derived names may contain."""
    return col("`" + name.replace("`", "``") + "`")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def strip(text: Column, characters: str = WHITESPACE) -> Column:
    """Trim `characters` from both ends. Unlike Spark's `trim`, the default includes tabs and line breaks."""
    return btrim(text, lit(characters))


def normalize_text(text: Column) -> Column:
    """Build a matching key by lowercasing text and collapsing and trimming whitespace."""
    return trim(regexp_replace(lower(text), r"[ \t\r\n]+", " "))


def clean_label(text: Column) -> Column:
    """Remove apostrophes and square brackets. For labels only: on a join key it would break the match."""
    return translate(text, "'[]", "")


def flag_wholesale(
    item_name: Column, keyword: str = DEFAULTS.wholesale_keyword
) -> Column:
    """Return 1 if the item name contains the keyword (case-insensitive), else 0."""
    return when(lower(item_name).contains(keyword.lower()), 1).otherwise(0)


def classify_product(
    item_name: Column, keywords: Sequence[tuple[str, str]] = CATEGORY_KEYWORDS
) -> Column:
    """Return the category of the last entry in `keywords` that matches the item name, or `UNCLASSIFIED`."""
    lowercase_name = lower(item_name)
    matches = [
        when(lowercase_name.contains(keyword), category)
        for keyword, category in reversed(keywords)
    ]
    return coalesce(*matches, lit(UNCLASSIFIED))


def product_family(
    category: Column, families: Sequence[tuple[str, str]] = CATEGORY_FAMILIES
) -> Column:
    """Map a category to its product family, defaulting to `UNCLASSIFIED`."""
    return coalesce(
        *(when(category == member, family) for member, family in families),
        lit(UNCLASSIFIED)
    )


def parse_audience_size(text: Column) -> Column:
    """Parse the stated audience size as a plain decimal. Anything else, such as '1,200' or '~500', returns -1."""
    trimmed = trim(text)
    return when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double")).otherwise(
        -1.0
    )


def extract_pack_size(item_name: Column) -> Column:
    """Extract the first pack size in an item name, e.g. '6.5 fl oz', as a struct of `size_value` and `size_unit`."""
    return struct(
        regexp_extract(item_name, PACK_SIZE_PATTERN, 1)
        .try_cast("double")
        .alias("size_value"),
        null_if_empty(lower(regexp_extract(item_name, PACK_SIZE_PATTERN, 2))).alias(
            "size_unit"
        ),
    )
