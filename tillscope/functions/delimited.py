"""Parse CSV text stored in a column.

Spark's CSV reader expects all files to share one header. Delivered files arrive as column values, each with its own
header, so they are split with two regular expressions instead. Both use only possessive quantifiers, which keeps
matching linear and avoids stack overflows on long fields.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType, DecimalType, LongType, TimestampNTZType

from tillscope.functions.dates import parse_export_time

QUOTED_PART_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
UNQUOTED_PART_PATTERN = r"[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+"
FIELD_PATTERN = rf"(?:{QUOTED_PART_PATTERN})?+{UNQUOTED_PART_PATTERN}"
# A quote opens a quoted section only at the start of a field; elsewhere it is a literal character.
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){QUOTED_PART_PATTERN}|"|\r(?!\n))++'

INTEGER_PATTERN = r"\A-?[0-9]+\z"
AMOUNT_PATTERN = r"\A-?[0-9]+(\.[0-9]{1,2})?\z"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes to a string, stripping any leading byte order mark (BOM)."""
    has_bom = substring(content, 1, len(BYTE_ORDER_MARK)) == lit(BYTE_ORDER_MARK)
    body = when(has_bom, substr(content, lit(len(BYTE_ORDER_MARK) + 1))).otherwise(
        content
    )
    return body.cast("string")


def split_records(text: Column) -> Column:
    """Split CSV text into records, header first, skipping empty lines and preserving quoted line breaks."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields without unquoting them."""
    quote_aware = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), quote_aware).otherwise(split(record, ","))


def field_text(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)


def parse_header(text: Column) -> Column:
    """Extract the column names from the first record of a file."""
    return transform(split_fields(regexp_extract(text, RECORD_PATTERN, 0)), field_text)


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a timestamp, integer or decimal, returning null if it is not in export format. Other types pass through."""
    if isinstance(data_type, TimestampNTZType):
        return when(text.isNotNull(), parse_export_time(text))
    if isinstance(data_type, LongType):
        return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    if isinstance(data_type, DecimalType):
        return when(text.rlike(AMOUNT_PATTERN), text.try_cast(data_type))
    return text
