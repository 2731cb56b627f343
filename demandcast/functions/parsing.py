"""Parse ids, dates and quantities from raw values. Invalid values become null.

Trimming and regular expressions cost several times as much as the scan itself. Each parser
therefore has a fast path that checks a few bytes for the common format, and falls back to full
parsing only for other values.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    instr,
    lit,
    octet_length,
    substr,
    substring,
    substring_index,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from demandcast.functions.dates import is_in_period
from demandcast.functions.numbers import finite_or_null
from demandcast.layouts import ID_SEPARATOR
from demandcast.weeks import DAY, Period

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spark's casts alone are too lenient: they accept "2022-1" as a date and "1d" as a number.
ISO_DATE_PREFIX_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]|\z)"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

STRING_TYPE = StringType()
TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return when(_first_and_last_in_range(text, "!", "~"), text).otherwise(_strip(text))


def clean_id(value: Column) -> Column:
    """Cast an id to a trimmed string, preserving case, leading zeros, empty strings and nulls."""
    return trim(value.cast("string"))


def parse_day(
    value: Column, data_type: DataType = STRING_TYPE, padded: bool = True
) -> Column:
    """Parse a valid ``yyyy-MM-dd`` prefix followed by a space, ``T`` or the end of the string.

    The rest is ignored, so a time or time zone never shifts the date. If ``padded`` is true, the
    string is trimmed first. If ``data_type`` is a date or timestamp, the value is cast to a date.
    """
    if isinstance(data_type, TEMPORAL_TYPES):
        return value.cast("date")
    text = value.cast("string")
    use_fast_path = (
        (octet_length(text) == len("yyyy-MM-dd"))
        & text.between("1000", "9999")
        & (_byte_at(text, 5) == b"-")
        & (_byte_at(text, 8) == b"-")
        & _byte_at(text, -1).between(b"0", b"9")
    )
    trimmed = _strip(text) if padded else text
    prefix = when(use_fast_path, text).when(
        trimmed.rlike(ISO_DATE_PREFIX_PATTERN), substring(trimmed, 1, 10)
    )
    return prefix.try_cast("date")


def date_pushdown_filter(
    value: Column, period: Period, data_type: DataType = STRING_TYPE
) -> Column:
    """Build a cheap pushdown predicate on unparsed dates that never rejects a date in the period.

    ISO dates sort lexicographically. Strings that do not start with a digit may be padded, so they
    pass the filter.
    """
    if isinstance(data_type, TEMPORAL_TYPES):
        return is_in_period(value.cast("date"), period)
    text = value.cast("string")
    lower_bound = period.first.isoformat() if period.first else "0"
    upper_bound = (period.last + DAY).isoformat() if period.last else ":"
    return ((text >= lower_bound) & (text < upper_bound)) | (text < "0") | (text >= ":")


def parse_quantity(value: Column, data_type: DataType = STRING_TYPE) -> Column:
    """Parse a finite double from a number or a decimal string with optional sign and exponent."""
    if isinstance(data_type, NumericType):
        return finite_or_null(value.cast("double"))
    text = value.cast("string")
    # A value of up to four characters is too short to parse as hexadecimal or to overflow.
    use_fast_path = (octet_length(text) <= 4) & _first_and_last_in_range(text, "0", "9")
    trimmed = _strip(text)
    return when(use_fast_path, text.try_cast("double")).when(
        trimmed.rlike(DECIMAL_PATTERN), finite_or_null(trimmed.try_cast("double"))
    )


def split_series_id(series_id: Column) -> tuple[Column, Column]:
    """Split a series id into ``store_id`` and ``product_id`` at the first separator.

    If there is no separator, ``store_id`` is the whole string and ``product_id`` is null.
    """
    position = instr(series_id, ID_SEPARATOR)
    store = substring_index(series_id, ID_SEPARATOR, 1)
    product = when(position > 0, substr(series_id, position + 1))
    return store.alias("store_id"), product.alias("product_id")


def _strip(text: Column) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def _byte_at(text: Column, position: int) -> Column:
    return substring(text.cast("binary"), position, 1)


def _first_and_last_in_range(text: Column, min_char: str, max_char: str) -> Column:
    """Check whether the first and last characters are both within an inclusive ASCII range."""
    first_in_range = (text >= min_char) & (text < chr(ord(max_char) + 1))
    return first_in_range & _byte_at(text, -1).between(
        min_char.encode(), max_char.encode()
    )
