"""Strict parsing of report text into typed values.

Spark's casts are lenient: they trim whitespace and accept exponents, partial dates and time zone suffixes. Each
``try_parse`` function validates the exact format first and returns null for anything else.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridmarket.functions.columns import as_column

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_TIME_OF_DAY_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Timestamp formats used in reports, requests and CSV exports, respectively.
SLASH_TIMESTAMP_PATTERN = (
    rf"{_YEAR_PATTERN}/[0-9]{{2}}/[0-9]{{2}} {_TIME_OF_DAY_PATTERN}"
)
ISO_TIMESTAMP_PATTERN = rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}T{_TIME_OF_DAY_PATTERN}"
EXPORT_TIMESTAMP_PATTERN = (
    rf"{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}} {_TIME_OF_DAY_PATTERN}(\.[0-9]{{1,6}})?"
)

# Matches one CSV field; an unclosed quote extends to the end of the line. Possessive quantifiers prevent backtracking,
# so matching takes linear time and cannot overflow the stack on long lines.
_FIELD_PATTERN = r'(?:[^",]++|"[^"]*+"?)*+'
# Fast path: nearly all lines have no quoted commas, so they can use a much cheaper split on every comma.
_NO_QUOTED_COMMA_PATTERN = r'\A(?:[^"]*+"[^",]*+")*+[^"]*+\z'


def _null_unless_matches(text: Column | str, pattern: str) -> Column:
    text = as_column(text)
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def try_parse_time(
    text: Column | str, forms: Sequence[str] = (SLASH_TIMESTAMP_PATTERN,)
) -> Column:
    """Parse text matching one of ``forms`` (default ``yyyy/MM/dd HH:mm:ss``) as ``timestamp_ntz``; null if invalid."""
    matched_text = _null_unless_matches(text, "|".join(forms))
    return F.replace(matched_text, F.lit("/"), F.lit("-")).try_cast("timestamp_ntz")


def parse_time(
    text: Column | str, forms: Sequence[str] = (SLASH_TIMESTAMP_PATTERN,)
) -> Column:
    """Parse like ``try_parse_time``, but fail the job on malformed text. Null and empty strings return null."""
    text = as_column(text)
    parse_error = F.raise_error(F.concat(F.lit("Malformed time: "), text))
    return F.when(text != "", F.coalesce(try_parse_time(text, forms), parse_error))


def try_parse_integer(text: Column | str) -> Column:
    """Parse one to nine digits as an integer."""
    return _null_unless_matches(text, r"[0-9]{1,9}").try_cast("int")


def try_parse_decimal(text: Column | str) -> Column:
    """Parse digits with an optional minus sign and optional fractional part as a double."""
    return _null_unless_matches(text, r"-?[0-9]++(\.[0-9]++)?").try_cast("double")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(as_column(text), F.lit(""))


def has_balanced_quotes(line: Column | str) -> Column:
    """Check whether a line contains an even number of double quotes."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 0


def split_fields(line: Column | str) -> Column:
    """Split a CSV line into fields, keeping their quotes. Commas inside double quotes are not delimiters."""
    return F.when(
        as_column(line).rlike(_NO_QUOTED_COMMA_PATTERN), F.split(line, ",")
    ).otherwise(_extract_fields_by_regex(line))


def split_leading_fields(line: Column | str, count: int) -> Column:
    """Return the first ``count`` fields of a line. The rest is only split if those fields contain a quote."""
    prefix = F.substring_index(line, ",", count)
    return F.when(
        prefix.contains('"'), F.slice(_extract_fields_by_regex(line), 1, count)
    ).otherwise(F.split(prefix, ","))


def _extract_fields_by_regex(line: Column | str) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )


def unquote(field: Column) -> Column:
    """Remove a field's enclosing quotes and unescape doubled quotes. Whitespace is not trimmed."""
    is_quoted = (
        field.startswith('"') & field.endswith('"') & (F.octet_length(field) > 1)
    )
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_at(fields: Column | str, position: Column | int) -> Column:
    """Return the unquoted field at the 1-based ``position``, or null if it is out of range."""
    return unquote(F.get(fields, position - 1))
