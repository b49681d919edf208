"""Expressions for parsing raw text. None raises on malformed input, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]++"
PADDING_PATTERN = r"[\x00-\x20]*+"
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_FIELD_PATTERN = f"{_QUOTED_FIELD_PATTERN}|[^,]*+"


def matches(text: Column, pattern: str) -> Column:
    """Check whether ``text`` fully matches a regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces and control characters."""
    return matches(line, PADDING_PATTERN)


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed integer, returning null on invalid text or overflow."""
    return F.when(matches(text, INTEGER_PATTERN), text.try_cast(data_type))


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into any number of fields, preserving their quotes."""
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_FIELD_PATTERN}),"), 1
    )


def extract_leading_csv_integers(line: Column, count: int) -> Column:
    """Extract the leading CSV fields as integer strings; non-integer fields become empty strings.

    Nearly all lines contain only digits and commas, and use a plain split as a fast path.
    """
    patterns = [
        rf'\A(?>(?:{_FIELD_PATTERN}),){{{skip}}}("?)({INTEGER_PATTERN})\1(?:,|\z)'
        for skip in range(count)
    ]
    extracted = F.array(*[F.regexp_extract(line, pattern, 2) for pattern in patterns])
    return F.when(matches(line, "[0-9,]*+"), F.split(line, ",", count + 1)).otherwise(
        extracted
    )


def unquote(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled quotes; return null if empty."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(
        ~field.isin("", '""'),
        F.when(matches(field, _QUOTED_FIELD_PATTERN), unescaped).otherwise(field),
    )


def extract_file_name(uri: Column | str) -> Column:
    """Return the URL-decoded last path segment of a file URI."""
    return F.url_decode(
        F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    )


def expand_struct(record: Column) -> Column:
    """Expand a struct into columns, evaluating it once per row.

    With ``record.*``, a later filter on a field is pushed below the projection and repeats the
    whole parse for every field it references. A generator blocks this predicate pushdown.
    """
    return F.inline(F.array(record))
