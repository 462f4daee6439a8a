"""String trimming and helpers for the shop's delimited text format."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's text files use the ANSI escape sequence for red as their field separator.
SEPARATOR = "\x1b[31m"

_SEPARATOR_PATTERN = re.escape(SEPARATOR)
# The lookbehind ensures each run of separators is tried only once, so matching takes linear time.
_TRAILING_SEPARATORS = rf"(?<!{_SEPARATOR_PATTERN})(?:{_SEPARATOR_PATTERN})++\z"
_DELIMITER_PATTERN = rf"{_SEPARATOR_PATTERN}|[\r\n]"
_SPACE_AND_CONTROLS = "".join(map(chr, range(0x21)))


def trim_spaces_and_controls(text: Column | str) -> Column:
    """Strip U+0000 to U+0020 from both ends. Spark's ``trim`` would leave tabs and line breaks."""
    return F.btrim(text, F.lit(_SPACE_AND_CONTROLS))


def clean_isbn(isbn: Column | str) -> Column:
    """Normalize an ISBN for use as an edition key: trim it and map null to an empty string."""
    return F.coalesce(trim_spaces_and_controls(isbn), F.lit(""))


def split_fields(line: Column | str) -> Column:
    """Split a line on the separator, dropping trailing empty fields."""
    return F.split(F.regexp_replace(line, _TRAILING_SEPARATORS, ""), _SEPARATOR_PATTERN)


def join_fields(*cols: str) -> Column:
    """Concatenate columns into a delimited line. Nulls become empty fields to keep positions."""
    return F.concat_ws(
        SEPARATOR, *(F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols)
    )


def contains_delimiter(*cols: str) -> Column:
    """Check if any column contains a separator or line break, which the format cannot escape."""
    return F.concat_ws(" ", *cols).rlike(_DELIMITER_PATTERN)


def replace_delimiters(text: Column | str) -> Column:
    """Replace separators and line breaks with spaces. Use for display text, never for keys."""
    return F.regexp_replace(text, _DELIMITER_PATTERN, " ")
