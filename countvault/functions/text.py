"""Column expressions for the tab-separated text of count matrices and sample sheets.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values read as missing, matching the default missing-value list of the
# pandas CSV reader (the empty field is the first entry).
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Leading and trailing white space as Python's str.strip() sees it: Unicode
# white space plus the separators U+001C to U+001F.
_EDGE_SPACE = r"(?U)\A[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+\z"

# A field wholly inside double quotes.
_QUOTED = r'(?s)\A".*"\z'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_cr(line: Column | str) -> Column:
    """The line without one trailing carriage return (left by CRLF files)."""
    line = _col(line)
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def drop_bom(text: Column | str) -> Column:
    """The text without a leading byte-order mark."""
    text = _col(text)
    return F.when(text.startswith("\ufeff"), text.substr(F.lit(2), F.length(text))).otherwise(text)


def split_fields(line: Column | str) -> Column:
    """Tab-separated fields of a line, trailing empty fields kept."""
    return F.split(drop_trailing_cr(line), "\t", -1)


def unquote(field: Column) -> Column:
    """A field wholly inside double quotes loses them, and "" inside reads as "."""
    inner = F.regexp_replace(field.substr(F.lit(2), F.length(field) - 2), '""', '"')
    return F.when((F.length(field) >= 2) & field.rlike(_QUOTED), inner).otherwise(field)


def is_missing(field: Column) -> Column:
    """True when the whole field is a missing-value token."""
    return field.isin(*MISSING_TOKENS)


def null_if_missing(field: Column) -> Column:
    """Null when the whole field is a missing-value token; otherwise unchanged."""
    return F.when(is_missing(field), F.lit(None).cast("string")).otherwise(field)


def header_fields(line: Column | str) -> Column:
    """Header names of a text table: split, byte-order mark dropped, names unquoted."""
    return F.transform(split_fields(drop_bom(line)), unquote)


def value_fields(line: Column | str) -> Column:
    """Data fields exactly as written, with missing-value tokens as nulls."""
    return F.transform(split_fields(line), null_if_missing)


def sheet_value_fields(line: Column | str) -> Column:
    """Sample-sheet fields: unquoted, then missing-value tokens as nulls."""
    return F.transform(split_fields(line), lambda f: null_if_missing(unquote(f)))


def field_at(fields: Column, position: Column | int) -> Column:
    """The field at a 1-based position, or null past the end of the array."""
    pos = F.lit(position) if isinstance(position, int) else position
    return F.try_element_at(fields, pos.cast("int"))


def strip(text: Column | str) -> Column:
    """Leading and trailing white space removed, as Python's str.strip() does."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def library_to_sample_id(library_name: Column | str) -> Column:
    """Sample ID of a sequencing library: the text before the first '_', hyphens as dots."""
    return F.translate(F.substring_index(_col(library_name), "_", 1), "-", ".")


def text_or_nan(text: Column) -> Column:
    """A missing label written as the text 'nan', the way the curated tables store it."""
    return F.coalesce(text, F.lit("nan"))
