"""Exact reading of numbers written as text in a count matrix.

A count, gene identifier or gene length is accepted only when its written
decimal value is exactly an integer that fits a signed 64-bit long. `4.0`,
`1e3` and `9007199254740993` are whole; `2.5`, `1e-30`, `inf`, `1,204` and
`1e400` are not. Doubles would lose digits above 2^53 and decimals would round
tiny fractions away, so digits and exponent first tell whether the value is whole;
only then is it cast by way of a decimal, all as native Spark expressions.

Integers written the usual way, nearly every cell, take a fast path: a cast that gives
the same text when it is cast back. There are no lambda functions here: Spark compiles
no step that holds one together with its neighbours, and every cell passes through these.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction, optional exponent.
NUMERIC_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_PLAIN_INTEGER = r"\A[+-]?[0-9]{1,18}\z"


def is_numeric(value: Column) -> Column:
    """True when the text reads as a decimal number; null stays null."""
    return value.rlike(NUMERIC_PATTERN)


def _general_whole(value: Column) -> Column:
    """The integer a decimal number denotes, or null if digits other than zero stay behind its point."""
    exponent = F.regexp_extract(F.concat(value, F.lit("e0")), r"[eE]([+-]?[0-9]+)", 1).try_cast("int").cast("long")
    decimals = F.length(F.regexp_extract(value, r"\.([0-9]*)", 1))
    last_zeros = F.length(F.regexp_extract(F.translate(value, ".", ""), r"(0*)(?:[eE]|\z)", 1))
    return (
        F.when(~value.rlike(r"\A[^eE]*[1-9]"), F.lit(0).cast("long"))
        .when(exponent + last_zeros >= decimals, value.try_cast("decimal(38, 0)").try_cast("long"))
    )


def whole_value(value: Column) -> Column:
    """The exact integer a numeric text denotes, or null when it is not a whole long."""
    plain = value.try_cast("long")
    return (
        F.when(plain.cast("string") == value, plain)
        .when(value.rlike(_PLAIN_INTEGER), value.cast("long"))
        .when(is_numeric(value), _general_whole(value))
        .otherwise(F.lit(None).cast("long"))
    )


def is_whole(value: Column) -> Column:
    """True when the text is a whole number in signed 64-bit range."""
    return whole_value(value).isNotNull()


def is_negative_number(value: Column) -> Column:
    """True when the text is a decimal number below zero, whole or not."""
    mantissa = F.regexp_extract(value, r"\A-([0-9.]*)", 1)
    return F.when(value.startswith("-"), is_numeric(value) & mantissa.rlike("[1-9]")).otherwise(F.lit(False))
