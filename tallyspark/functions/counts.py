"""Lenient conversion of raw sheet cells to whole counts, as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.columns import col_of, let, strip, thai_to_ascii_digits

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_TWO_POW_63 = 9.223372036854775807e18


def normalized_number_text(c: str | Column) -> Column:
    """Commas removed, trimmed, Thai digits mapped, underscores between digits dropped."""
    t = thai_to_ascii_digits(strip(F.replace(col_of(c), F.lit(","), F.lit(""))))
    return F.regexp_replace(t, r"(?<=[0-9])_(?=[0-9])", "")


def _count_of(t: Column) -> Column:
    """(is a count, value) of an already normalised text."""
    d = t.try_cast("double")
    ok = F.coalesce(t.rlike(_DECIMAL), F.lit(False)) & d.isNotNull() & (F.abs(d) < F.lit(_TWO_POW_63))
    return F.struct(ok.alias("ok"), F.when(ok, d.cast("bigint")).otherwise(F.lit(0).cast("bigint")).alias("count"))


def coerce_count(c: str | Column) -> Column:
    """Whole count truncated toward zero; NULL, empty, junk and out-of-range values give 0."""
    return let(normalized_number_text(c), _count_of)["count"]


def count_was_coerced(c: str | Column) -> Column:
    """True when the value fell back to 0 because it was NULL, empty or not a number."""
    return ~let(normalized_number_text(c), _count_of)["ok"]


def parse_integer(c: str | Column) -> Column:
    """Strict integer: trimmed, Thai digits mapped, optional sign; NULL otherwise."""
    t = thai_to_ascii_digits(strip(col_of(c)))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
