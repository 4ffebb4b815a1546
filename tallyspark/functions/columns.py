"""Shared column expressions: Unicode trimming, Thai digits, rounding, ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark import labels

# Every Unicode white space character, not only the ASCII ones.
_SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; NULL stays NULL."""
    return F.btrim(col_of(c), F.lit(_SPACES))


def remove_all(c: str | Column, tokens: tuple[str, ...]) -> Column:
    """Remove every occurrence of each token, in order."""
    out = col_of(c)
    for token in tokens:
        out = F.replace(out, F.lit(token), F.lit(""))
    return out


def thai_to_ascii_digits(c: str | Column) -> Column:
    """Map Thai digits ๐-๙ to 0-9."""
    return F.translate(col_of(c), labels.THAI_DIGITS, labels.ASCII_DIGITS)


def round2_half_even(c: str | Column) -> Column:
    """Round a double to two decimals, ties to even, as rint(x * 100) / 100."""
    return F.rint(col_of(c) * F.lit(100.0)) / F.lit(100.0)


def pct_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den * 100 when den > 0, else 0."""
    num, den = col_of(num), col_of(den)
    return F.when(den > 0, num.cast("double") / den.cast("double") * F.lit(100.0)).otherwise(F.lit(0.0))


def pct_or_null(num: str | Column, den: str | Column) -> Column:
    """num / den * 100 when den > 0, else NULL."""
    num, den = col_of(num), col_of(den)
    return F.when(den > 0, num.cast("double") / den.cast("double") * F.lit(100.0))


def int_array(values) -> Column:
    return F.array(*[F.lit(int(v)) for v in values])


def is_signed_integer_text(c: str | Column) -> Column:
    """True when the text is an optionally signed base-10 integer."""
    return col_of(c).rlike(r"^[+-]?[0-9]+$")


def parse_signed_integer(c: str | Column) -> Column:
    """Value of an optionally signed base-10 integer text, NULL otherwise or on overflow."""
    c = col_of(c)
    return F.when(is_signed_integer_text(c), c.try_cast("bigint"))


def base_name(path: str | Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(col_of(path), "/", -1)


def let(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` as a lambda variable.

    Expressions that refer to one input many times (spelling, parsing) would
    otherwise copy the input's whole expression tree into every use.
    """
    return F.get(F.transform(F.array(value), body), 0)
