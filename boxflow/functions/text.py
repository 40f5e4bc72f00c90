"""Text cleaning of export values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxflow.schema import NULL_TOKENS, UNKNOWN

# Unicode white space (the White_Space property), written out so the same class
# works in Java and RE2 regular expressions.
WHITE_SPACE_CHARS = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_FIRST_TOKEN = f"^([^{WHITE_SPACE_CHARS}]+)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The same white space as single characters, for Spark's character-set trim.
WHITE_SPACE = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    A character-set trim (a scan from both ends) rather than a regular
    expression: it runs on every text column of every export row.
    """
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def is_missing_text(stripped: Column) -> Column:
    """True for an already stripped value that means 'no value'."""
    return stripped.isNull() | stripped.isin("", "-", *NULL_TOKENS)


def clean_text(c: Column | str, default: str = UNKNOWN) -> Column:
    """Stripped text; empty, '-' or a null token becomes ``default``."""
    stripped = strip_text(c)
    return F.when(is_missing_text(stripped), F.lit(default)).otherwise(stripped)


def voyage_code(c: Column | str) -> Column:
    """Voyage code: the first run of non-space characters ('KZO-23/2025 DHZ-EGH' -> 'KZO-23/2025')."""
    stripped = strip_text(c)
    return F.when(is_missing_text(stripped), F.lit(UNKNOWN)).otherwise(
        F.regexp_extract(stripped, _FIRST_TOKEN, 1)
    )


def grade(c: Column | str) -> Column:
    """Container grade A, B or C (any case, padded); anything else is 'Other'."""
    upper = F.upper(strip_text(c))
    return F.when(upper.isin("A", "B", "C"), upper).otherwise(F.lit("Other"))
