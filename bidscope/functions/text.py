"""Text predicates and codecs written as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A value is "not blank" when it holds a character that Java does not count
# as white space (space, tab, line breaks, U+3000 and the other Unicode space
# separators).  Null counts as blank.
_NOT_BLANK = r"\P{javaWhitespace}"


def not_blank(col: Column | str) -> Column:
    """True when the string holds a non-white-space character; False for null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(_NOT_BLANK), F.lit(False))


def is_blank(col: Column | str) -> Column:
    """True for null, '' and strings made only of white space."""
    return ~not_blank(col)


def utf16_length(col: Column | str) -> Column:
    """Length in UTF-16 code units, so a character outside the BMP counts 2."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def java_string_hash(col: Column | str) -> Column:
    """The 32-bit string hash h = 31*h + unit over UTF-16 code units, as a signed long.

    Folded with a higher-order ``aggregate`` over the code units, reduced
    modulo 2^32 at every step and read back as a signed 32-bit value.
    """
    c = F.col(col) if isinstance(col, str) else col
    units_hex = F.hex(F.encode(c, "UTF-16BE"))
    n_units = F.floor(F.length(units_hex) / 4).cast("int")
    modulus = F.lit(4294967296)
    folded = F.aggregate(
        F.sequence(F.lit(0), F.greatest(n_units - 1, F.lit(0))),
        F.lit(0).cast("long"),
        lambda acc, i: F.when(
            i < n_units,
            F.pmod(
                acc * 31 + F.conv(F.substring(units_hex, i * 4 + 1, 4), 16, 10).cast("long"),
                modulus,
            ),
        ).otherwise(acc),
    )
    signed = F.when(folded >= F.lit(2147483648), folded - modulus).otherwise(folded)
    return F.when(c.isNull(), F.lit(None).cast("long")).otherwise(signed)


# Java's number grammar.  An int is an optionally signed run of ASCII digits
# within the 32-bit range.  A double is what java.lang.Double.parseDouble
# accepts: optional surrounding characters up to U+0020, a sign, NaN,
# Infinity, a decimal with optional fraction and exponent, or a hexadecimal
# float, each optionally followed by d, D, f or F.
INT_PATTERN = r"^[+-]?[0-9]+\z"
DOUBLE_PATTERN = (
    r"^[\x00-\x20]*[+-]?(NaN|Infinity|"
    r"(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|"
    r"(0[xX]([0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))"
    r"[\x00-\x20]*\z"
)
# The only special doubles Java accepts.
_JAVA_SPECIAL_DOUBLE = r"^[\x00-\x20]*[+-]?(NaN|Infinity)[\x00-\x20]*\z"


def parse_int(col: Column | str) -> Column:
    """Text to a 32-bit int under Java's rules, or null when the text is not one."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_double(col: Column | str) -> Column:
    """Text to a double under Java's rules, or null when the text is not one.

    Spark's string-to-double cast runs Java's parser and, only when that
    fails, also accepts the literals inf, infinity and nan in any case.  So
    the cast alone decides every text except those holding ``inf`` or
    ``nan``, which must also be spelled as Java spells them.  This keeps the
    common path to one cast, with no regular expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    lowered = F.lower(c)
    maybe_special = lowered.contains("inf") | lowered.contains("nan")
    return (
        F.when(maybe_special, F.when(c.rlike(_JAVA_SPECIAL_DOUBLE), c.try_cast("double")))
        .otherwise(c.try_cast("double"))
    )
