"""Text cleaning as native Spark expressions.

Everything here returns a ``Column`` built from built-in functions, so it runs
inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from harvest_panel.functions._cols import as_col

# Characters that count as whitespace when stripping keys and numbers: the
# ASCII controls tab to carriage return, the information separators 0x1C-0x1F,
# space, next line, no-break space, Ogham space mark, the en quad to hair
# space block, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
# The same characters as literal text, for ``btrim``.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal or scientific number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent. Hex, NaN,
# Infinity and suffixes such as 12d are rejected.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included.

    ``trim`` only removes spaces; region keys arrive padded with tabs and
    no-break spaces too. ``btrim`` with an explicit character set does this
    without a regular expression.
    """
    return F.btrim(as_col(c), F.lit(WHITESPACE_CHARS))


def normalize_key(c: Column | str) -> Column:
    """Canonical region key: outer whitespace stripped, upper-cased.

    Inner spaces are kept. Null stays null; a whitespace-only text becomes
    the empty string.
    """
    return F.upper(strip_unicode(c))


def normalized_entity(c: Column | str) -> Column:
    """``normalize_key`` with an empty result treated as missing."""
    n = normalize_key(c)
    return F.when(n != F.lit(""), n)


def number_from_text(t: Column | str) -> Column:
    """Parse already-stripped text as a finite double, else null.

    The expression names its text once, so a filter that Spark copies below the
    projection matches it once more and not many times. The remainder by
    infinity leaves finite numbers as they are and makes NaN of infinite ones.
    """
    number = F.regexp_extract(as_col(t), NUMBER_PATTERN, 0).try_cast("double")
    return F.nanvl(number % F.lit(float("inf")), F.lit(None).cast("double"))


def parse_number(c: Column | str) -> Column:
    """Parse text as a finite double; anything that is not a plain number is null.

    ``try_cast`` alone accepts ``12d``, ``0x1p3``, ``NaN`` and ``Infinity``,
    so the text must first match ``NUMBER_PATTERN``; overflow to an infinity
    is also treated as missing.
    """
    return number_from_text(strip_unicode(as_col(c).cast("string")))


def parse_formatted_number(c: Column | str) -> Column:
    """Parse a number written with thousands separators, such as ``9,856``.

    Every comma is removed before the text is stripped and parsed.
    """
    return parse_number(F.translate(as_col(c).cast("string"), ",", ""))


def integer_from_double(d: Column | str, strict: bool = False, what: str = "value") -> Column:
    """An integral double as INT; a fraction gives null, or fails when ``strict``."""
    d = as_col(d)
    fractional = d % 1 != 0
    if strict:
        bad = F.raise_error(F.concat(F.lit(f"{what} is not an integer: "), d.cast("string")))
        return F.when(fractional, bad.cast("int")).otherwise(d.try_cast("int"))
    return F.when(~fractional, d.try_cast("int"))


def parse_integer(c: Column | str, strict: bool = False, what: str = "value") -> Column:
    """Parse text holding an integral number, such as ``2013`` or ``2013.0``.

    A number with a nonzero fraction is null, or fails the query when
    ``strict`` is set. Values outside the INT range are null.
    """
    return integer_from_double(parse_number(c), strict, what)


def is_missing_number(c: Column | str) -> Column:
    """True for null and NaN, the two ways a measure can be missing."""
    x = as_col(c)
    return x.isNull() | F.isnan(x)
