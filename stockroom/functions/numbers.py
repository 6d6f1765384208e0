"""ERP number text to decimals, and code cleaning.

ERP extracts deliver every number as text: comma thousands separators
(``1,250,000``), a trailing minus for negatives (``12,000-``), occasional
``.00`` decimals and junk such as ``N/A``.  These expressions parse such text
once, on the JVM, into exact decimals.

Sign modes decide what a minus means:

* ``anywhere`` - a minus anywhere negates and is removed.
* ``ignore``   - every minus is dropped; the value is never negative.
* ``leading``  - only a leading minus negates; ``5-`` does not parse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGN_MODES = ("anywhere", "ignore", "leading")

# A well-formed ERP number: digits with optional commas, one optional dot part
# and at most one minus, at the start or at the end.
NUMBER_TEXT = r"^(-?[0-9][0-9,]*(\.[0-9]+)?|[0-9][0-9,]*(\.[0-9]+)?-)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def item_number(c) -> Column:
    """Item number without surrounding blanks and leading zeros (all zeros give '')."""
    return F.regexp_replace(F.trim(_col(c)), r"^0+", "")


def clean_code(c) -> Column:
    """A code as text without surrounding blanks (store, warehouse, invoice)."""
    return F.trim(_col(c).cast("string"))


def _signed(text: Column, digits_pattern: str, read: Callable[[Column], Column], sign: str, strict: bool) -> Column:
    """``read`` applied to the digits of ``text``, with its sign; 0 where it cannot be read."""
    if sign not in SIGN_MODES:
        raise ValueError(f"sign must be one of {SIGN_MODES}")
    if sign == "leading":
        body, negative = F.regexp_replace(text, "^-", ""), text.startswith("-")
    else:
        body = F.regexp_replace(text, "-", "")
        negative = text.contains("-") if sign == "anywhere" else F.lit(False)
    ok = body.rlike(digits_pattern)
    value = F.when(ok, read(body))
    value = F.when(negative, -value).otherwise(value)
    if strict:
        bad = text.isNotNull() & ~F.coalesce(ok, F.lit(False))
        value = F.when(bad, F.raise_error(F.concat(F.lit("unparsable number: "), text))).otherwise(value)
    return F.coalesce(value, F.lit(0).cast("decimal(38,0)"))


def _whole(digits: Column) -> Column:
    return digits.try_cast("decimal(38,0)")


def _rounded(digits: Column) -> Column:
    """The nearest whole number; the first decimal alone tells which, however many follow."""
    more = F.when(F.regexp_extract(digits, r"\.([0-9])", 1) >= "5", 1).otherwise(0)
    return F.try_add(_whole(F.substring_index(digits, ".", 1)), more).cast("decimal(38,0)")


def amount(c, sign: str = "anywhere", strict: bool = False) -> Column:
    """Money text to a whole number: commas and dots are both removed.

    Dots count as separators, so ``1,234.50`` reads as 123450; that suits a
    currency without minor units.  NULL and (unless ``strict``) unparsable text
    give 0.  Result type decimal(38,0).
    """
    text = F.translate(F.trim(_col(c)), ",.", "")
    return _signed(text, r"^[0-9]+$", _whole, sign, strict)


def quantity(c, sign: str = "anywhere", strict: bool = False) -> Column:
    """Quantity text to a whole number: commas removed, then rounded half away
    from zero (``1.500`` gives 2).  NULL and unparsable text give 0.
    Result type decimal(38,0).
    """
    text = F.translate(F.trim(_col(c)), ",", "")
    return _signed(text, r"^[0-9]+(\.[0-9]+)?$", _rounded, sign, strict)


def number_text_is_valid(c) -> Column:
    """True when trimmed text is a well-formed ERP number (see NUMBER_TEXT)."""
    return F.trim(_col(c)).rlike(NUMBER_TEXT)
