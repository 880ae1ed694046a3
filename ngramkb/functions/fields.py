"""Tab-separated fields and strict integer parsing, as column expressions.

Counts are validated the way a strict ``Long.parseLong`` would: an optional
sign and ASCII digits, within the 64-bit range. Spark's own cast is more
lenient (it trims spaces), so every parse checks the text first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional + or - followed by ASCII digits only; leading zeros are allowed.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# A decimal or scientific number as Java prints or parses a double.
DOUBLE_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tab_fields(line: Column | str) -> Column:
    """Cut a line at every tab, keeping empty and trailing empty fields."""
    return F.split(_col(line), "\t", -1)


def field(fields: Column, n: int) -> Column:
    """Field ``n`` (1-based) of a cut line; null when the line is shorter."""
    return F.get(fields, n - 1)


def strict_long(text: Column | str) -> Column:
    """The 64-bit integer written in ``text``, or null when it is not one."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def strict_int(text: Column | str) -> Column:
    """The 32-bit integer written in ``text``, or null when it is not one."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def required_long(text: Column | str, what: str) -> Column:
    """Like :func:`strict_long`, but a bad value fails the whole job."""
    t = _col(text)
    value = strict_long(t)
    message = F.concat(F.lit(f"not an integer {what}: "),
                       F.coalesce(F.to_json(F.struct(t.alias("v"))), F.lit("missing")))
    return F.when(value.isNotNull(), value).otherwise(F.raise_error(message))


def required_double(text: Column | str, what: str) -> Column:
    """The double nearest to the decimal or scientific ``text``; else the job fails."""
    t = _col(text)
    ok = t.rlike(DOUBLE_TEXT)
    message = F.concat(F.lit(f"not a number {what}: "),
                       F.coalesce(F.to_json(F.struct(t.alias("v"))), F.lit("missing")))
    return F.when(ok, t.cast("double")).otherwise(F.raise_error(message))
