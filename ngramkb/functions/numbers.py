"""How probabilities are written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_20(p: Column | str) -> Column:
    """``p`` with exactly 20 digits after the point and no exponent.

    The shortest decimal that reads back as ``p`` is rounded half-up or padded
    to 20 places: 0.1 gives 0.10000000000000000000 and 1.25E-5 gives
    0.00001250000000000000. Probabilities are below 1, so DECIMAL(38, 20)
    holds them; the casts stay in generated code.
    """
    return _col(p).cast("string").cast("decimal(38,20)").cast("string")


def shortest_double_text(p: Column | str) -> Column:
    """``p`` as Java prints a double: 0.0, 0.0123 or 1.2360266157547809E-8."""
    return _col(p).cast("string")
