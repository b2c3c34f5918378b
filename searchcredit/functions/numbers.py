"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, digits: int) -> Column:
    """Round half away from zero on the value's shortest decimal form.

    Spark's ``round`` rounds ``HALF_UP`` on the decimal text of a double, so
    ``1.005`` becomes ``1.01`` as a reader of the number expects.
    """
    return F.round(c, digits)
