"""Scalar column transforms used by the sales and screening features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_target(sales: Column) -> Column:
    """Natural log of sales (not of sales + 1) as a 32-bit float, the regression label."""
    return F.log(sales.cast("double")).cast("float")


def add_one(c: Column) -> Column:
    """``c + 1`` as a 32-bit integer; NULL stays NULL."""
    return (c + F.lit(1)).cast("int")


def round_half_even(c: Column) -> Column:
    """Round to the nearest integer, an exact half going to the even neighbour."""
    return F.bround(c, 0).cast("int")


def string_upper(c: Column) -> Column:
    """Full Unicode upper case ('ß' becomes 'SS')."""
    return F.upper(c)


def string_length(c: Column) -> Column:
    """Number of characters (code points) of a string."""
    return F.char_length(c)
