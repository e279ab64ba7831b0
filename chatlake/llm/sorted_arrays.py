"""Looking numbers up in sorted array columns with built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Powers of two, greatest first: enough for any array that Spark can hold.
HALVINGS = [1 << i for i in range(30, -1, -1)]


def count_upto(values: Column, limit: Column) -> Column:
    """How many elements of the ascending array ``values`` are less than or equal
    to ``limit``, found by bisection; 0 if either is NULL."""
    steps = F.array(*map(F.lit, HALVINGS))
    further = lambda at, step: F.coalesce(F.get(values, at + step - 1) <= limit, F.lit(False))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(further(at, step), at + step).otherwise(at))
