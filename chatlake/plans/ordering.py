"""Numbering and running aggregates within groups that survive hot groups.

``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to
one task.  In message archives one contact (a member of a huge group chat) or
one archive can hold a large share of all rows, so that task would sort a
third of the data alone.  These helpers split each group into ordered slices
instead:

1. ``repartitionByRange`` on (group, order) cuts the sorted key space into
   ranges of similar size; a hot group spans many ranges.  The range index of a
   row (its ``spark_partition_id``) is its slice.
2. Rows are numbered inside each slice (a slice is never larger than one
   range partition): by position for ``number_within``, by a window over
   (group, slice) for running aggregates.
3. Slice sizes per group are a small table (one row per group and slice); a
   window over it gives each slice its offset within the group.
4. The offset is joined back on (group, slice) and added.

The tagged rows are written to the shared folder, so the slices are computed
once and survive the loss of executors.

Every step is a bounded-size task, and the result is identical to the plain
window.  When only the first ``k`` rows of each group are wanted, use
``first_k_within`` instead: Spark then limits each group on the map side
before the shuffle, which bounds hot groups without slicing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.session import stored

_SLICE = "__slice"
_POS = "__pos"


def _range_slices(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], slices: int | None, positions: bool = False
):
    """Rows tagged with their range slice, written once to the shared folder.

    The slice of a row depends on range bounds that Spark samples when the
    exchange runs.  Every consumer must see the same slices, so the tagged rows
    are computed by one exchange, stored, and read by all.
    With ``positions`` the rows are also sorted inside each slice and tagged
    with their position there (``monotonically_increasing_id`` counts rows in
    the order a task produces them).
    """
    keys = [F.col(g).asc_nulls_first() for g in group] + list(order)
    # Without an explicit count, adaptive execution may merge neighbouring small
    # ranges; merged ranges are still contiguous, and the tags are computed once.
    ranged = df.repartitionByRange(slices, *keys) if slices else df.repartitionByRange(*keys)
    if positions:
        ranged = ranged.sortWithinPartitions(*keys).withColumn(_POS, F.monotonically_increasing_id())
    return stored(ranged.withColumn(_SLICE, F.spark_partition_id()), "slices")


def number_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    name: str = "seq",
    slices: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... per group in ``order``, without gaps.

    ``kind`` is the type of the numbers; use ``bigint`` where a group may hold
    more than two billion rows.

    ``order`` must make rows of a group distinct, as ``row_number`` would
    otherwise be arbitrary on ties.  ``group`` may be empty for a global
    numbering.  Group keys must not be NULL.  ``slices`` defaults to the
    shuffle partition count, adjusted by adaptive execution.

    Inside a slice, rows of one group are consecutive and sorted, so a row's
    number within its slice is its position minus the group's first position
    there; no window or further shuffle of the rows is needed.
    """
    group = list(group)
    sliced = _range_slices(df, group, order, slices, positions=True)
    sizes = sliced.groupBy(*group, _SLICE).agg(
        F.count(F.lit(1)).alias("__size"), F.min(_POS).alias("__first")
    )
    before = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy(_SLICE)
    offsets = sizes.select(
        *group,
        _SLICE,
        "__first",
        F.coalesce(
            F.sum("__size").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__offset"),
    )
    joined = sliced.join(offsets, on=group + [_SLICE], how="inner")
    number = F.col("__offset") + (F.col(_POS) - F.col("__first")) + F.lit(1)
    return joined.select(*df.columns, number.cast(kind).alias(name))


def running_max_before(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    value: str,
    name: str,
    slices: int | None = None,
) -> DataFrame:
    """Add ``name`` = greatest non-NULL ``value`` among earlier rows of the
    group in ``order`` (NULL when there is none), sliced like ``number_within``.
    """
    group = list(group)
    sliced = _range_slices(df, group, order, slices)
    local_window = (
        Window.partitionBy(*group, _SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    sliced = sliced.withColumn("__local_max", F.max(value).over(local_window))
    slice_max = sliced.groupBy(*group, _SLICE).agg(F.max(value).alias("__slice_max"))
    before = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy(_SLICE)
    prior = slice_max.select(
        *group,
        _SLICE,
        F.max("__slice_max").over(before.rowsBetween(Window.unboundedPreceding, -1)).alias("__prior"),
    )
    joined = sliced.join(prior, on=group + [_SLICE], how="inner")
    best = F.greatest(F.col("__local_max"), F.col("__prior"))
    return joined.select(*df.columns, best.alias(name))


def running_count(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], flag: Column, name: str, slices: int | None = None
) -> DataFrame:
    """Add ``name`` = how many rows of the group hold ``flag``, up to and with
    this one in ``order``, sliced like ``number_within``."""
    group = list(group)
    sliced = _range_slices(df.withColumn("__flag", flag), group, order, slices)
    local_window = Window.partitionBy(*group, _SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = sliced.withColumn("__local", F.count_if("__flag").over(local_window))
    before = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy(_SLICE)
    prior = sliced.groupBy(*group, _SLICE).agg(F.count_if("__flag").alias("__held")).select(
        *group,
        _SLICE,
        F.coalesce(F.sum("__held").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("__prior"),
    )
    joined = counted.join(prior, on=group + [_SLICE], how="inner")
    return joined.select(*df.columns, (F.col("__prior") + F.col("__local")).alias(name))


def first_k_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "seq"
) -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``name``.

    Written as ``row_number() <= k`` so that Spark plans a partial
    ``WindowGroupLimit`` before the shuffle: each map task keeps at most ``k``
    rows per group, so a hot group costs no more than any other.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
