"""What tells rows apart when they are drawn or dealt by a hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def identity_of(id_col: str, text_col: str) -> list[Column]:
    """Columns to hash: a row's id, or its text if it has none, so that rows
    without ids are not all drawn alike.  Hashes skip NULLs."""
    return [F.col(id_col), F.when(F.col(id_col).isNull(), F.col(text_col))]
