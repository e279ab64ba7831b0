"""Every query that has reference SQL returns the same rows as DuckDB over the
same tables, on the small scale and on the table copy with odd rows."""

from __future__ import annotations

import pytest

from chatlake import jobs
from chatlake.reference import all_reference_sql

from compare import as_bag, bag_diff, duckdb_rows, spark_bag

CASES = sorted(all_reference_sql().items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    df = getattr(jobs, name)(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, sql)
    assert sorted(cols) == sorted(df.columns), f"columns differ: {cols} vs {df.columns}"
    expected = as_bag(rows, cols)
    got = spark_bag(df, cols)
    assert got == expected, bag_diff(got, expected)
