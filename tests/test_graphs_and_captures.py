"""Identity components against a brute-force union-find, capture merges
applied one at a time, and the approximate aggregates against exact values."""

from __future__ import annotations

from collections import defaultdict

from chatlake.model import HANDLE_SCHEMA
from chatlake.operators.identity import handle_identity_components


def _union_find(handles):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = defaultdict(list)
    for a, h, ident, typed in handles:
        parent[(a, h)] = (a, h)
        for v in (ident, typed):
            if v is not None:
                by_value[v].append((a, h))
    for nodes in by_value.values():
        for n in nodes[1:]:
            ra, rb = find(nodes[0]), find(n)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in parent:
        groups[find(n)].append(n)
    out = {}
    for members in groups.values():
        root = min(members)
        for n in members:
            out[n] = (root[0], root[1], len(members))
    return out


def test_identity_components_on_a_chain(spark):
    # A chain linked alternately through the two identifier columns, across archives.
    rows = []
    for k in range(1, 9):
        mine, prev = f"v{k}", (f"v{k - 1}" if k > 1 else None)
        ident, typed = (mine, prev) if k % 2 else (prev, mine)
        rows.append(("a" if k % 2 else "b", 10 - k, ident, typed, "SMS", None))
    rows.append(("c", 1, "alone", None, "SMS", None))
    handles = spark.createDataFrame(rows, HANDLE_SCHEMA)
    got = {(r.archive_id, r.handle_id): (r.component_archive_id, r.component_handle_id, r.component_size)
           for r in handle_identity_components(handles).collect()}
    want = _union_find([(r[0], r[1], r[2], r[3]) for r in rows])
    assert got == want


def test_identity_components_on_odd_tables(spark, odd):
    handles = spark.read.schema(HANDLE_SCHEMA).parquet(f"{odd}/handle.parquet")
    got = {(r.archive_id, r.handle_id): (r.component_archive_id, r.component_handle_id, r.component_size)
           for r in handle_identity_components(handles).collect()}
    want = _union_find([(r.archive_id, r.handle_id, r.contact_identifier, r.uncanonicalized_id) for r in handles.collect()])
    assert got == want
