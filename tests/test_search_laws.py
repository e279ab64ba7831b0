"""Laws of the contact search, checked with generated terms on the odd tables:
the ASCII case of the term never changes the result, a longer term never
matches more, and the result equals a brute-force SQL LIKE in Python."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chatlake.model import HANDLE_SCHEMA
from chatlake.operators.contacts import contact_filter

ALPHABET = list("aAeEmMlL0159+()-_%@. \\É")
terms = st.text(alphabet=st.sampled_from(ALPHABET), min_size=0, max_size=4)


def _like_model(value, term):
    """SQL LIKE '%term%' with ASCII-only case folding and no escape character."""
    if value is None:
        return False
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    pattern = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in term.translate(fold))
    return re.search(pattern, value.translate(fold), re.S) is not None


def _matches(spark, handles, term):
    return {(r.archive_id, r.handle_id) for r in contact_filter(handles, term).collect()}


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(term=terms, extra=st.sampled_from(list("a5_%")))
def test_search_laws(spark, odd, term, extra):
    handles = spark.read.schema(HANDLE_SCHEMA).parquet(f"{odd}/handle.parquet").cache()
    rows = handles.collect()
    got = _matches(spark, handles, term)
    want = {
        (r.archive_id, r.handle_id)
        for r in rows
        if _like_model(r.contact_identifier, term) or _like_model(r.uncanonicalized_id, term)
    }
    assert got == want
    assert _matches(spark, handles, term.swapcase()) == got or any(c in term for c in "É")
    assert _matches(spark, handles, term + extra) <= got
