"""Column expressions that recover a message's readable text.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.

Recovery order for a message: the plain ``text`` column, then the rich-text
blob ``attributed_body``, then ``payload_data``.  The first candidate that
yields text wins.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from plain text: the 29 code points that Python's
# str.strip() removes.  U+200B, U+FEFF and U+FFFC are deliberately absent.
WHITESPACE_CODE_POINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D]
    + [0x1C, 0x1D, 0x1E, 0x1F, 0x20]
    + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(cp) for cp in WHITESPACE_CODE_POINTS)

# Byte strings that mark a blob as a serialised attributed string.
RICH_TEXT_MARKERS = ("NSAttributedString", "NSMutableAttributedString")

# A recovered run must have at least this many printable bytes.
MIN_RUN_BYTES = 21

# Runs that start like this are class names or attribute keys, not text.
SKIPPED_RUN_PREFIXES = ("NS", "__kIM")

# Candidate columns, in the order they are tried.
DEFAULT_CANDIDATES = ("text", "attributed_body", "payload_data")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_plain_text(text: Column | str) -> Column:
    """Strip white space from both ends; NULL when nothing is left."""
    return F.nullif(F.btrim(_col(text), F.lit(WHITESPACE)), F.lit(""))


def _as_bytes_text(blob: Column) -> Column:
    # ISO-8859-1 maps every byte to the code point of the same value, so byte
    # ranges become character ranges for the regular expression.
    return F.decode(blob, "ISO-8859-1")


def has_rich_text_marker(blob: Column | str) -> Column:
    """True when the blob contains one of the attributed-string markers."""
    b = _col(blob)
    tests = [F.contains(b, F.lit(marker.encode("ascii"))) for marker in RICH_TEXT_MARKERS]
    return tests[0] | tests[1]


# A maximal run of printable bytes that does not start with a skipped prefix:
# the look-behind anchors a match at the start of a run (so a run is never
# matched from its middle), the look-ahead rejects the prefixes, and the
# greedy repeat takes the run to its end.
_QUALIFYING_RUN = "(?<![ -~])(?!%s)[ -~]{%d,}" % (
    "|".join(SKIPPED_RUN_PREFIXES),
    MIN_RUN_BYTES,
)


def longest_printable_run(blob: Column | str) -> Column:
    """The longest run of printable ASCII (0x20-0x7E) bytes of 21 or more that
    starts with neither 'NS' nor '__kIM'; the earliest on a tie; NULL if none."""
    runs = F.regexp_extract_all(_as_bytes_text(_col(blob)), F.lit(_QUALIFYING_RUN), 0)
    # A strict '>' keeps the earlier run when two have the same length.
    longest = F.aggregate(
        runs, F.lit(""), lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc)
    )
    return F.nullif(longest, F.lit(""))


def rich_text(blob: Column | str) -> Column:
    """Recovered text of a blob that carries an attributed-string marker."""
    b = _col(blob)
    return F.when((F.octet_length(b) > 0) & has_rich_text_marker(b), longest_printable_run(b))


def strict_utf8(blob: Column | str) -> Column:
    """The blob as strict UTF-8 text, unstripped; NULL if invalid or empty.

    ``try_validate_utf8`` rejects overlong forms, encoded surrogates and
    truncated sequences, and keeps a byte-order mark or NUL.
    """
    b = _col(blob)
    return F.nullif(F.try_validate_utf8(b.cast("string")), F.lit(""))


def unmarked_blob_text(blob: Column | str) -> Column:
    """Strict UTF-8 decoding of a blob without a marker; marked blobs give NULL."""
    b = _col(blob)
    return F.when((F.octet_length(b) > 0) & ~has_rich_text_marker(b), strict_utf8(b))


def blob_text(blob: Column | str) -> Column:
    """Text of one blob candidate: the rich-text rule if it is marked, else
    strict UTF-8.  NULL (so the next candidate is tried) when it yields nothing."""
    b = _col(blob)
    return (
        F.when(F.octet_length(b) == 0, F.lit(None).cast("string"))
        .when(has_rich_text_marker(b), longest_printable_run(b))
        .otherwise(strict_utf8(b))
    )


def candidate_text(name: str, column: Column | str | None = None) -> Column:
    """Text yielded by one candidate column, chosen by the column's kind."""
    c = _col(column if column is not None else name)
    if name in ("text", "body"):
        return clean_plain_text(c)
    return blob_text(c)


def with_message_text(df, candidates=DEFAULT_CANDIDATES, text_col="extracted_text", source_col="source"):
    """Add the recovered text and the name of the candidate that gave it.

    Each candidate is evaluated at most once, into a helper column, so the
    source label does not re-run the regular expressions.
    """
    helpers = [f"__cand_{i}" for i in range(len(candidates))]
    out = df
    for i, (helper, name) in enumerate(zip(helpers, candidates)):
        # A candidate is only evaluated when every earlier one gave nothing,
        # so blobs of messages with plain text are never scanned.
        earlier_empty = F.lit(True)
        for previous in helpers[:i]:
            earlier_empty = earlier_empty & F.col(previous).isNull()
        out = out.withColumn(helper, F.when(earlier_empty, candidate_text(name)) if i else candidate_text(name))
    source = F.lit("none")
    for helper, name in reversed(list(zip(helpers, candidates))):
        source = F.when(F.col(helper).isNotNull(), F.lit(name)).otherwise(source)
    out = out.withColumn(text_col, F.coalesce(*[F.col(h) for h in helpers])).withColumn(source_col, source)
    return out.drop(*helpers)


def is_nonzero(c: Column | str) -> Column:
    """A flag is set when non-zero; NULL counts as zero."""
    return F.coalesce(_col(c) != 0, F.lit(False))


def is_nonempty(c: Column | str) -> Column:
    """A string is present when neither NULL nor ''."""
    return F.coalesce(_col(c) != "", F.lit(False))


def message_kind(extracted_text="extracted_text") -> Column:
    """What a message shows: 'text', or the kind of placeholder it gets."""
    return (
        F.when(_col(extracted_text).isNotNull(), F.lit("text"))
        .when(is_nonzero("cache_has_attachments"), F.lit("attachment"))
        .when(is_nonempty("balloon_bundle_id"), F.lit("app"))
        .when(is_nonzero("associated_message_type"), F.lit("reaction"))
        .otherwise(F.lit("none"))
    )


def display_text(extracted_text="extracted_text") -> Column:
    """Recovered text, else a placeholder naming the kind of message."""
    return F.coalesce(
        _col(extracted_text),
        F.when(is_nonzero("cache_has_attachments"), F.lit("[Attachment]"))
        .when(
            is_nonempty("balloon_bundle_id"),
            F.concat(F.lit("[App Message: "), F.col("balloon_bundle_id"), F.lit("]")),
        )
        .when(is_nonzero("associated_message_type"), F.lit("[Reaction/Effect]"))
        .otherwise(F.lit("[No text content]")),
    )
