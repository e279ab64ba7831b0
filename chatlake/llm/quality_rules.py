"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, so rules may run in any order, and a
document's later rules need not run once one has rejected it.  The order is
chosen from a sample: each rule is timed on it and its rejections are counted,
and rules that reject most per second go first.  The verdict does not depend on
the order; only the time does.

Everything is built-in functions: texts are cut into words and lines inside the
row that holds them, so nothing is shuffled.  Rules are conditions on the text
or on the columns of ``measures``.

Words are runs of anything but ASCII white space.  NULL texts have no words.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlake.llm.draws import identity_of
from chatlake.session import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Characters of scripts that put no spaces between words.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+"
#: Documents that the rules' cost and selectivity are estimated on, at most about.
SAMPLE_ROWS = 4_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words_of(text: Column) -> Column:
    spaced = F.translate(text, SPACES, " " * len(SPACES))
    return F.filter(F.split(spaced, " "), lambda w: w != "")


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in a window of ``width`` words that the text has
    twice or more.  Windows are compared by 64-bit hashes."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(ordered, places))

    def places(ordered: Column) -> Column:
        twin = lambda e, k: (e["h"] == F.get(ordered, k - 1)["h"]) | (e["h"] == F.get(ordered, k + 1)["h"])
        found = F.filter(ordered, lambda e, k: F.coalesce(F.when(k > 0, twin(e, k)), e["h"] == F.get(ordered, k + 1)["h"], F.lit(False)))
        return let(F.array_sort(F.transform(found, lambda e: e["i"])), union_of_windows)

    def union_of_windows(starts: Column) -> Column:
        new = F.transform(starts, lambda s, k: F.when(k == 0, width).otherwise(F.least(F.lit(width), s - F.get(starts, k - 1))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    window = lambda all_words: F.transform(
        F.slice(all_words, 1, F.greatest(F.size(all_words) - width + 1, F.lit(0))),
        lambda w, i: F.xxhash64(w, *(F.get(all_words, i + k) for k in range(1, width))),
    )
    return let(let(words, window), covered)


def repeated_lines(text: Column) -> Column:
    """How many lines that have a word equal an earlier line."""
    full = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    return let(full, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    counted = let(words_of(text), lambda w: F.struct(F.size(w).alias("n"), repeated_window_words(w).alias("repeats")))
    spare = max(docs.columns, key=len) + "_"  # no column has this name
    found = {
        "word_chars": F.length(F.translate(text, SPACES, "")),
        "n_symbols": F.length(text) - F.length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": repeated_lines(text),
        "n_words": F.col(spare)["n"],
        "n_repeat_words": F.col(spare)["repeats"],
    }
    columns = {name: value.cast("long") for name, value in found.items()}
    return docs.withColumn(spare, counted).withColumns(columns).drop(spare)


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def default_rules(text_col: str = "text") -> dict[str, Column]:
    """Conditions that reject: set so that plain prose in any language passes."""
    text, words = F.col(text_col), F.greatest(F.col("n_words"), F.lit(1))
    # Many scripts write vowels as marks on letters.
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", ""))
    unspaced = F.length(text) - F.length(F.regexp_replace(text, UNSPACED, ""))
    too_long = (F.col("word_chars") > 15 * words) & (F.col("word_chars") - unspaced > 15 * words)
    return {
        "symbols": 10 * F.col("n_symbols") > words,
        "word_length": (F.col("word_chars") < 2 * words) | too_long,
        "repeated_lines": 10 * F.col("n_dup_lines") > 4 * F.size(F.split(text, "\n")),
        "few_letters": 100 * letters < 60 * F.length(text),
        "shouting": 2 * F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) > letters,
    }


def order_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """The names of ``rules``, by rejections per second on ``sample``."""

    def run(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        count = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - began, count

    run(F.lit(False))
    idle = min(run(F.lit(False))[0] for _ in range(2))
    rate = {}
    for name, rejects in rules.items():
        seconds, count = min(run(rejects) for _ in range(2))
        rate[name] = count / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -rate[name])


def judge(measured: DataFrame, rules: dict[str, Column] | None = None, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``measured`` (the result of ``measures``) with ``base_failed``, ``kept``
    and ``rejected_by``: ``base``, the first rule of the cascade that rejects,
    or NULL.  A rule that gives NULL does not reject."""
    rules = default_rules(text_col) if rules is None else rules
    total = measured.select(id_col).count()
    share = int(min(1.0, SAMPLE_ROWS / max(1, total)) * (1 << 30))
    drawn = F.pmod(F.xxhash64(*identity_of(id_col, text_col), F.lit("quality")), F.lit(1 << 30)) < share
    sample = stored(measured.where(drawn), "quality-sample")
    verdict = F.when(base_failed(), "base")
    for name in order_rules(sample, rules):
        verdict = verdict.when(rules[name], name)
    return (
        measured.withColumn("rejected_by", verdict)
        .withColumn("base_failed", base_failed())
        .withColumn("kept", F.col("rejected_by").isNull())
    )
