"""Quality measures against plain Python, and the cascade against its rules."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatlake.llm import quality_rules as Q


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}),
    )


def test_measures_match_plain_python(spark, odd):
    rng = random.Random(0)
    made = [None, "", " ", "a", "a b", "a a a a", "\n\nx\nx\n x\n\n", "a b c a b c a b", " x　y 😀 |", "#" * 70_000]
    made += [" ".join(rng.choice("abc\n") for _ in range(rng.randrange(60))) for _ in range(200)]
    rows = [(i, t, 1) for i, t in enumerate(made)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra int").union(
        spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text", F.lit(1))
    )
    for r in Q.measures(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text), r.text


def test_cascade_rejects_what_any_rule_rejects(spark, odd):
    measured = Q.measures(spark.read.parquet(f"{odd}/documents.parquet"))
    rules = Q.default_rules()
    judged = Q.judge(measured)
    wrong = F.lit(False)
    for rejects in rules.values():
        wrong |= F.coalesce(rejects, F.lit(False))
    assert judged.where(F.col("kept") == (F.col("base_failed") | wrong)).count() == 0
    assert judged.count() == measured.count()
    assert Q.judge(measured.limit(0)).count() == 0


@pytest.mark.parametrize(
    "words",
    [
        "the quick brown fox jumps over lazy dogs near every quiet river",
        "नमस्ते दुनिया यह एक साधारण वाक्य है जिसमें कई शब्द लिखे हुए हैं",
        "这是一段没有空格的普通文字，用来说明规则不会拒绝它。 下一句话也很长，同样没有任何空格，但内容完全正常。",
        "ภาษาไทยเขียนติดกันโดยไม่เว้นวรรคระหว่างคำ ประโยคถัดไปก็ยาวเช่นเดียวกันและเป็นปกติ",
    ],
)
def test_prose_in_any_script_passes(spark, words):
    rng = random.Random(0)
    text = "\n".join(" ".join(rng.sample(words.split(), len(words.split()))) + f" {i}" for i in range(30))
    measured = Q.measures(spark.createDataFrame([(1, text)], "doc_id long, text string"))
    verdicts = measured.select(*(rejects.alias(name) for name, rejects in Q.default_rules().items())).first().asDict()
    assert not any(verdicts.values()), verdicts


def test_columns_of_the_input_stay(spark):
    docs = spark.createDataFrame([(1, "two words", 5)], "doc_id long, text string, counted int")
    assert Q.measures(docs).select("counted", "n_words").collect() == [(5, 2)]


def test_cheap_and_selective_rules_go_first(spark):
    sample = spark.range(2000)
    slow = F.aggregate(F.sequence(F.col("id") * 0, F.lit(5000)), F.lit(0).cast("long"), lambda total, n: total + n) > 0
    rules = {"never": F.col("id") < 0, "rare": F.col("id") == 7, "slow": slow, "cheap": F.col("id") >= 0}
    order = Q.order_rules(sample, rules)
    assert order[0] == "cheap" and order[-1] == "never"
