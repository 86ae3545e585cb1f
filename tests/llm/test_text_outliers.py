"""Text statistics against a plain count, and verdicts on texts made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from reelhouse.llm.text_outliers import judge_texts, text_statistics

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, _far int"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ODD = [None, "", " \n\t ", "one", "one two", "a b c a b c", "é ü\U0001f600 #\n\n x \r\n x \n x \r", "la " * 5000, "* " * 60, "\x00 \xa0 \x85 ok"]


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:], strict=False))
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside)]


def prose(rng, n, vocabulary):
    return "\n".join(" ".join(rng.choices(vocabulary, k=10)) for _ in range(n // 10))


def test_statistics_equal_a_plain_count(spark):
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choices("ab#| \n\t", k=rng.randint(1, 80))) for _ in range(200)] + [prose(rng, 40_000, ["x", "yy", "zé"] * 9)]
    table = spark.createDataFrame([(i, t, "x", "y", "z", 1) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: [r[c] for c in COUNTS] for r in text_statistics(table).collect()}
    assert got == {i: counted(t) for i, t in enumerate(texts)}


def test_junk_is_rejected_wherever_it_is_common(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    rows = []
    for lang, source, n in [("en", "big", 900), ("en", None, 250), (None, "small", 120), ("de", "small", 120)]:
        rows += [(prose(rng, rng.randint(60, 900), vocabulary), lang, source, "good") for _ in range(n)]
        # A quarter of each group is junk full of symbols.
        rows += [(prose(rng, 200, ["###", "$|$"] * 500 + vocabulary), lang, source, "junk") for _ in range(n // 3)]
    rows += [(t, "en", "big", "odd") for t in ODD] + [(prose(rng, 60, vocabulary) + "\nbuy now" * 20, "en", "big", "junk")]
    table = spark.createDataFrame([(i, *r[:3], "z", 1) for i, r in enumerate(rows)], SCHEMA)
    got = {r.doc_id: r for r in judge_texts(table).collect()}
    assert len(got) == len(rows)
    kinds = {kind: [got[i] for i, r in enumerate(rows) if r[3] == kind] for kind in ("good", "junk", "odd")}
    assert sum(r.kept for r in kinds["good"]) > 0.99 * len(kinds["good"])
    assert not any(r.kept for r in kinds["junk"]) and all(r.base_failed and not r.kept for r in kinds["odd"])


def test_few_texts_and_none(spark):
    words = " ".join(f"w{i}" for i in range(60))
    few = spark.createDataFrame([(1, words, None, None, "z", 1), (2, words + " # # #", "en", "x", "z", 1)], SCHEMA)
    assert [r.kept for r in judge_texts(few).collect()] == [True, True]
    assert judge_texts(few.where(F.lit(False))).count() == 0
