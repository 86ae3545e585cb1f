"""Learned operators by held-out accuracy, packing by exact round trip, search by brute force; all texts are made up."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from reelhouse.llm.language_id import identify_languages
from reelhouse.llm.nearest import nearest_neighbours
from reelhouse.llm.packing import WordTokenizer, pack_documents, plan_slots
from reelhouse.llm.site_quality import document_quality
from reelhouse.llm.toxicity import score_toxicity, toxicity_model
from reelhouse.llm.url_trust import Rule, judge_urls


@pytest.fixture(scope="module")
def letters_of():
    rng = random.Random(2)
    return lambda alphabet, n: " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n))


def test_languages(spark, letters_of):
    kinds = {"aa": "abcde", "bb": "defgh", "cc": "äöüab"}
    rows = [(i, letters_of(kinds[k], 40), k) for i, k in enumerate(list(kinds) * 40)]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 !?", "aa"), (902, letters_of("abcde", 30_000), None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 60")).collect()}
    assert np.mean([got[i].lang_pred == k for i, _, k in rows if i >= 60]) > 0.95
    assert got[900].lang_pred == got[901].lang_pred == "und" and got[902].lang_pred == "aa"
    assert all(0 <= r.score <= 1 for r in got.values())


def test_a_language_is_learned_from_all_of_its_only_text(spark, letters_of):
    opening = letters_of("vwxyz", 200)  # made up, over 700 characters that both texts share
    kinds = {"aa": "abcde", "bb": "fghij"}
    labelled = spark.createDataFrame([(f"{opening} {letters_of(a, 400)}", k) for k, a in kinds.items()], "text string, lang string")
    rows = [(i, letters_of(kinds[k], 40), k) for i, k in enumerate(list(kinds) * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_languages(docs, labelled).collect()}
    assert got == {i: k for i, _, k in rows}


def test_toxicity_on_texts_held_out(spark, letters_of):
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        toxic = i % 6 == 0
        text = letters_of("abcdefghijklm", rng.randint(20, 200))
        rows.append((i, text + (" Vilewords! " if toxic else "") + text[:50], int(toxic)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(5000, None), (5001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(5000, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, toxicity_model(docs.where("doc_id < 900"), labels.where("doc_id < 900"))).collect()}
    assert np.mean([(scores[i] >= 0.5) == bool(t) for i, _, t in rows if i >= 900]) > 0.97
    assert scores[5000] == scores[5001] < 0.5


def test_slots_hold_every_piece_once_without_overflow():
    rng = random.Random(5)
    for _ in range(60):
        limit = rng.choice([8, 50, 100])
        counts = {n: rng.randint(1, 30) for n in rng.sample(range(1, limit + 1), rng.randint(1, limit))}
        filled, ranks = {}, {n: set() for n in counts}
        for length, first, many, sequence, offset in plan_slots(counts, limit):
            for i in range(many):
                ranks[length].add(first + i)
                filled.setdefault(sequence + i, []).append((offset, length))
        assert {n: len(r) for n, r in ranks.items()} == counts
        for parts in filled.values():
            ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
            assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= limit
        total = sum(n * c for n, c in counts.items())
        assert len(filled) <= 11 / 9 * max(-(-total // limit), sum(c for n, c in counts.items() if 2 * n > limit)) + 1


def test_packed_tokens_are_the_tokenizers_own(spark, letters_of):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "Don't  stop,\n<|endoftext|> ΟΔΟΣ İx 12½", letters_of("aeiourst", 4000), *(letters_of("aeiourst", n) for n in range(1, 40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs, path, limit=512).collect()
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(range(0, len(ids), 512)) and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) for r in own)


def test_tokens_of_odd_words():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["ΟΔΟΣ Σ İI", "a\u00a0B\u2003c", "e\u0301 \u0301x E\u0301", "Don't STOP'LL 12,5", "ﬁ ß ẞ 日本 \x1f \x85", None, ""]
    plain = Tokenizer.from_file(path)
    for texts in (odd, [*odd, "É\0È \0 é"]):  # a zero byte takes another way through the normaliser
        want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(got, "<u4").tolist() for got in WordTokenizer(path)(pa.array(texts))] == want


def test_added_tokens_in_a_text_are_one_token_each():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Texts made up for this test.
    texts = ["a <|endoftext|> b", "plain words", "x<|startoftext|>y<|endoftext|>", "<|EndOfText|> <|endoftext |>", None]
    plain = Tokenizer.from_file(path)
    got = [np.frombuffer(ids, "<u4").tolist() for ids in WordTokenizer(path)(pa.array(texts))]
    assert got[0] == [320, 49407, 321]
    assert got == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(5, 16))[rng.integers(0, 5, 1500)]
    vectors[300:400] = vectors[300]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        similar = (unit @ unit[q]).round(12)
        similar[q] = -2
        hits += len(set(got[q]) & set(np.lexsort((np.arange(1500), -similar))[:5].tolist()))
    assert set(got) == set(range(0, 1500, 50)) and hits / 150 >= 0.95
    assert got[300] == [301, 302, 303, 304, 305]


def test_url_rules_and_spread_of_trust(spark):
    rules = [Rule("allow", "good.example", "/"), Rule("block", "bad.example", "/"), Rule("allow", "bad.example", "/ok/")]
    link = lambda host: f'<a href="https://{host}/x">y</a>'
    rows = [
        (1, "HTTP://WWW.Good.Example/a?b", link("friend.test")),
        (2, "http://bad.example/ok/1#t", ""),
        (3, "http://bad.example/1", ""),
        (4, "http://bad.example/2", None),
        (5, "http://friend.test", ""),
        (6, "http://spam.test/", link("bad.example")),
        (7, None, None),
        (8, "no address", ""),
    ]
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert got[1] == ("www.good.example", "/a", "good.example/", "allow")
    assert got[2] == ("bad.example", "/ok/1", "bad.example/ok/", "allow")
    assert got[3][2:] == got[4][2:] == ("bad.example/", "block")
    assert got[5] == ("friend.test", "", None, "allow") and got[6][2:] == (None, "block")
    assert got[7] == got[8] == ("", "", None, "allow")


def test_quality_leans_on_the_site_where_texts_tell_little(spark, letters_of):
    good, bad = letters_of("abcdefgh", 60), "$$ ## 123 " * 20
    rows = [(i, good if i % 4 else bad, "fine", "a") for i in range(80)] + [(100 + i, bad if i % 8 else good, "poor", "a") for i in range(80)]
    docs = spark.createDataFrame(rows + [(999, None, None, None)], "doc_id long, text string, site string, section string")
    labels = spark.createDataFrame([(r[0], int(r[1] == good)) for r in rows[::2]], "doc_id long, quality int")
    got = {r.doc_id: r for r in document_quality(docs, labels).collect()}
    assert len(got) == 161 and all(got[i].kept == (t == good) for i, t, *_ in rows)
    assert got[1].section_score > got[101].section_score and got[1].score > got[108].score
