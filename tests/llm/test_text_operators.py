"""Corpus operators against brute force on small made-up texts, with odd rows among them."""

import hashlib
import random
import re

import pytest

from reelhouse.llm.decontamination import benchmark_passages
from reelhouse.llm.html_text import extract_text
from reelhouse.llm.near_duplicates import near_duplicates
from reelhouse.llm.staging import chosen, components
from reelhouse.llm.substring_dedup import SuffixAutomaton, remove_repeated_passages

SCHEMA = "doc_id long, text string, component string, windows int"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark, texts):
    """Documents with two more columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies around the threshold, shared passages, exact copies, odd rows."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    write = lambda n: rng.choices(vocabulary, k=n)
    base, passage = write(60), write(30)
    out = [None, "", " \n\t ", "one", "one", "One two"]
    for _ in range(60):
        copy = list(base)
        for at in rng.sample(range(60), rng.randint(0, 9)):
            copy[at] = rng.choice(vocabulary)
        out.append(" ".join(copy))
    out += [" ".join(write(20) + passage[rng.randint(0, 9) :] + write(20)) for _ in range(20)]
    out += [" ".join(base)] * 5 + ["la " * 300, "é ü " * 40, " ".join(write(9000))]
    return out


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = words((t or "").lower())
        sets[i] = set(zip(w, w[1:], strict=False)) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: r for r in near_duplicates(table(spark, texts), shingle=2).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_repeated_passages_match_every_window(spark, texts):
    first = {}
    for i, t in enumerate(texts):
        w = words(t)
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for r in remove_repeated_passages(table(spark, texts)).collect():
        w = words(texts[r.doc_id])
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < r.doc_id for j in range(13)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (r.n_words, r.n_removed) == (len(w), len(gone))
        assert r.kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert r.text == (kept if gone else texts[r.doc_id])


def test_operators_accept_empty_tables(spark):
    empty = table(spark, ["x"]).where("false")
    assert near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    assert benchmark_passages(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_automaton_finds_longest_matches():
    rng = random.Random(1)
    for _ in range(30):
        a, b = (rng.choices([b"x", b"y", b"z"], k=25) for _ in range(2))
        runs = {tuple(a[i:j]) for i in range(25) for j in range(i, 26)}
        expected = [max(n for n in range(k + 1) if tuple(b[k - n : k]) in runs) for k in range(1, 26)]
        assert SuffixAutomaton(a).matches(b) == expected


def test_rows_are_chosen_by_id(spark):
    rows = spark.range(-500, 5000).selectExpr("if(id = 7, null, id) as doc_id", "id as other")
    ids = spark.range(0, 9000, 3).selectExpr("id as a")
    assert sorted(r.doc_id for r in chosen(rows, "doc_id", ids).collect()) == list(range(0, 5000, 3))
    assert chosen(rows, "doc_id", ids.limit(0)).isEmpty()


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(100, 161), 100), **dict.fromkeys(range(7, 40), 7)}


def test_benchmark_passages_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(8)
    write = lambda n: ["".join(rng.choices("klmnopqrst", k=5)) for _ in range(n)]
    items = [write(n) for n in (15, 40, 40)] + [write(3)]
    changed = list(items[1])
    changed[39] = "other"  # one of 36 runs of five words differs
    docs = [" ".join(write(50) + items[0] + write(9)), " ".join(changed), " ".join(items[2][:20]), " ".join(items[3]), None, "", " ".join(write(5000) + items[2])]
    docs += [", ".join(items[0]).upper(), " ".join(items[0] * 3)]
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(9, None)], "item_id long, text string")
    found = benchmark_passages(table(spark, docs), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1), (6, 2), (7, 0), (8, 0)}
    assert next(r for r in found if r.doc_id == 0).first_word == 50


def test_every_altered_passage_at_the_threshold_is_found(spark):
    rng = random.Random(9)
    write = lambda n: ["".join(rng.choices("klmnopqrst", k=6)) for _ in range(n)]
    items = [write(40) for _ in range(400)]
    docs = [" ".join(t[:36] + write(4)) for t in items]  # 32 of 40 different runs are shared
    docs += [" ".join(t[:35] + write(5)) for t in items]  # 31 of 41
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_passages(table(spark, docs), bench).collect()}
    assert found == {(i, i) for i in range(400)}


def test_text_of_marked_and_unmarked_pages(spark):
    article = "<h1>On &amp; on</h1><p>First  <b>bold</b>er\n part<br>here.</p><ul><li>a<li>b</ul>"
    marked = f"<title>t</title><nav>menu</nav><div class='cookie-notice'>ok?</div><article>{article}</article><section id=comments>me</section><footer>f"
    page = lambda k: f"<body><div class=top>Welcome</div><div class=text><h2>Story {k}</h2><p>{'word ' * 50}{k}</p></div><div class=end>Imprint</div></body>"
    rows = [(0, "http://a.example/1", marked), (1, None, None), (2, "x", ""), (3, "http://a.example/2", "<p>5 < 6 &lt; 7")]
    rows += [(10 + k, f"http://b.example/{k}", page(k)) for k in range(8)]
    got = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[0].text == "On & on First bolder part here. a b"
    assert got[1].text == got[2].text == "" and got[3].text == "5 < 6 < 7"
    assert got[12].text == f"Story 2 {'word ' * 50}2" and got[12].n_chars == len(got[12].text)


def test_the_wrapper_finds_the_body_beside_marked_cards(spark):
    # Pages made up for this test.
    body = lambda k: f"<h1>Story {k}</h1><p>{'word ' * 60}{k}</p><p>{'more ' * 40}{k}</p>"
    card = lambda k: f"<article><h3>Next {k}</h3><p>Read on {k}</p></article>"
    layouts = {
        "main": lambda k: f"<body><main>{body(k)}</main><div class=more>{card(k)}</div></body>",
        "inner": lambda k: f"<body><main>{body(k)}{card(k)}</main></body>",
        "plain": lambda k: f"<body><div class=text>{body(k)}</div><div class=more>{card(k)}</div></body>",
        "headed": lambda k: f"<body><article>{body(k).replace('</h1>', '</h1><div class=text>')}</div></article><p>Imprint</p></body>",
    }
    rows = [(100 * n + k, f"http://{name}.example/{k}", page(k)) for n, (name, page) in enumerate(layouts.items()) for k in range(7)]
    rows += [(1000 + 100 * n, f"http://once-{name}.example/", page(0)) for n, (name, page) in enumerate(layouts.items())]
    rows += [(2000 + 100 * n + k, f"http://mixed.example/{name}/{k}", page(k)) for n, (name, page) in enumerate(layouts.items()) for k in range(7)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i, text in got.items():
        k = i % 100
        assert text == f"Story {k} {'word ' * 60}{k} {'more ' * 40}{k}", i


def test_template_text_is_known_on_hosts_of_many_layouts(spark):
    # Pages made up for this test: every paragraph has a class of its own.
    share = "<p class=share>Share this story</p>"
    body = lambda k: "".join(f"<p class=c{k}x{j}>Part {j} of {k}</p>" for j in range(12))
    rows = [(k, f"http://large.example/{k}", f"<body><div>{share}{body(k)}{share}</div></body>") for k in range(60)]
    # Copies of one page do not make its text a template.
    rows += [(100 + k, f"http://copies.example/{k}", f"<body><div><p>Same</p><p>{'text ' * 9}{max(k, 4)}</p></div></body>") for k in range(8)]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k] == " ".join(f"Part {j} of {k}" for j in range(12)) for k in range(60))
    assert got[100] == f"Same {'text ' * 9}4"
