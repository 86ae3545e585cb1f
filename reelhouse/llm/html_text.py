"""Main text of web pages by wrappers inferred from the pages of each host.

Every page is a stream of text blocks, each known by its path of enclosing
elements.  Text that at least half of a host's pages with such a path repeat there
is template; it is counted over all pages first, a copied page once.  Then streams
of one host are aligned one after another into a wrapper, a regular expression
without unions: template text stays fixed, other blocks become slots, where blocks
are missing they become optional, and where they recur they become a repeated
group.  Slots hold what the pages are about.
On every page the wrapper tells which container holds most of the varying text.
Article marks only correct its bounds, where they enclose most of that text.  Each
task aligns its own pages first, so a host with very many pages adds one small
wrapper per task.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.staging import stored

TEMPLATE_PAGES = 5
MOST_NODES = 400
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>|<[a-zA-Z/!?][^>]*\Z|[^<]+|<""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_BLOCKS = set(
    "html body p div section article main table thead tbody tfoot tr td th ul ol li dl dt dd h1 h2 h3 h4 h5 h6 pre blockquote "
    "figure figcaption caption address details summary hr center fieldset nav header footer aside form menu dialog hgroup".split()
)
_BESIDE = set("nav footer aside form menu dialog button select head".split())
_BESIDE_NAMES = set(
    "nav navbar navigation menu header footer sidebar ad ads advert adverts advertisement advertising sponsor sponsored promo banner "
    "cookie cookies consent gdpr notice notices alert popup modal newsletter subscribe signup comment comments respond disqus reply replies "
    "share sharing social related breadcrumb breadcrumbs pagination pager toolbar login search complementary contentinfo".split()
)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_VOID = set("br hr img input meta link source wbr area base col embed track".split())


def _is_beside(tag: str, words: list[str]) -> bool:
    """Whether an element is no part of the article: by its tag, or by a word of its class, id or role."""
    if tag in _BESIDE:
        return True
    if tag in ("html", "body", "main", "article"):
        return tag == "article" and bool({"comment", "reply"} & set(words))
    return any(w in _BESIDE_NAMES and (i == 0 or words[i - 1] not in ("has", "with", "no", "without")) for i, w in enumerate(words))


def blocks(html: str) -> list[tuple[str, int, str]]:
    """Text blocks in page order: path of elements, 2 inside an article, 1 inside a main element, else 0, and text.

    Blocks beside the article (menus, forms, notices and so on) are left out.
    """
    found: list[tuple[str, int, str]] = []
    stack: list[tuple[str, str, bool, int]] = []  # tag, path, beside, article mark
    text: list[str] = []

    def flush() -> None:
        words = " ".join(unescape("".join(text)).split())
        text.clear()
        if words and not (stack and stack[-1][2]):
            found.append((stack[-1][1], stack[-1][3], words) if stack else ("", 0, words))

    for m in _TOKEN.finditer(html):
        tag = m[3]
        if tag is None:
            if m[0][0] != "<" or m[0] == "<":
                text.append(m[0])
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
            continue
        if m[2]:
            at = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if at is not None:
                flush()
                del stack[at:]
            elif tag in _BLOCKS:
                flush()
            continue
        names = [(k.lower(), (a or b or c).lower()) for k, a, b, c in _NAMES.findall(m[4])] if "=" in m[4] else []
        words = [w for _, v in names for w in re.split(r"[^a-z]+", v) if w]
        _, path, beside, mark = stack[-1] if stack else ("", "", False, 0)
        own = _is_beside(tag, words) or (tag == "header" and mark < 2)
        if tag not in _BLOCKS and not own:
            continue
        flush()
        if tag in _VOID:
            continue
        closes = _CLOSES.get(tag, set())
        while stack and (stack[-1][0] == "p" and tag in _BLOCKS or stack[-1][0] in closes):
            stack.pop()
        _, path, beside, mark = stack[-1] if stack else ("", "", False, 0)
        if tag == "article" or ("itemprop", "articlebody") in names:
            mark = 2
        elif tag == "main" or ("role", "main") in names:
            mark = max(mark, 1)
        label = ".".join([tag, *dict.fromkeys(v for k, v in names if k == "class")])
        stack.append((tag, f"{path}/{label}", beside or own, mark))
    flush()
    return found


# A wrapper node: path, checksum of its template text or None for a slot, characters, pages, optional, repeated.
Node = list


def _folded(nodes: list[Node]) -> list[Node]:
    """Turn runs of up to four recurring blocks into one repeated group."""
    for period in range(1, 5):
        out: list[Node] = []
        at = 0
        while at < len(nodes):
            group = nodes[at : at + period]
            kinds, end = [n[:2] for n in group], at + period
            while [n[:2] for n in nodes[end : end + period]] == kinds:
                for own, other in zip(group, nodes[end : end + period], strict=True):
                    own[2], own[3], own[5] = own[2] + other[2], max(own[3], other[3]), True
                end += period
            if end > at + period:
                out += group
                at = end
            else:
                out.append(nodes[at])
                at += 1
        nodes = out
    if len(nodes) > MOST_NODES:  # a host without a common layout: one repeated group of all its kinds of block
        merged: dict[tuple[str, int | None], Node] = {}
        for n in nodes:
            own = merged.setdefault((n[0], n[1]), n)
            if own is not n:
                own[2], own[3], own[4], own[5] = own[2] + n[2], max(own[3], n[3]), True, True
        nodes = list(merged.values())
    return nodes


def page_wrapper(found: list[tuple[str, int, str]], template: set[tuple[str, int]]) -> list[Node]:
    marked = ((path, zlib.crc32(text.encode()), len(text)) for path, _, text in found)
    return _folded([[path, checksum if (path, checksum) in template else None, chars, 1, False, False] for path, checksum, chars in marked])


def aligned(a: list[Node], b: list[Node]) -> list[Node]:
    """The wrapper that fits all pages of both."""
    x, y = [(n[0], n[1]) for n in a], [(n[0], n[1]) for n in b]
    steps = [("equal", 0, len(x), 0, len(y))] if x == y else SequenceMatcher(None, x, y, False).get_opcodes()
    out: list[Node] = []
    for kind, i, j, k, m in steps:
        if kind == "equal":
            for p, q in zip(a[i:j], b[k:m], strict=True):
                out.append([p[0], p[1], p[2] + q[2], p[3] + q[3], p[4] or q[4], p[5] or q[5]])
        else:
            out += [[*n[:4], True, n[5]] for n in a[i:j] + b[k:m]]
    return out if x == y else _folded(out)


def content_path(wrapper: list[Node]) -> str:
    """The innermost container that holds most of the varying text."""
    inside: dict[str, int] = {}
    for path, fixed, chars, *_ in wrapper:
        if fixed is None:
            parts = path.split("/")
            for n in range(1, len(parts)):  # the block's own element is no container
                inside["/".join(parts[:n])] = inside.get("/".join(parts[:n]), 0) + chars
    best = [p for p, chars in inside.items() if chars > 0.6 * inside[""]]
    return max(best, key=lambda p: (p.count("/"), p), default="")


def _page_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each path of a page with the checksums of its texts there, and once with none."""
    for batch in batches:
        for at in range(0, len(batch), 500):
            rows = []
            for host, html in zip(*(batch.column(k).slice(at, 500).to_pylist() for k in range(2)), strict=True):
                found = [(path, zlib.crc32(text.encode())) for path, _, text in blocks(html or "")]
                page = zlib.crc32(repr(found).encode())
                rows += [(host, page, *own) for own in {*found, *((path, None) for path, _ in found)}]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["host", "page", "path", "checksum"])


def _templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``template``: a JSON list of the paths and checksums of its template texts."""
    texts = pages.select("host", "html").mapInArrow(_page_texts, "host string, page long, path string, checksum long").distinct()
    counts = texts.groupBy("host", "path", "checksum").agg(F.count("*").alias("pages")).where(F.col("pages") >= TEMPLATE_PAGES)
    counts = stored(counts, "template-texts")
    having = counts.where("checksum is null").select("host", "path", F.col("pages").alias("having"))
    often = counts.where("checksum is not null").join(having, ["host", "path"]).where("2 * pages >= having")
    return often.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.struct("path", "checksum")))).alias("template"))


def _wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[str, list[Node]] = {}
    templates: dict[str, set[tuple[str, int]]] = {}
    for batch in batches:
        for host, html, template in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
            if host not in templates:
                templates[host] = {(t["path"], t["checksum"]) for t in json.loads(template or "[]")}
            own = page_wrapper(blocks(html or ""), templates[host])
            found[host] = aligned(found[host], own) if host in found else own
    part = zlib.crc32("".join(found).encode()) % 64
    for host, wrapper in found.items():
        yield pa.RecordBatch.from_pydict({"host": [host], "part": pa.array([part], pa.int32()), "wrapper": [json.dumps(wrapper)]})


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    texts = sorted(rows["wrapper"])
    wrapper = json.loads(texts[0])
    for text in texts[1:]:
        wrapper = aligned(wrapper, json.loads(text))
    return pd.DataFrame({"host": rows["host"].iloc[:1], "part": 0, "wrapper": [json.dumps(wrapper)]})


class Reader:
    """Reads the articles of one host's pages by its wrapper."""

    def __init__(self, wrapper: list[Node]):
        self.wrapper = wrapper
        self.fixed = {(n[0], n[1]) for n in wrapper if n[1] is not None}

    def main_text(self, html: str) -> str:
        """The article's blocks joined by one space."""
        found = blocks(html)
        varying = [b for b in found if (b[0], zlib.crc32(b[2].encode())) not in self.fixed] or found
        # Only the parts of the wrapper that this page has: a host can have several layouts.
        paths = {path for path, _, _ in varying}
        inside = content_path([n for n in self.wrapper if n[0] in paths])
        kept = [b for b in varying if f"{b[0]}/".startswith(f"{inside}/")] or varying
        for mark in (2, 1):
            if 2 * sum(len(text) for _, m, text in kept if m == mark) > sum(len(text) for _, _, text in kept):
                kept = [b for b in varying if b[1] == mark]
                break
        return " ".join(text for _, _, text in kept)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[str, Reader] = {}
        ids, urls, htmls, wrappers = (batch.column(k) for k in range(4))
        for at in range(0, len(ids), 500):
            texts = []
            for html, wrapper in zip(htmls.slice(at, 500).to_pylist(), wrappers.slice(at, 500).to_pylist(), strict=True):
                if wrapper not in known:
                    known[wrapper] = Reader(json.loads(wrapper or "[]"))
                texts.append(known[wrapper].main_text(html or ""))
            columns = {"page_id": ids.slice(at, 500), "url": urls.slice(at, 500), "text": texts, "n_chars": pa.array(map(len, texts), pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of each page's article.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.  A page without html or without an article has an empty
    text.  Pages whose address is null or names no host share one wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    kinds = "host string, part int, wrapper string"
    templates = stored(_templates(pages), "templates")
    wrappers = pages.join(templates, "host", "left").select("host", "html", "template").mapInArrow(_wrappers, kinds)
    for by in (["host", "part"], ["host"]):
        wrappers = wrappers.groupBy(*by).applyInPandas(_merged, kinds)
    wrappers = stored(wrappers.select("host", "wrapper"), "wrappers")
    joined = pages.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper")
    return joined.mapInArrow(_extract, "page_id long, url string, text string, n_chars long")
