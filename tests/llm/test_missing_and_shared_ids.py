"""Operations on made-up rows whose ids are missing or shared by different texts, against brute force."""

import random
import re

import pytest

from pricepanel.llm.decontaminate import benchmark_hits
from pricepanel.llm.substring import remove_repeats
from pricepanel.llm.urls import judge_urls, page_links
from pricepanel.llm.warc import GAP, read_archives, write_archives

RNG = random.Random(8)
WORDS = [" ".join("".join(RNG.choices("abcdef", k=5)) for _ in range(40)) for _ in range(4)]
A, B, C, D = WORDS
ROWS = [(-3, A), (5, f"{B} {A}"), (5, f"{A} {C}"), (5, f"{A} {C}"), (None, A), (7, f"x {C} {D}"), (7, "one two"), (7, None), (8, f"{D} y")]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_repeats_under_shared_ids(spark, kind):
    rows = [(i if i is None or kind == "long" else f"{i + 10}", t) for i, t in ROWS]
    got = [r.asDict(True) for r in remove_repeats(spark.createDataFrame(rows, f"doc_id {kind}, text string")).collect()]
    assert len(got) == len(rows)
    texts = {i: [t or "" for j, t in rows if j == i] for i, _ in rows}
    left = sorted(" ".join(r["kept_text"].split()) for r in got)
    # All words of A to D stay in one document besides the row without an id; equal rows are one document.
    assert sum(A in t for t in left) in ((2,) if kind == "long" else (2, 3)) and sum(B in t for t in left) == 1
    assert sum(C in t for t in left) in (1, 2) and sum(D in t for t in left) == 1
    for r in got:
        for f in r["factors"] or []:
            passage = lambda text, at: text.split()[at : at + f["words"]]
            copied = [passage(t, f["start"]) for t in texts[r["doc_id"]]]
            assert any(c and c == passage(t, f["source_start"]) for c in copied for t in texts[f["source"]])


def test_benchmark_words_of_each_row(spark):
    item = " ".join(A.split()[:12])
    hits = benchmark_hits(spark.createDataFrame(ROWS, "doc_id long, text string"), spark.createDataFrame([("i", item)], "item_id string, text string"))
    want = sorted((i is None, i or 0, len((t or "").split()), 12 if A in (t or "") else 0) for i, t in ROWS)
    assert sorted((r.doc_id is None, r.doc_id or 0, r.n_words, r.n_hit) for r in hits.collect()) == want


def test_archives_of_pages_without_an_id(spark, tmp_path):
    page = "p" * 1500
    rows = [(None, "http://a/", page), (None, None, "short"), (3, "http://b/", page), (4, "http://c/", page), (4, "http://c/", page), (5, "u", None)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = sorted((r.record_id or "-", r.record_type, r.refers_to or "-", r.payload_bytes) for r in read_archives(spark, str(tmp_path / "w")).collect())
    assert got == sorted([("-", "revisit", "4", 1500), ("-", "response", "-", 5), ("3", "revisit", "4", 1500), ("4", "response", "-", 1500), ("4", "response", "-", 1500), ("5", "response", "-", 0)])
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).where(f"record_type <> '{GAP}'").collect() == []


def test_blocks_reach_all_aliases(spark):
    """Random canonical links between crawled and uncrawled addresses, against a search through the graph."""
    rng = random.Random(2)
    address = lambda i: f"http://h{i}.{'bad' if i % 17 == 0 else 'good' if i % 13 == 0 else 'any'}.net/p?a={i}&b=1"
    rules = [("bad.net", "/", "block"), ("good.net", "/p", "allow")]
    pages, near = [], {}
    for i in range(60):
        to = rng.randrange(120) if i % 3 else None
        link = "" if to is None else f'<link rel="canonical" href="{address(to).replace("&", rng.choice(["&", "&amp;", "&#38;"]))}">'
        pages += [(i, address(i), link)] * (1 + i % 2)
        for a, b in () if to is None else ((i, to), (to, i)):
            near.setdefault(a, set()).add(b)

    def verdict(i):
        seen, todo = {i}, [i]
        while todo:
            for b in near.get(todo.pop(), set()) - seen:
                seen.add(b)
                todo.append(b)
        ruled = lambda j: "block" if j % 17 == 0 else "allow" if j % 13 == 0 else None
        return ruled(i) or ("block" if {ruled(j) for j in seen} - {None} == {"block"} else "allow")

    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = judge_urls(table, spark.createDataFrame(rules, "host string, path string, verdict string"), page_links(table)).collect()
    assert len(got) == len(pages) and {r.page_id: r.verdict for r in got} == {i: verdict(i) for i, *_ in pages}
    assert re.search("bad", "".join(r.host for r in got))
    assert judge_urls(table.limit(0), spark.createDataFrame(rules, "host string, path string, verdict string"), page_links(table.limit(0))).collect() == []
