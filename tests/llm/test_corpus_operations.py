"""Each operation against a brute-force version, on small rows made up for the test with odd ones among them."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricepanel.llm.decontaminate import benchmark_hits
from pricepanel.llm.language import identify_languages, train_language_model
from pricepanel.llm.nearest import nearest
from pricepanel.llm.packing import pack_documents
from pricepanel.llm.shards import shard_of, write_shards
from pricepanel.llm.simhash import near_duplicates, simhash
from pricepanel.llm.substring import remove_repeats
from pricepanel.llm.tool_calls import link_tool_calls, parameter_schemas
from pricepanel.llm.urls import judge_urls, page_links
from pricepanel.llm.warc import GAP, format_record, read_archives, salvage, write_archives

# "fingerprint", "shard" and "n_words" clash with result columns on purpose.
DOCS = "doc_id long, text string, fingerprint string, shard string, n_words string"


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, copies, repeated words, odd spaces and empty texts."""
    rng = random.Random(5)
    word = lambda: rng.choice(["the", "of", "Ünder", "x1", "lamp,", "river", "Stone", "a", "kite", "mill.", "green", "ox"])
    passage = [word() for _ in range(30)]
    texts: list[str | None] = []
    for i in range(60):
        words = [word() for _ in range(rng.randrange(5, 80))]
        if i % 3 == 0:
            at, cut = rng.randrange(len(words)), rng.randrange(0, 12)
            words[at:at] = passage[cut:]
        texts.append((" " if i % 2 else "\n\t ").join(words))
    return [*texts, texts[3], texts[3] + " end", None, "", "  \n", "same " * 70, "one", " ", "word " * 3 + "x" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "a", "b", None) for i, t in enumerate(made_up_texts())], DOCS)


def test_repeated_passages(docs):
    seen, want = set(), {}
    for i, text in enumerate(made_up_texts()):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for j in range(len(words) - 19):
            key = tuple(words[j : j + 20])
            if key in seen:
                keep[j : j + 20] = [False] * 20
            seen.add(key)
        want[i] = (len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep) if k).decode())
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 300
    assert remove_repeats(docs.limit(0)).count() == 0


def test_factors_name_equal_words(docs):
    for row in remove_repeats(docs).where("n_removed > 0 and doc_id % 2 = 1").collect():
        for f in row.factors:
            words, source = (made_up_texts()[i].encode().split() for i in (row.doc_id, f.source))
            assert words[f.start : f.start + f.words] == source[f.source_start : f.source_start + f.words]
            assert (f.source, f.source_start) < (row.doc_id, f.start)


@pytest.mark.parametrize("crowded", [64, 0])
def test_near_duplicates(spark, docs, crowded):
    from pricepanel.llm.components import connected_components
    from pricepanel.llm.scratch import Scratch
    from pricepanel.llm.simhash import near_links

    rng = random.Random(1)
    base = [rng.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(4))) & (1 << 64) - 1 for b in base for _ in range(12)}
    prints = sorted(prints)
    rows = spark.createDataFrame([(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)], "fingerprint long, id long")
    scratch = Scratch(spark, "test")
    got = {r.node: r.component for r in connected_components(near_links(rows, 2, scratch, crowded), scratch).collect()}
    label = list(range(len(prints)))
    for _ in prints:
        for i, p in enumerate(prints):
            label[i] = min(label[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2)
    assert [got.get(i, i) for i in range(len(prints))] == label


def test_lookups_of_near_fingerprints_are_never_broadcast(spark, tmp_path):
    from pricepanel.llm.scratch import Scratch
    from pricepanel.llm.simhash import near_links

    rows = spark.range(50).select(F.xxhash64("id").alias("fingerprint"), "id")
    plan = near_links(rows, 2, Scratch(spark, "test"))._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and not [line for line in plan.splitlines() if "BroadcastHashJoin" in line and "Inner" in line]


def test_blank_texts_and_copies_share_a_group(docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got[60][1] == 3 and got[62] == got[63] == got[64] == (0, 62)
    assert simhash("A b", 3) == simhash(" a\tb ", 3) != simhash("É b", 3)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_benchmark_hits(spark, docs):
    texts = made_up_texts()
    split = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [("7", " ".join(split(texts[0])[2:30])), ("10", " ".join(split(texts[1])[-12:])), ("9", "Green! ox; kite"), ("8", None), ("6", "..."), (None, texts[4]), ("10", texts[2])]
    windows: dict[tuple, set] = {}
    for item, text in items:
        words = split(text)
        n = min(10, len(words))
        for j in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[j : j + n]), set()).update({item} - {None})
    want = {}
    for i, text in enumerate(texts):
        words, hit, found = split(text), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if (w := tuple(words[j : j + n])) in windows:
                    hit.update(range(j, j + n))
                    found |= windows[w]
        want[i] = (len(words), len(hit), sorted(found))
    got = benchmark_hits(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got.collect()} == want
    assert benchmark_hits(docs, spark.createDataFrame([], "item_id string, text string")).where("n_hit > 0").isEmpty()


def test_packing_keeps_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = pack_documents(docs, path, tiers=(64, 32, 16)).toPandas()
    encode = Tokenizer.from_file(path).encode
    for i, pieces in rows.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.token_ids), "<u4").tolist()
        assert ids == encode(made_up_texts()[i] or "", add_special_tokens=False).ids + [1]
        assert (pieces.length.cumsum() - pieces.length == pieces.start).all() and (pieces.doc_tokens == len(ids)).all()
    rows = rows.sort_values(["sequence_id", "offset"])
    windows = rows.groupby("sequence_id").length
    assert (windows.cumsum() - rows.length == rows.offset).all()
    full = windows.sum() == rows.groupby("sequence_id").window_tokens.first()
    assert (~full).sum() <= docs.rdd.getNumPartitions() and rows.doc_id.nunique() == len(made_up_texts())


def test_shards_are_whole_and_grow_by_taking_rows(docs, tmp_path):
    rows = write_shards(docs, str(tmp_path / "a"), 5, bucket_bytes=2000).toPandas()
    assert sorted(rows.doc_id) == list(range(len(made_up_texts()))) and rows.bucket.nunique() > 5
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    again = write_shards(docs.repartition(3), str(tmp_path / "b"), 5, bucket_bytes=2000).toPandas()
    assert rows.set_index("doc_id").slot.sort_index().equals(again.set_index("doc_id").slot.sort_index())
    grown = docs.select(shard_of(F.col("doc_id"), 5).alias("five"), shard_of(F.col("doc_id"), 6).alias("six"))
    assert grown.where("six <> five and six <> 5").isEmpty() and not grown.where("six = 5").isEmpty()
    assert write_shards(docs.limit(0), str(tmp_path / "c"), 5).count() == 0


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 200
    pages = [(1, "http://a/ b\r\nX: y", big), (2, None, big), (3, "http://c", None), (4, "http://d", "x"), (5, "http://e", "x"), (6, "http://f", big), (7, "http://g", os.urandom(9_000_000).hex())]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "w"))
    got = {int(r.record_id): r for r in read_archives(spark, str(tmp_path / "w")).collect()}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert got[i].refers_to == ("6" if i in (1, 2) else None) and got[i].payload == (None if i in (1, 2) else data)


def test_salvage_skips_damage():
    """The damage is made up for the test."""
    a, b, c = (format_record(str(i), "http://x", b"payload %d" % i, None, "2025-01-01T00:00:00Z") for i in range(3))
    broken = b[:40] + b"\0\0\0\0" + b[44:]
    found = list(salvage(b"junk" + a + broken + c + a[:30]))
    assert [(r.kind, r.offset, r.length) for r in found] == [
        (GAP, 0, 4), ("response", 4, len(a)), (GAP, 4 + len(a), len(b)), ("response", 4 + len(a) + len(b), len(c)), (GAP, 4 + len(a) + len(b) + len(c), 30)]
    plain = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [r.payload for r in salvage(plain + plain[:-9] + plain)] == [b"abc", None, b"abc"]
    assert list(salvage(b"")) == []


def test_salvage_inside_a_member():
    """The damage is made up for the test."""
    pages = [random.Random(i).randbytes(3000).hex().encode() for i in range(6)]
    records = [zlib.decompress(format_record(str(i), "http://x", p, None, "2025-01-01T00:00:00Z"), 31) for i, p in enumerate(pages)]
    pack = lambda parts: (c := zlib.compressobj(6, zlib.DEFLATED, 31)).compress(b"".join(parts)) + c.flush()
    found = lambda data: [r.payload and pages.index(r.payload) for r in salvage(data)]
    whole, last = pack(records[:5]), pack(records[5:])
    assert found(whole + last) == [0, 1, 2, 3, 4, 5]
    bad = records[1].replace(pages[1][:9], b"?" * 9)
    assert found(pack([records[0], bad, *records[2:5]]) + last) == [0, None, 2, 3, 4, 5]
    assert found(whole[: len(whole) * 7 // 10]) == [0, 1, 2, None]
    at = len(whole) * 7 // 10
    assert found(whole[:at] + b"\xff" * 40 + whole[at + 40 :] + last)[:3] == [0, 1, 2]
    assert found(whole[:at] + b"\xff" * 40 + whole[at + 40 :] + last)[-1] == 5
    plain = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [(r.payload, r.verified) for r in salvage(pack([plain]) + pack([plain])[:-3])] == [(b"abc", True), (b"abc", False), (None, False)]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, 0.2, (40, 6)) for c in rng.normal(0, 1, (5, 6))] + [np.full((30, 6), 0.25)])
    rows = [(i, [float(np.float32(v)) for v in r]) for i, r in enumerate(x)] + [(900, None), (905, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (910, [float("nan")] * 6)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, F.col("vec_id") % 5 == 0, k=4, pivots=8, data_block=16, query_block=8).toPandas()
    whole = np.floor(np.array([r[1] for r in rows[: len(x)]], np.float64) * 256).astype(int)
    for q in range(0, len(x), 5):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(x)), -scores)) if i != q][:4]
        mine = got[got.query_id == q].sort_values("rank")
        assert mine.vec_id.tolist() == best and mine.score.tolist() == scores[best].tolist()
    assert set(got.query_id) == set(range(0, len(x), 5))
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_take_one_place(spark):
    rows = [(1, [1.0, 0.0])] * 4 + [(2, [0.9, 0.0])] * 3 + [(3, [0.8, 0.0]), (3, [0.1, 0.0]), (4, [0.7, 0.0]), (5, [0.6, 0.0]), (6, [0.5, 0.0]), (7, [0.4, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest(table, F.col("vec_id") == 1, k=5).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(1, i, i + 1) for i in range(1, 6)]


def test_languages_on_held_out_texts(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(docs.where(~held))
    found = identify_languages(docs.where(held), model).join(docs, "doc_id").where("lang is not null")
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count()
    odd = spark.createDataFrame([(1, None), (2, "12 %"), (3, ""), (4, "the")], "doc_id long, text string")
    assert [(r.lang_pred == "und", r.score == 0) for r in identify_languages(odd, model).orderBy("doc_id").collect()] == [(True, True)] * 3 + [(False, False)]
    assert identify_languages(odd, train_language_model(docs.limit(0))).where("lang_pred <> 'und'").isEmpty()


def test_url_decisions_reach_aliases(spark):
    rules = spark.createDataFrame([("com", "/de/", "block"), ("org", "/", "allow"), ("bad.org", "/x", "block")], "host string, path string, verdict string")
    link = '<link rel="canonical" href="{}">'.format
    rows = [(1, "http://a.net/1", link("https://B.com/de/1")), (2, "https://b.com/de/1", ""), (3, "http://www.a.net/1/#z", None), (4, "http://c.net/", link("http://b.com/de/2")),
            (5, "http://b.com/de/2", ""), (6, "http://ok.org/", link("http://c.net")), (7, None, None), (8, "no url", ""), (9, "http://u.bad.org/xy?q", ""), (10, "http://notcom/de/", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, rules, page_links(pages)).collect()}
    assert [got[i][3] for i in range(1, 11)] == ["block", "block", "block", "allow", "block", "allow", "allow", "allow", "block", "allow"]
    assert got[9] == ("u.bad.org", "/xy", "bad.org/x", "block") and got[7] == got[8] == ("", "", None, "allow") and got[3][2] is None


def test_relative_links_are_aliases(spark):
    rules = spark.createDataFrame([("b.com", "/de/", "block")], "host string, path string, verdict string")
    link = '<link rel="canonical" href="{}">'.format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    aliases = [("http://a.net/1", link("//b.com/de/1")), ("http://b.com/x/y?q=/z/", link("../de/2")), ("https://b.com/x", refresh("de/3")),
               ("https://b.com", link("./de/4")), ("http://b.com/x/z", refresh("/de/5")), ("http://b.com/free/1", link("2")), ("http://b.com/free/3", None), ("no url", link("de/1"))]
    rows = [*aliases, *[(f"http://b.com/de/{i}", "") for i in range(1, 6)]]
    pages = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, rules, page_links(pages)).collect()}
    assert [got[i] for i in range(len(rows))] == ["block"] * 5 + ["allow"] * 3 + ["block"] * 5
    links = {r.a: r.b for r in page_links(pages).where("b like '%free/2'").collect()}
    assert links == {"url:http://b.com/free/1": "b.com/free/2"}


def test_tool_calls(spark):
    """The calls are made up for the test."""
    calls = [(1, "a", "find", '{"q": "x", "n": 3}', []), (1, "b", "find", '{"n":"3","z":[1]}', ["a"]), (1, "c", "find", "[1]", ["b", "a"]),
             (1, "d", "nope", '{"b":{"y":1,"x":2}}', ["e"]), (1, "e", "find", '{"q":"1"}', ["d"]), (1, "f", "find", '{"q":"1"}', ["zz"]), (1, "g", "find", None, None), (1, None, "find", "{}", [])]
    results = [(1, "a", "r1"), (1, "b", "r2"), (1, "b", "r3"), (2, "c", "no")]
    parameters = [("find", "q", "string", True), ("find", "n", "integer", False)]
    got = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, tool string, arguments string, needs array<string>"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        parameter_schemas(spark.createDataFrame(parameters, "tool string, name string, type string, required boolean")),
    )
    rows = {r.call_id: r for r in got.collect()}
    assert {k: r.level for k, r in rows.items()} == {"a": 0, "b": 1, "c": 2, "d": None, "e": None, "f": None, "g": 0, None: 0}
    assert rows["a"].problems == [] and rows["a"].json == '{"arguments":{"n":3,"q":"x"},"id":"a","result":"r1","tool":"find"}'
    assert rows["b"].problems == ["missing:q", "results", "type:n", "unknown:z"] and rows["d"].problems == ["order", "result", "tool"]
    assert '"b":{"x":2,"y":1}' in rows["d"].json and rows["g"].problems == ["arguments", "missing:q", "result"]


def test_calls_without_an_id_or_with_a_shared_one_stay(spark):
    """The calls are made up for the test."""
    calls = [(1, "a", "{}", []), (1, "a", "{}", []), (1, "b", '{"n":1}', []), (1, "b", '{"n":2}', ["a"]), (1, "c", "{}", ["b"]),
             (1, None, "{}", ["c"]), (1, None, "{}", ["c"]), (1, None, '{"n":3}', ["zz"]), (None, "a", "{}", [])]
    got = link_tool_calls(
        spark.createDataFrame([(c, i, "find", a, n) for c, i, a, n in calls], "conv_id long, call_id string, tool string, arguments string, needs array<string>"),
        spark.createDataFrame([(1, i, "r") for i in "abc"], "conv_id long, call_id string, content string"),
        parameter_schemas(spark.createDataFrame([("find", "n", "integer", False)], "tool string, name string, type string, required boolean")),
    )
    rows = sorted(((r.conv_id, r.call_id, r.level, r.problems) for r in got.collect()), key=str)
    assert rows == sorted([
        (1, "a", 0, []), (1, "b", 0, ["conflict"]), (1, "b", 1, ["conflict"]), (1, "c", 2, []), (1, None, 3, ["id", "result"]),
        (1, None, 3, ["id", "result"]), (1, None, None, ["id", "order", "result"]), (None, "a", 0, ["id", "result"]),
    ], key=str)
