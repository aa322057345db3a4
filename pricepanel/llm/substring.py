"""Removing repeated passages by Relative Lempel-Ziv parsing.

Every document is parsed against the corpus that precedes it: where a passage
of at least ``min_words`` words already starts earlier, the document copies it
from there (a factor: where it stands, where it comes from, how long it is);
everything else stays as it is. The copied stretches are the duplicate spans.

The reference is indexed in two steps, so that only text that can match is
indexed in full:

1. From each document the smallest hash among neighbouring short word runs is
   kept (two equal passages keep the same runs). Runs kept more than once in
   the corpus mark the text worth indexing.
2. There, every position is indexed by the hash of the ``min_words`` words
   that start at it, with its earliest place in the corpus.

These places lead each document to its reference blocks: pieces of
``BLOCK_WORDS`` words of the earlier documents. The document is then parsed
against the blocks it was led to, greedily: each factor is the longest match
that any of them offers. Where a factor ends, matches that began inside it are
looked at as well, so a passage across the boundary of two factors is found too.

Hashes only find candidates. The words of each factor are compared with those
of its source, and a factor whose words differ is not taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.rowkeys import KEY, id_of, with_text_keys
from pricepanel.llm.scratch import Scratch
from pricepanel.llm.words import RunHashes, WordSlice, run_hashes, word_slices

BLOCK_WORDS = 128


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``size`` values."""
    out, have = values, 1
    while have < size:
        step = min(have, size - have)
        out = pick(out[:-step], out[step:]) if len(out) > step else out[:0]
        have += step
    return out


class _Seeds:
    """The hashed passages of a slice, and the short run that stands for each of them."""

    def __init__(self, part: WordSlice, min_words: int):
        self.length = max(1, (min_words + 1) // 2 - 2)
        self.window = min_words - self.length + 1
        words = part.hashes()
        self.runs = run_hashes(words, self.length)
        self.passages = run_hashes(words, min_words)
        self.lowest = _sliding(self.runs, self.window, np.minimum)
        row = np.repeat(np.arange(part.rows), np.diff(part.first))
        self.row = row
        self.whole = row[: len(self.passages)] == row[min_words - 1 :] if len(self.passages) else np.zeros(0, bool)

    def kept_runs(self) -> np.ndarray:
        """Positions of runs that are the smallest of some passage."""
        top = np.zeros(len(self.runs), dtype=np.uint64)
        low = np.where(self.whole, self.lowest, 0)
        padded = np.concatenate([np.zeros(self.window - 1, np.uint64), low, np.zeros(self.window - 1, np.uint64)])
        top[:] = _sliding(padded, self.window, np.maximum)[: len(top)]
        return np.flatnonzero(top == self.runs)


def _anchors(min_words: int):
    """``(id, start, run)``: the runs that stand for the passages of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column("text")):
                seeds = _Seeds(part, min_words)
                at = seeds.kept_runs()
                rows = seeds.row[at]
                yield pa.record_batch(
                    [batch.column("id").take(pa.array(part.row + rows)), pa.array((at - part.first[rows]).astype(np.int32)),
                     pa.array(seeds.runs[at].view(np.int64))],
                    ["id", "start", "run"],
                )

    return run


def _index(min_words: int):
    """``(passage, id, start)`` of every passage whose standing run is listed in the row's ``runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column("runs")
            for part in word_slices(batch.column("text")):
                seeds = _Seeds(part, min_words)
                listed = marks.slice(part.row, part.rows)
                sizes = np.diff(np.asarray(listed.offsets))
                at = np.asarray(listed.flatten()) + np.repeat(part.first[:-1], sizes)
                hit = np.flatnonzero(seeds.whole & np.isin(seeds.lowest, np.unique(seeds.runs[at])))
                if not len(hit):
                    continue
                rows = seeds.row[hit]
                yield pa.record_batch(
                    [pa.array(seeds.passages[hit].view(np.int64)), batch.column("id").take(pa.array(part.row + rows)),
                     pa.array((hit - part.first[rows]).astype(np.int32))],
                    ["passage", "id", "start"],
                )

    return run


def _leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's list of ``(start, source, source_start)``, with neighbours that go on in the same source as one lead."""
    for batch in batches:
        found = batch.column("found")
        flat, row = _listed(found, 0, len(found))
        start, place = np.asarray(flat.field("start")), np.asarray(flat.field("source_start"))
        source = np.asarray(flat.field("source").dictionary_encode().indices)
        order = np.lexsort((start, row))
        start, place, source, row = start[order], place[order], source[order], row[order]
        goes_on = (np.diff(row) == 0) & (np.diff(start) == 1) & (np.diff(source) == 0) & (np.diff(place) == 1)
        first = np.flatnonzero(np.append(True, ~goes_on))
        lead = pa.StructArray.from_arrays(
            [pa.array(start[first]), pa.array(np.diff(np.append(first, len(start))).astype(np.int32)),
             flat.field("source").take(pa.array(order[first])), pa.array(place[first])],
            ["start", "positions", "source", "source_start"],
        )
        bounds = np.searchsorted(row[first], np.arange(len(found) + 1)).astype(np.int32)
        yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(pa.array(bounds), lead)], ["id", "leads"])


def _listed(lists: pa.ListArray, row: int, rows: int) -> tuple[pa.Array, np.ndarray]:
    """The elements in the lists of some rows, and which of the rows each stands in."""
    part = lists.slice(row, rows)
    return part.flatten(), np.repeat(np.arange(rows), np.asarray(pc.fill_null(pc.list_value_length(part), 0)))


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(source, block, words)``: the listed blocks of each text, each word followed by one space."""
    for batch in batches:
        texts, numbers = batch.column("text"), batch.column("numbers")
        at, block, cut = [], [], []
        for r in range(len(texts)):
            words = texts[r].as_py().encode().split()
            for n in numbers[r].as_py():
                if n * BLOCK_WORDS < len(words):
                    at.append(r)
                    block.append(n)
                    cut.append(b" ".join([*words[n * BLOCK_WORDS : (n + 1) * BLOCK_WORDS], b""]))
        yield pa.record_batch(
            [batch.column("id").take(pa.array(at, pa.int64())), pa.array(block, pa.int64()), pa.array(cut, pa.binary()).cast(pa.string())],
            ["source", "block", "words"],
        )


class _Blocks:
    """The reference blocks of some documents as one text, neighbouring blocks of a source side by side."""

    def __init__(self, blocks: pa.StructArray, row: np.ndarray, source: np.ndarray):
        number = np.asarray(blocks.field("block"))
        self._sources, self._numbers = int(source.max(initial=0)) + 1, int(number.max(initial=0)) + 2
        keys = self._key(row, source, number)
        order = np.argsort(keys)
        self._keys = keys[order]
        parts = list(word_slices(blocks.field("words").take(pa.array(order))))
        bytes_before = np.cumsum([0, *(len(p.data) for p in parts)])
        words_before = np.cumsum([0, *(len(p.start) for p in parts)])
        self.data = b"".join(p.data.tobytes() for p in parts)
        self.start = np.concatenate([p.start + n for p, n in zip(parts, bytes_before)])
        self.end = np.concatenate([p.end + n for p, n in zip(parts, bytes_before)])
        self.hashes = np.concatenate([p.hashes() for p in parts])
        self._first = np.concatenate([p.first[:-1] + n for p, n in zip(parts, words_before)])
        opens = np.flatnonzero(np.append(True, np.diff(self._keys) != 1))
        self._stretch = np.repeat(np.arange(len(opens)), np.diff(np.append(opens, len(keys))))
        self._bounds = np.append(self._first[opens], len(self.start))

    def _key(self, row: np.ndarray, source: np.ndarray, number: np.ndarray) -> np.ndarray:
        return (row.astype(np.int64) * self._sources + source) * self._numbers + number

    def find(self, row: np.ndarray, source: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where words of sources stand here, and where the unbroken text around each begins and ends."""
        at = np.searchsorted(self._keys, self._key(row, source, place // BLOCK_WORDS))
        return self._first[at] + place % BLOCK_WORDS, self._bounds[self._stretch[at]], self._bounds[self._stretch[at] + 1]

    def text(self, start: int, words: int) -> bytes:
        return self.data[self.start[start] : self.end[start + words - 1]]


def _agreeing(text: RunHashes, source: RunHashes, at: np.ndarray, place: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
    """How many words, up to ``most``, agree after (``way`` 1) or before (-1) each pair of positions, by binary search."""
    low, high = np.zeros_like(most), most
    while (low < high).any():
        half = (low + high + 1) // 2
        back = half if way < 0 else 0
        same = text.of(at - back, half) == source.of(place - back, half)
        low, high = np.where(same, half, low), np.where(same, high, half - 1)
    return low


def longest_factors(matches: list[tuple[int, int]], min_words: int) -> list[tuple[int, int, int]]:
    """The factors ``(match, first word, end)`` of a document from its matches ``(first word, end)``, sorted by first word.

    Each factor is the match that reaches farthest from where the last factor
    ended. If fewer than ``min_words`` words of it are left there, it begins
    inside the last factor.
    """
    factors, at, end, far, best = [], 0, -1, -1, -1
    while True:
        while at < len(matches) and matches[at][0] <= end:
            if matches[at][1] > far:
                far, best = matches[at][1], at
            at += 1
        if far > end:
            factors.append((best, min(end, far - min_words), far))
            end = far
        elif at < len(matches):
            end = matches[at][0]
        else:
            return factors


def _parse(part: WordSlice, leads: pa.StructArray, row: np.ndarray, blocks: pa.StructArray, block_row: np.ndarray, min_words: int):
    """For each row of a slice its factors ``(lead, first word, words, source_start, source text)``."""
    factors = [[] for _ in range(part.rows)]
    if not len(leads):
        return factors
    sources = np.asarray(pa.concat_arrays([leads.field("source"), blocks.field("source")]).dictionary_encode().indices)
    reference = _Blocks(blocks, block_row, sources[len(leads) :])
    start, source_start = np.asarray(leads.field("start")), np.asarray(leads.field("source_start"))
    place, opens, closes = reference.find(row, sources[: len(leads)], source_start)
    at = part.first[row] + start
    text, source = RunHashes(part.hashes()), RunHashes(reference.hashes)
    before = _agreeing(text, source, at, place, np.minimum(start, place - opens), -1)
    after = _agreeing(text, source, at, place, np.minimum(part.first[row + 1] - at, closes - place), 1)
    order = np.lexsort((start - before, row))
    order = order[(before + after)[order] >= min_words]
    bounds = np.searchsorted(row[order], np.arange(part.rows + 1))
    for r in np.unique(row[order]).tolist():
        mine = order[bounds[r] : bounds[r + 1]]
        matches = list(zip((start - before)[mine].tolist(), (start + after)[mine].tolist()))
        for match, first, end in longest_factors(matches, min_words):
            lead = int(mine[match])
            shift = first - int(start[lead])
            factors[r].append((lead, first, end - first, int(source_start[lead]) + shift, reference.text(int(place[lead]) + shift, end - first)))
    return factors


def _keep(min_words: int):
    """Each text without the words that its factors cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in word_slices(batch.column("text")):
                leads, row = _listed(batch.column("leads"), part.row, part.rows)
                parsed = _parse(part, leads, row, *_listed(batch.column("blocks"), part.row, part.rows), min_words)
                kept, total, removed = [], np.diff(part.first), np.zeros(part.rows, np.int64)
                taken, bounds = [], [0]
                buffer = part.data.tobytes()
                for r in range(part.rows):
                    words = buffer[part.start[part.first[r]] : part.end[part.first[r + 1] - 1]].split() if total[r] else []
                    same = [f for f in parsed[r] if b" ".join(words[f[1] : f[1] + f[2]]) == f[4]]
                    if same:
                        keep = np.ones(len(words), bool)
                        for _, first, n, _, _ in same:
                            keep[first : first + n] = False
                        removed[r] = len(words) - int(keep.sum())
                        words = [words[i] for i in np.flatnonzero(keep)]
                    taken += [f[:4] for f in same]
                    bounds.append(len(taken))
                    kept.append(b" ".join(words))
                lead, first, n, place = (pa.array([f[i] for f in taken], pa.int32()) for i in range(4))
                factors = pa.StructArray.from_arrays([first, n, leads.field("source").take(lead), place], ["start", "words", "source", "source_start"])
                yield pa.record_batch(
                    [batch.column("id").slice(part.row, part.rows), pa.array(total.astype(np.int64)), pa.array(removed),
                     pa.array(kept, pa.binary()).cast(pa.string()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), factors)],
                    ["id", "n_words", "n_removed", "kept_text", "factors"],
                )

    return run


def remove_repeats(docs: DataFrame, min_words: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_words, n_removed, kept_text, factors)`` for every row of ``docs``.

    A passage of ``min_words`` words is removed if the same words also start
    earlier: in a document with a smaller id, or further up in the same one.
    All passages are judged on the texts as given. ``kept_text`` joins the
    remaining words by single spaces; ``factors`` lists each copied stretch
    (``start``, ``words``) with its source document and position, and is empty
    where nothing is copied.

    Null and empty texts have no words and an empty ``kept_text``. Rows that
    repeat an id with the same text are one document, so they don't count as
    each other's source; different texts under one id are different documents,
    in a fixed order. A row without an id keeps its whole text and is no
    source. Other columns are not read. An empty table gives no rows.
    """
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    scratch = Scratch(docs.sparkSession, "repeats")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    keyed = with_text_keys(rows).select(F.col("id").alias("name"), F.when(F.col("id").isNotNull(), F.col(KEY)).alias("id"), "text")
    named = keyed.where("id is not null and text is not null").select("id", "text")
    kind, id_kind = named.schema["id"].dataType.simpleString(), rows.schema["id"].dataType

    anchors = scratch.save(named.mapInArrow(_anchors(min_words), f"id {kind}, start int, run bigint"), "anchors")
    repeated = scratch.save(anchors.groupBy("run").count().where("count > 1").select("run"), "repeated")
    blocks = scratch.save(
        anchors.join(repeated, "run", "left_semi").groupBy("id").agg(F.collect_set("start").alias("runs")), "blocks"
    )
    scratch.drop(anchors, repeated)
    passages = scratch.save(
        named.join(blocks, "id").select("id", "text", "runs").mapInArrow(_index(min_words), f"passage bigint, id {kind}, start int"),
        "passages",
    )
    scratch.drop(blocks)
    earliest = scratch.save(
        passages.groupBy("passage").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("passage", F.col("first.id").alias("source"), F.col("first.start").alias("source_start")),
        "earliest",
    )
    copied = passages.join(earliest, "passage").where("id <> source or start <> source_start")
    lead = f"struct<start:int,positions:int,source:{kind},source_start:int>"
    leads = scratch.save(
        copied.groupBy("id").agg(F.collect_set(F.struct("start", "source", "source_start")).alias("found"))
        .mapInArrow(_leads, f"id {kind}, leads array<{lead}>"),
        "leads",
    )
    scratch.drop(passages, earliest)

    # A match may go on beyond the passages that led to it, so the text around them counts too.
    around = F.sequence(
        F.expr(f"greatest(0, lead.source_start - {min_words}) div {BLOCK_WORDS}"),
        F.expr(f"(lead.source_start + lead.positions + {2 * min_words}) div {BLOCK_WORDS}"),
    )
    wanted = scratch.save(
        leads.select("id", F.explode("leads").alias("lead")).select("id", "lead.source", F.explode(around).alias("block")).distinct(), "wanted"
    )
    numbers = wanted.groupBy(F.col("source").alias("id")).agg(F.collect_set("block").alias("numbers"))
    reference = scratch.save(
        named.join(numbers, "id").select("id", "text", "numbers").mapInArrow(_cut_blocks, f"source {kind}, block bigint, words string")
        .dropDuplicates(["source", "block"]),
        "reference",
    )
    given = wanted.join(reference, ["source", "block"]).groupBy("id").agg(F.collect_list(F.struct("source", "block", "words")).alias("blocks"))
    led = scratch.save(leads.join(given, "id"), "led")
    scratch.drop(leads, wanted, reference)
    factor = f"struct<start:int,words:int,source:{kind},source_start:int>"
    kept = (
        keyed.join(led, "id", "left").select(F.col("name").alias("id"), "text", "leads", "blocks")
        .mapInArrow(_keep(min_words), f"id {id_kind.simpleString()}, n_words bigint, n_removed bigint, kept_text string, factors array<{factor}>")
        .withColumnRenamed("id", id_col)
    )
    source = lambda f: id_of(f["source"], named.schema["id"].dataType, id_kind).alias("source")
    return kept.withColumn("factors", F.transform("factors", lambda f: F.struct(f["start"].alias("start"), f["words"].alias("words"), source(f), f["source_start"].alias("source_start"))))
