"""Near-duplicate groups by SimHash fingerprints and multi-index hashing.

A fingerprint sums up a text's word shingles in 64 bits; texts whose
fingerprints differ in few bits are near copies. The search splits the
fingerprint into segments: two fingerprints within the allowed distance must
agree, up to a single bit, in one segment. So each fingerprint is looked up
under every value of its segment's small Hamming ball, and each match is
verified on all 64 bits.

A segment value that very many fingerprints share would compare them all with
each other. Fingerprints that meet such a value are instead grouped under all
points about half the allowed distance away: two of them are within the
distance exactly when they share such a point, and a point has only as many
members as its ball has values.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.components import connected_components
from pricepanel.llm.scratch import Scratch

BITS = 64
SHINGLE_SEED = 42
# Shingle hashes that are unpacked into bits at a time.
_BLOCK = 1 << 14


def simhash(text: str | None, shingle_words: int) -> int:
    """The unsigned fingerprint of one text: bit i is set if it is set in over half of the shingles' XXH64 hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(itertools.accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    lasts = ends[min(shingle_words, len(ends)) - 1 :]
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(lasts), _BLOCK):
        hashes = [digest(joined[a : b - 1], SHINGLE_SEED) for a, b in zip(starts[at : at + _BLOCK], lasts[at : at + _BLOCK])]
        bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(lasts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` per row, the fingerprint as a signed 64-bit value.

    Only A-Z are lower-cased. A text shorter than a shingle is one shingle; a
    null or blank text has fingerprint 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], dtype=np.uint64)
            yield pa.record_batch([batch.column("id"), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _ball(value: Column, low: int, high: int, radius: int) -> Column:
    """All values that differ from ``value`` in at most ``radius`` of the bits ``low`` to ``high``, with their distance."""
    flips = [c for r in range(radius + 1) for c in itertools.combinations(range(low, high), r)]
    return F.explode(F.array(*[
        F.struct(value.bitwiseXOR(F.lit(_signed(sum(1 << i for i in c))).cast("long")).alias("value"), F.lit(len(c)).alias("off"))
        for c in flips
    ]))


def _segments(max_distance: int) -> list[tuple[int, int, int]]:
    """``(low bit, high bit, ball radius)`` of each segment that has to be searched.

    With s segments and r bits of difference, one of the first r mod s + 1
    segments differs in at most r div s bits, or another one in fewer.
    """
    count = max_distance // 2 + 1
    radius, wider = divmod(max_distance, count)
    cuts = [BITS * i // count for i in range(count + 1)]
    radii = [radius if i <= wider else radius - 1 for i in range(count)]
    return [(cuts[i], cuts[i + 1], r) for i, r in enumerate(radii) if r >= 0]


def near_links(prints: DataFrame, max_distance: int, scratch: Scratch, crowded: int = 64) -> DataFrame:
    """``(a, b)``: links that connect all fingerprints at most ``max_distance`` bits apart.

    ``prints`` holds distinct ``(fingerprint, id)`` rows. Segment values held by
    more than ``crowded`` fingerprints are searched through shared midpoints,
    which links members to one of them instead of to each other.
    """
    entries, probes = [], []
    for number, (low, high, radius) in enumerate(_segments(max_distance)):
        mask = F.lit(_signed(((1 << high) - 1) ^ ((1 << low) - 1))).cast("long")
        part = F.col("fingerprint").bitwiseAND(mask)
        entries.append(prints.select(F.lit(number).alias("segment"), part.alias("value"), "fingerprint", "id"))
        probes.append(prints.select(F.lit(number).alias("segment"), _ball(part, low, high, radius).alias("ball"), "fingerprint", "id")
                      .select("segment", "ball.value", "fingerprint", "id"))
    table = scratch.save(_union(entries), "segments")
    crowds = scratch.save(table.groupBy("segment", "value").count().where(F.col("count") > crowded).drop("count"), "crowds")
    lookups = _union(probes)
    found = table.join(crowds, ["segment", "value"], "left_anti").select("segment", "value", F.col("fingerprint").alias("other"), F.col("id").alias("b"))
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    # Spark doesn't count the rows that a ball adds, and would take the lookups of a large corpus for a table to broadcast.
    near = lookups.join(found.hint("merge"), ["segment", "value"]).where((F.col("fingerprint") != F.col("other")) & (distance <= max_distance))
    links = near.select(F.col("id").alias("a"), "b")
    if crowds.isEmpty():
        return links
    crowd = lookups.join(crowds, ["segment", "value"], "left_semi").select("fingerprint", "id").distinct()
    half = max_distance // 2
    points = crowd.select("id", _ball(F.col("fingerprint"), 0, BITS, max_distance - half).alias("ball"))
    meeting = points.groupBy("ball.value").agg(
        F.collect_list("id").alias("members"), F.min(F.when(F.col("ball.off") <= half, F.col("id"))).alias("b")
    )
    return links.unionByName(meeting.where("b is not null and size(members) > 1").select(F.explode("members").alias("a"), "b").where("a <> b"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, fingerprint, component_id)`` for every row of ``docs``.

    Texts link when their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable over links, its own included.
    Null and blank texts share fingerprint 0 and link like any others. A row
    without an id keeps its fingerprint and has the component its fingerprint
    has. Other columns are not read. An empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.save(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = scratch.save(prints.groupBy("fingerprint").agg(F.min("id").alias("id")), "distinct")
    links = near_links(distinct.dropna(), max_distance, scratch)
    groups = connected_components(links, scratch)
    labels = scratch.save(
        distinct.join(groups, distinct["id"] == groups["node"], "left")
        .select("fingerprint", F.coalesce("component", "id").alias("component_id")), "labels"
    )
    # One row per different text, in files far smaller than the rows are in memory.
    return prints.join(labels.hint("merge"), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
