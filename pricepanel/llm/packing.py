"""Packing tokenised documents into training windows of several lengths.

A document first fills whole windows of the longest tier; what is left of it
goes to the shortest tier that holds it. Each tier then opens a window for
each of its pieces, from the longest tier down, and fills the gap behind it
with the largest pieces that fit from the shorter tiers, cutting a piece where
none fits. So windows are full, and only the last one of a task is padded.
Finally the windows are dealt into steps of equal token counts, each with the
same mixture of window lengths.

Every task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import bisect
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricepanel.llm.scratch import small_batches

TIERS = (2048, 1024, 512, 256)
STEP_TOKENS = 65_536
# Tokens packed together; what they leave over joins the next ones of the task.
POOL_TOKENS = 4_000_000
_CACHED_WORDS = 800_000
_ID_BYTES = 4


class WordEncoder:
    """Token ids of whole texts, with each distinct word encoded once.

    For tokenizers that drop white space and lower-case words, so that a text's
    ids are those of its lower-cased words in order. Ids are kept as
    little-endian 32-bit values.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def _encode(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        if len(words) > 1 and self.ends_word.any():
            plain = [t for t in texts if t.isalpha()]  # letters alone are one word to the tokenizer, too
            self._encode_joined(plain)
            texts = [t for t in texts if not t.isalpha()]
        for text, found in zip(texts, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            self.known[text.encode()] = np.array(found.ids, dtype="<u4").tobytes()

    def _encode_joined(self, words: list[str]) -> None:
        """Encode words in one text and part their ids where a word ends."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, dtype="<u4")
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * _ID_BYTES
        if len(ends) != len(words):
            for word in words:
                self._encode([word.encode()])
            return
        data = ids.tobytes()
        for word, a, b in zip(words, [0, *ends[:-1].tolist()], ends.tolist()):
            self.known[word.encode()] = data[a:b]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        raw = [(t or "").encode() for t in texts]
        # Special tokens such as <|endoftext|> are told from words by their case.
        split = [(t if b"<|" in t else t.lower()).split() for t in raw]
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        new = {w for words in split for w in words if w not in self.known}
        ends: dict[bytes, bytes] = {}
        for word in new:  # a full stop or comma behind an ASCII letter is a token of its own
            if word[-1:] in b".," and word[-2:-1].isalpha():
                ends[word] = word[:-1]
        stems = (new - ends.keys()) | {s for s in ends.values() if s not in self.known} | ({b".", b","} - self.known.keys())
        self._encode(list(stems))
        for word, stem in ends.items():
            self.known[word] = self.known[stem] + self.known[word[-1:]]
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(path)


Piece = tuple[int, int, int]  # length, document, start


class Packer:
    """Packs pieces of documents into windows of the given tiers (longest first)."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = tiers
        self.waiting: dict[int, list[Piece]] = {t: [] for t in tiers}
        self.windows: list[tuple[int, list[Piece]]] = []

    def add(self, document: int, start: int, length: int) -> None:
        top = self.tiers[0]
        while length >= top:
            self.windows.append((top, [(top, document, start)]))
            start, length = start + top, length - top
        self._wait((length, document, start))

    def _wait(self, piece: Piece) -> None:
        if piece[0]:
            bisect.insort(self.waiting[min(t for t in self.tiers if t >= piece[0])], piece)

    def _fill(self, gap: int, tiers: tuple[int, ...]) -> Piece | None:
        """The largest waiting piece that fits the gap, or else the start of one that doesn't."""
        for tier in tiers:
            pieces = self.waiting[tier]
            if at := bisect.bisect_right(pieces, (gap, float("inf"), 0)):
                return pieces.pop(at - 1)
        for tier in reversed(tiers):
            if self.waiting[tier]:
                length, document, start = self.waiting[tier].pop(0)
                self._wait((length - gap, document, start + gap))
                return gap, document, start
        return None

    def pack(self) -> None:
        """Pack what waits; windows that can't be filled stay waiting."""
        for number, tier in enumerate(self.tiers):
            while self.waiting[tier]:
                window = [self.waiting[tier].pop()]
                gap = tier - window[0][0]
                while gap and (piece := self._fill(gap, self.tiers[number + 1 :]) or self._fill(gap, (tier,))):
                    window.append(piece)
                    gap -= piece[0]
                if gap:
                    rest = window
                    break
                self.windows.append((tier, window))
            else:
                continue
            for piece in rest:
                if number + 1 < len(self.tiers):
                    self._shorter(piece, self.tiers[number + 1])
                else:
                    self._wait(piece)
            if number + 1 == len(self.tiers):
                return

    def _shorter(self, piece: Piece, tier: int) -> None:
        length, document, start = piece
        while length > tier:
            self._wait((tier, document, start))
            start, length = start + tier, length - tier
        self._wait((length, document, start))

    def finish(self) -> None:
        """Pack everything; at most one window, padded to the longest tier, stays partly empty."""
        self.pack()
        rest = [p for pieces in self.waiting.values() for p in pieces]
        if rest:
            self.windows.append((self.tiers[0], rest))
        self.waiting = {t: [] for t in self.tiers}


def deal_steps(tiers: list[int], step_tokens: int) -> list[int]:
    """The step of each window: equal token counts, and each tier spread evenly over all steps."""
    steps = max(1, round(sum(tiers) / step_tokens))
    total = {t: tiers.count(t) for t in set(tiers)}
    seen = dict.fromkeys(total, 0)
    out = []
    for t in tiers:
        out.append(seen[t] * steps // total[t])
        seen[t] += 1
    return out


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int = 1, tiers: tuple[int, ...] = TIERS, step_tokens: int = STEP_TOKENS,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document, each token in exactly one piece.

    Columns: ``id_col``; ``start`` (its document's tokens before it),
    ``length``, ``doc_tokens``; ``sequence_id`` and ``offset``, its window and
    its place there; ``window_tokens``, the window's tier; ``step``; and
    ``token_ids``, little-endian 32-bit values. Each document ends with
    ``end_id``, so null and empty texts have one token. Repeated rows are
    packed each for itself, and other columns are not read. An empty table
    gives no rows.
    """
    small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = _encoder(tokenizer_path), Packer(tiers)
        base = TaskContext.get().partitionId() << 36
        names: list = []
        tokens: list[bytes] = []
        pending = sequences = steps = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequences, steps
            if not packer.windows:
                return
            dealt = deal_steps([t for t, _ in packer.windows], step_tokens)
            out: dict[str, list] = {k: [] for k in ("id", "start", "length", "doc_tokens", "sequence_id", "offset", "window_tokens", "step", "token_ids")}
            for at, (tier, window) in enumerate(packer.windows):
                offset = 0
                for length, doc, start in window:
                    cut = tokens[doc][start * _ID_BYTES : (start + length) * _ID_BYTES]
                    for k, v in zip(out, (names[doc], start, length, len(tokens[doc]) // _ID_BYTES, base + sequences + at, offset, tier, base + steps + dealt[at], cut)):
                        out[k].append(v)
                    offset += length
            sequences += len(packer.windows)
            steps += max(dealt) + 1
            packer.windows.clear()
            for at in range(0, len(out["id"]), 2000):
                yield pa.record_batch([pa.array(v[at : at + 2000], kinds[k]) for k, v in out.items()], list(out))

        kinds = dict(start=pa.int64(), length=pa.int64(), doc_tokens=pa.int64(), sequence_id=pa.int64(), offset=pa.int64(),
                     window_tokens=pa.int32(), step=pa.int64(), token_ids=pa.binary())
        for batch in batches:
            kinds["id"] = batch.schema.field("id").type
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for name, ids in zip(part.column("id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    names.append(name)
                    tokens.append(ids + end)
                    packer.add(len(tokens) - 1, 0, len(tokens[-1]) // _ID_BYTES)
                    pending += len(tokens[-1]) // _ID_BYTES
                if pending >= POOL_TOKENS:
                    packer.pack()
                    yield from packed()
                    left = sorted({d for pieces in packer.waiting.values() for _, d, _ in pieces})
                    place = {d: i for i, d in enumerate(left)}
                    names, tokens, pending = [names[d] for d in left], [tokens[d] for d in left], 0
                    packer.waiting = {t: sorted((n, place[d], s) for n, d, s in pieces) for t, pieces in packer.waiting.items()}
        packer.finish()
        yield from packed()

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"id {kind}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, window_tokens int, step bigint, token_ids binary",
    ).withColumnRenamed("id", id_col)
