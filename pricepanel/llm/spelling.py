"""Grouping spelling variants of a corpus's words by finite-state composition.

Two words are near if one inserted, deleted or replaced character turns one
into the other. To find all near pairs without comparing words with each other,
the vocabulary's minimised acceptor is composed with a transducer that makes
one edit and with the acceptor again; each accepted pair of paths is a pair of
near words.

The composition is enumerated from one initial state at a time. Two near words
agree in the first or in the second half of the shorter one, so each word is
dealt out once by its start and once, reversed, by its end: words of one group
have taken the same path to the group's initial state, and only the paths from
there on are composed. Groups stay small however large the vocabulary is, and
are read in order, so a task holds one group's minimised acceptor at a time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.scratch import Scratch

PAIRS_AT_ONCE = 10_000
LETTERS = r"[A-Za-z\x{00C0}-\x{00FF}]+"
_A_TO_Z = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Acceptor:
    """The smallest acyclic automaton that accepts the given words, which come in order."""

    def __init__(self, words: Iterable[str]):
        self.ends: list[bool] = []
        self.steps: list[dict[str, int]] = []
        self.lengths: list[int] = []  # bit n is set if a word of n more characters is accepted
        known: dict[tuple, int] = {}
        path: list[tuple[str, list]] = [("", [False, {}])]  # the last word's states, not yet final

        def close(keep: int) -> None:
            while len(path) > keep:
                char, (ends, steps) = path.pop()
                state = known.setdefault((ends, tuple(steps.items())), len(self.ends))
                if state == len(self.ends):
                    self.ends.append(ends)
                    self.steps.append(steps)
                    self.lengths.append(int(ends) | self._longer(steps))
                if path:
                    path[-1][1][1][char] = state
                else:
                    self.start = state

        last = ""
        for word in words:
            shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            close(shared + 1)
            path.extend((char, [False, {}]) for char in word[shared:])
            path[-1][1][0] = True
            last = word
        close(0)

    def _longer(self, steps: dict[str, int]) -> int:
        out = 0
        for state in steps.values():
            out |= self.lengths[state] << 1
        return out

    def shared(self, a: int, b: int) -> Iterator[str]:
        """All endings that are accepted from state ``a`` and from state ``b``."""
        todo = [(a, b, "")]
        while todo:
            a, b, read = todo.pop()
            if not self.lengths[a] & self.lengths[b]:
                continue
            if self.ends[a] and self.ends[b]:
                yield read
            others = self.steps[b]
            todo.extend((state, others[char], read + char) for char, state in self.steps[a].items() if char in others)

    def one_edit_apart(self) -> Iterator[tuple[str, str]]:
        """Accepted pairs of words, one replaced or one inserted character apart; some may come twice."""
        todo = [(self.start, "")]
        while todo:
            state, read = todo.pop()
            steps = self.steps[state]
            todo.extend((after, read + char) for char, after in steps.items())
            for (char, after), (other, after_other) in itertools.combinations(steps.items(), 2):
                for rest in self.shared(after, after_other):
                    yield read + char + rest, read + other + rest
            for char, after in steps.items():
                for rest in self.shared(state, after):
                    yield read + rest, read + char + rest


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near pairs among the ``ending`` of each run of rows with equal ``way``, ``length`` and ``opening``."""
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))

    def near() -> Iterator[tuple[str, str]]:
        for (way, _, opening), group in itertools.groupby(rows, lambda r: r[:3]):
            first, second = next(group), next(group, None)
            if second is None:
                continue
            for pair in Acceptor(r[3] for r in itertools.chain((first, second), group)).one_edit_apart():
                yield tuple((opening + ending)[::way] for ending in pair)

    found = near()
    while some := list(itertools.islice(found, PAIRS_AT_ONCE)):
        yield pa.record_batch([pa.array(side, pa.string()) for side in zip(*some)], ["a", "b"])


def _groups(words: DataFrame) -> DataFrame:
    """Each word by its start and, reversed, by its end: once as the shorter or equal word of a pair and once as the longer."""
    size = F.char_length("word")
    dealt = words.select("word", F.explode(F.array(size, size - 1)).alias("length")).where("length > 0")
    half = F.floor(F.col("length") / 2).cast("int")
    parts = [
        dealt.select(F.lit(way).alias("way"), "length", F.substring(text, F.lit(1), opening).alias("opening"), F.substring(text, opening + 1, size).alias("ending"))
        for way, text, opening in ((1, F.col("word"), half), (-1, F.reverse("word"), F.col("length") - half))
    ]
    return parts[0].unionByName(parts[1])


def near_words(words: DataFrame, scratch: Scratch) -> DataFrame:
    """``(a, b)``: all pairs of distinct words in column ``word`` that are one edit apart, in both orders."""
    order = ["way", "length", "opening"]
    found = _groups(words).repartition(*order).sortWithinPartitions(*order, "ending").mapInArrow(_pairs, "a string, b string")
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return scratch.save(found.select(both.alias("p")).select("p.*").distinct(), "near")


def text_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, word)``: every run of Latin letters of each text, A-Z in lower case; none for a null text."""
    runs = docs.select(id_col, F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", _A_TO_Z, _A_TO_Z.lower()))


def spelling_variants(words: DataFrame, least_count: int = 5, least_length: int = 6, ratio: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every frequent word of ``words``, one row per occurrence.

    Takes part: a word of at least ``least_length`` characters with at least
    ``least_count`` occurrences ``n``. ``form`` is its most frequent near word
    (the first in binary order of equals) if that one is at least ``ratio`` times
    as frequent, else null; ``root`` is the end of the chain of forms. Null words
    are ignored, other columns are not read, and an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or chains of forms could run in circles")
    scratch = Scratch(words.sparkSession, "spelling")
    counts = scratch.save(
        words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "counts"
    )
    best = F.min_by(F.struct("b", "n"), F.struct((-F.col("n")).alias("n"), "b"))
    near = (
        near_words(counts, scratch).join(counts.withColumnRenamed("word", "b"), "b")
        .groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best.alias("best"))
    )
    formed = F.col("best.n") >= ratio * F.col("n")
    result = scratch.save(
        counts.join(near, "word", "left").select(
            "word", F.when(formed, F.col("best.b")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(formed, F.col("best.n")).alias("form_n")
        ), "forms",
    )
    return result.join(_roots(result, scratch), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``(word, root)`` of every word with a form. Each round doubles the steps taken, and counts grow along a chain, so few are needed."""
    links = scratch.save(forms.where("form is not null").select("word", F.col("form").alias("root")), "links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = scratch.save(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "links")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        links = moved.select("word", "root")
