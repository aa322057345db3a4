"""The parse of made-up documents into longest factors."""

import random

import numpy as np
import pyarrow as pa

from pricepanel.llm.substring import _parse, longest_factors, remove_repeats
from pricepanel.llm.words import word_slices

RNG = random.Random(11)
WORDS = ["".join(RNG.choices("abcdefgh", k=6)) for _ in range(900)]


def text(*parts):
    return " ".join(w for first, end in parts for w in WORDS[first:end])


def test_the_longest_source_wins(spark):
    # The last text's opening also stands in the first one, but the second holds all of it, across several blocks.
    rows = [(1, text((500, 530), (0, 25))), (2, text((600, 700), (0, 400))), (3, text((0, 400)))]
    got = {r.doc_id: r for r in remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [tuple(f) for f in got[3].factors] == [(0, 400, 2, 100)] and got[3].kept_text == ""
    assert [tuple(f) for f in got[2].factors] == [(100, 25, 1, 30)] and got[1].factors == []


def test_passages_across_factor_boundaries():
    # From word 30 on, the second match has only 5 words left: it begins inside the first factor.
    assert longest_factors([(0, 30), (12, 35), (14, 34), (50, 80)], 20) == [(0, 0, 30), (1, 15, 35), (3, 50, 80)]
    assert longest_factors([], 20) == []


def test_factors_cover_what_matches_cover():
    for _ in range(300):
        matches = sorted((a, a + RNG.randint(5, 30)) for a in RNG.choices(range(100), k=RNG.randint(1, 12)))
        factors = longest_factors(matches, 5)
        assert {w for _, a, b in factors for w in range(a, b)} == {w for a, b in matches for w in range(a, b)}
        assert all(matches[m][0] <= a and b == matches[m][1] and b - a >= 5 for m, a, b in factors)


def test_a_false_lead_gives_no_factor():
    # What equal hashes of different passages would lead to.
    part = next(word_slices(pa.array([text((0, 60))])))
    leads = pa.array([{"start": 3, "positions": 9, "source": 7, "source_start": 0}])
    for source, want in ((text((200, 260)), []), (text((3, 40)), [(0, 3, 37, 0)])):
        blocks = pa.array([{"source": 7, "block": 0, "words": source + " "}])
        found = _parse(part, leads, np.zeros(1, int), blocks, np.zeros(1, int), 20)
        assert [f[:4] for f in found[0]] == want and all(f[4].decode() == source for f in found[0])
