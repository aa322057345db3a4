"""Spelling variants against a comparison of all words with each other, on words made up for the test."""

import random
from collections import Counter

import pytest

from pricepanel.llm.spelling import spelling_variants, text_words


def near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced character apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[i:] == b[i + 1 :] if len(a) < len(b) else a[i + 1 :] == b[i + 1 :]


def expected(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 6).items() if n >= 5}
    form, beside = {}, {w: [x for x in counts if near(w, x)] for w in counts}
    for w, others in beside.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 5 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(beside[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_words():
    rng = random.Random(3)
    bases = ["".join(rng.choice("abcü") for _ in range(rng.randrange(6, 10))) for _ in range(60)]
    words = [w for w in bases for _ in range(rng.choice([5, 30, 160]))]
    for w in bases:
        for _ in range(4):
            i = rng.randrange(len(w))
            words += [rng.choice([w[:i] + w[i + 1 :], w[:i] + rng.choice("abcü") + w[i:], w[:i] + rng.choice("abcü") + w[i + 1 :]])] * rng.choice([4, 5, 6, 40])
    long = "ab" * 3000  # longer than Python's recursion limit
    # A chain of forms, words of one letter only, ties, and a word too rare or too short.
    chain = ["kettle"] * 5 + ["kettles"] * 25 + ["kettless"] * 125 + ["aaaaaa"] * 5 + ["aaaaaaa"] * 25 + ["xaaaaaa"] * 25
    return words + chain + [long] * 30 + [long[:-1]] * 5 + ["rarely"] * 4 + ["short"] * 50 + [None, ""]


def test_equals_a_comparison_of_all_words(spark):
    words = made_up_words()
    # "n", "a" and "length" clash with names used inside on purpose.
    table = spark.createDataFrame([(w, 1, "x", None) for w in words], "word string, n int, a string, length int").repartition(5)
    got = [tuple(r) for r in spelling_variants(table).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(words)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Über-Straße x1ĀÉCOLE"), (2, None), (3, ""), (None, "AB")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.word) for r in text_words(docs).collect()) == sorted([(1, "Über"), (1, "straße"), (1, "x"), (1, "École"), (0, "ab")])


def test_nothing_to_group(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    with pytest.raises(ValueError):
        spelling_variants(spark.createDataFrame([], "word string"), ratio=1)
