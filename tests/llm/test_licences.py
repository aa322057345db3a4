"""Licence scans against a word-by-word search, on texts made up for the test."""

import re

import pytest

from pricepanel.llm.licences import NAMES, NOTICES, scan_licences

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
# "row", "word" and "hits" clash with names used inside on purpose.
SCHEMA = "doc_id long, text string, row string, word string, hits int"
MIT, BSD, GPL = (next(text for label, text, _ in NOTICES if label == wanted) for wanted in ("mit", "bsd", "gpl"))


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


TEXTS = [
    None, "", " .;\n", "MIT License", "the mit-license? No: MIT LICENSE mit license", "Apache\nLicense and GNU General Public License",
    f"Copyright 2020 somebody. {MIT}, including the rights to use.", f"{BSD}: some words {BSD.upper()}", GPL.replace("redistribute it", "pass it on"),
    "permission the software public license of free foundation terms", "Kelvin K License İ mit license", "license " * 3000 + "mit license",
    "Licensed under CC BY-NC 4.0.", "a free program to use under the terms", "mit licence", "Mit License",
]
FOUND = {6: ["mit"], 7: ["bsd"], 8: ["gpl"], 12: ["cc-by-nc"]}


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [(i, t, "x", "y", 1) for i, t in enumerate(TEXTS)] + [(None, MIT, None, None, None), (6, "other text of a repeated id", None, None, None)]
    return scan_licences(spark.createDataFrame(rows, SCHEMA)).collect()


def test_names_stand_where_a_search_finds_them(scanned):
    for row in scanned:
        text = MIT if row.doc_id is None else "other text of a repeated id" if row.n_words == 6 and row.doc_id == 6 else TEXTS[row.doc_id]
        words = WORD.findall(lowered(text))
        places = {(i, label) for name, label in NAMES for i in range(len(words)) if words[i : i + len(name.split())] == name.split()}
        assert (row.n_words, row.places, row.named) == (len(words), sorted(i for i, _ in places), sorted({x for _, x in places}))
        assert 0 <= row.score <= 1


def test_notices_are_found_though_damaged_and_only_they(scanned):
    for row in scanned:
        want = ["mit"] if row.doc_id is None else [] if row.n_words == 6 and row.doc_id == 6 else FOUND.get(row.doc_id, [])
        assert [x for x in row.found if x not in row.named] == [x for x in want if x not in row.named], row
        assert (row.score > 0) == bool(row.found or row.named)


def test_empty_tables(spark):
    assert scan_licences(spark.createDataFrame([], SCHEMA)).collect() == []
    none = spark.createDataFrame([], "label string, notice string, phrases array<string>")
    docs = spark.createDataFrame([(1, "the MIT license")], "doc_id long, text string")
    assert [(r.named, r.found, r.score) for r in scan_licences(docs, none).collect()] == [(["mit"], [], 0.5)]
