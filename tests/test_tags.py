"""Tag decoding, its inverse and tag resolution against a hierarchy."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricepanel.functions.radix import convert_radix, node_tag, tag_node_key
from pricepanel.operators import tags
from tests.helpers import table

CASES = {
    "LA": "100000000000000000010",
    "L1Z": "100000000000000000071",
    "P10": "200000000000000000036",
    "X1Z": "000000000000000000071",
    "L1z": "100000000000000000036",
    "L1-Z": "100000000000000001331",
    "LZZZZZZZZZZZZZ": "1170581728179578208255",
    "L0": None,
    "": None,
    "L": None,
}


def test_tag_node_keys_hand_computed(spark):
    df = spark.createDataFrame([(t,) for t in CASES], "tag string")
    got = {r["tag"]: r["k"] for r in df.select("tag", tag_node_key(F.col("tag")).alias("k")).collect()}
    assert got == CASES


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=1, max_value=36**14), min_size=1, max_size=20), st.sampled_from("LP"))
def test_node_tag_round_trip(spark, numbers, letter):
    prefix = "1" if letter == "L" else "2"
    keys = [prefix + str(n).zfill(20) for n in numbers]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    back = df.select("k", tag_node_key(node_tag(F.col("k"))).alias("b")).collect()
    assert all(r["k"] == r["b"] for r in back)


def test_convert_radix_between_bases(spark):
    df = spark.createDataFrame([("LZZ",), ("L10",), ("L0",)], "c string")
    got = [r[0] for r in df.select(convert_radix(F.col("c"), from_base=36, to_base=16)).collect()]
    assert got == [format(36 * 36 - 1, "X"), format(36, "X"), ""]


def test_short_alphabet_is_rejected():
    with pytest.raises(ValueError):
        convert_radix(F.col("c"), alphabet="0123456789", from_base=36)


def _hierarchy(spark):
    rows = [
        (11, Decimal("100000000000000000022"), 1),
        (12, Decimal("100000000000000000022"), 1),
        (11, Decimal("100000000000000000022"), 2),
        (11, Decimal("100000000000000000022"), 2),
        (31, Decimal("200000000000000000013"), 3),
        (11, Decimal("71"), 4),
        (99, Decimal("100000000000000000022"), 5),
    ]
    return table(spark, "hierarchy", rows)


def test_tag_mapping_keeps_repeats_and_ignores_bad_tags(spark):
    requested = tags.tag_table(spark, ["LM", "LM", "PD", "X1Z", "lm", "L0"])
    mapping = tags.tag_mapping(_hierarchy(spark), requested, [11, 12, 31])
    got = sorted(tuple(r) for r in mapping.collect())
    lm = [(11, "100000000000000000022", 1), (12, "100000000000000000022", 1)] + [(11, "100000000000000000022", 2)] * 2
    expected = sorted([(h, n, i, "LM") for h, n, i in lm] * 2 + [(31, "200000000000000000013", 3, "PD")])
    assert got == expected
    lists = {r["item_id"]: r["tags"] for r in tags.item_tag_lists(mapping).collect()}
    assert lists[1] == ["LM", "LM", "LM", "LM"]
    unresolved = {r["tag"]: r["reason"] for r in tags.unresolved_tags(mapping, requested).collect()}
    assert unresolved == {"X1Z": "bad_prefix", "lm": "undecodable", "L0": "undecodable"}


def test_item_mode_mapping_deduplicates(spark):
    got = [tuple(r) for r in tags.item_mode_mapping(spark, [5, 5]).collect()]
    assert got == [(-1, "-1", 5, "-1")]


def test_empty_lists_are_errors(spark):
    with pytest.raises(ValueError):
        tags.tag_table(spark, [])
    with pytest.raises(ValueError):
        tags.item_mode_mapping(spark, [])


def test_node_tags_round_trip_on_stored_hierarchy(spark, sf_dir):
    from pricepanel import jobs

    rows = jobs.tag_node_keys_job(spark, sf_dir).collect()
    assert rows and all(r["node_key"] == r["node_id"] for r in rows)
    numbers = jobs.convert_radix_job(spark, sf_dir).collect()
    assert all(int(r["node_number"]) == int(r["node_id"][1:]) for r in numbers)
    assert all(int(r["node_number_hex"], 16) == int(r["node_id"][1:]) for r in numbers)
