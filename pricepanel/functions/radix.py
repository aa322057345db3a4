"""Tags: short base-36 names for product hierarchy nodes.

A tag is one prefix letter followed by a node number written in base 36, for
example ``LA`` or ``P10``. ``L`` marks level nodes and ``P`` product nodes; the
stored node key is the prefix digit (1 for ``L``, 2 for ``P``, 0 otherwise)
followed by the decimal node number left-padded to at least 20 digits.

Both directions are pure column expressions (``aggregate`` over the characters
in exact ``decimal(38,0)``), so tag tables of any size decode on the executors
inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digit alphabet of the tag payload: decimal digits, then upper-case letters.
DEFAULT_ALPHABET = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Prefix letter of a tag and the digit that leads its node key.
TAG_PREFIXES = {"L": "1", "P": "2"}

NODE_NUMBER_WIDTH = 20
_BIG = "decimal(38,0)"
_BIG_DIGITS = 38
# A number is divided in two halves, each small enough for exact decimal division.
_HALF = "decimal(22,0)"
_LOW_DIGITS = 18


def _check_alphabet(alphabet: str, *bases: int) -> None:
    if len(set(alphabet)) != len(alphabet):
        raise ValueError("alphabet holds a repeated character")
    for base in bases:
        if base < 2 or base > len(alphabet):
            raise ValueError(f"base {base} needs 2..{len(alphabet)} digits of the alphabet")


def decode_number(payload: Column, alphabet: str = DEFAULT_ALPHABET, base: int = 36) -> Column:
    """Value of ``payload`` read in ``base`` over ``alphabet`` as ``decimal(38,0)``.

    Matching is case-sensitive. A character outside the first ``base`` digits
    counts as 0 but keeps its position. A value that does not fit the result
    type gives NULL; characters worth 0 in front don't matter.
    """
    _check_alphabet(alphabet, base)
    worth = "".join(f"\\x{{{ord(c):x}}}" for c in alphabet[1:base])
    payload = F.regexp_replace(payload, f"^[^{worth}]+", "")
    longest = int(_BIG_DIGITS * math.log(10) / math.log(base))
    digits = F.split(F.lit(alphabet[:base]), "")
    folded = F.aggregate(
        F.split(payload, ""),
        F.lit(0).cast(_BIG),
        lambda acc, ch: (acc * F.lit(base) + F.greatest(F.array_position(digits, ch) - 1, F.lit(0))).cast(_BIG),
    )
    return F.when(F.length(payload) <= longest, folded)


def encode_number(number: Column, alphabet: str = DEFAULT_ALPHABET, base: int = 36) -> Column:
    """Digits of a non-negative integral ``number`` in ``base``; ``''`` for zero."""
    _check_alphabet(alphabet, base)
    n = number.cast(_BIG)
    digits = F.lpad(n.cast("string"), _BIG_DIGITS, "0")
    high = F.substring(digits, 1, _BIG_DIGITS - _LOW_DIGITS).cast(_HALF)
    low = F.substring(digits, _BIG_DIGITS - _LOW_DIGITS + 1, _LOW_DIGITS).cast(_HALF)
    steps = F.sequence(F.lit(1), F.lit(int(_BIG_DIGITS * math.log(10) / math.log(base)) + 1))
    start = F.struct(high.alias("high"), low.alias("low"), F.lit("").alias("text"))

    def whole(value: Column) -> Column:
        return ((value - value % base) / base).cast(_HALF)

    def step(acc: Column, _: Column) -> Column:
        carried = ((acc["high"] % base) * F.lit(10**_LOW_DIGITS).cast("decimal(19,0)") + acc["low"]).cast(_HALF)
        digit = F.substring(F.lit(alphabet), (carried % base).cast("int") + 1, 1)
        return F.when(
            (acc["high"] > 0) | (acc["low"] > 0),
            F.struct(whole(acc["high"]).alias("high"), whole(carried).alias("low"), F.concat(digit, acc["text"]).alias("text")),
        ).otherwise(acc)

    return F.when(n >= 0, F.aggregate(steps, start, step)["text"])


def convert_radix(
    code: Column,
    alphabet: str = DEFAULT_ALPHABET,
    from_base: int = 36,
    to_base: int = 10,
    drop_prefix: bool = True,
) -> Column:
    """Re-base a code column; the first character is dropped when ``drop_prefix``.

    Zero or an empty payload gives ``''`` as in positional notation without
    leading zeros.
    """
    _check_alphabet(alphabet, from_base, to_base)
    payload = F.substring(code, 2, 1 << 30) if drop_prefix else code
    value = decode_number(payload, alphabet, from_base)
    if to_base == 10 and alphabet[:10] == "0123456789":
        return F.when(value > 0, value.cast("string")).otherwise(F.when(value.isNotNull(), F.lit("")))
    return encode_number(value, alphabet, to_base)


def tag_prefix_digit(tag: Column) -> Column:
    first = F.substring(tag, 1, 1)
    expr = F.when(first == F.lit("L"), F.lit(TAG_PREFIXES["L"]))
    expr = expr.when(first == F.lit("P"), F.lit(TAG_PREFIXES["P"]))
    return expr.otherwise(F.lit("0"))


def tag_node_key(tag: Column, alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Node key text of a tag; NULL for an empty tag or a payload worth 0.

    The number is padded to at least 20 digits and never truncated, so long
    payloads keep every digit.
    """
    number = decode_number(F.substring(tag, 2, 1 << 30), alphabet, 36)
    text = number.cast("string")
    padded = F.lpad(text, F.greatest(F.lit(NODE_NUMBER_WIDTH), F.length(text)), "0")
    return F.when((F.length(tag) > 0) & (number > 0), F.concat(tag_prefix_digit(tag), padded))


def node_tag(node_id_text: Column, alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Tag of a node key given as integer text; the inverse of :func:`tag_node_key`.

    NULL when the prefix digit is not 1 or 2, the key has fewer than 21 digits,
    or the node number is 0.
    """
    prefix = F.substring(node_id_text, 1, 1)
    letter = F.when(prefix == F.lit(TAG_PREFIXES["L"]), F.lit("L")).when(prefix == F.lit(TAG_PREFIXES["P"]), F.lit("P"))
    number = F.substring(node_id_text, 2, 1 << 30).try_cast(_BIG)
    ok = (F.length(node_id_text) >= NODE_NUMBER_WIDTH + 1) & (number > 0) & letter.isNotNull()
    return F.when(ok, F.concat(letter, encode_number(number, alphabet, 36)))
