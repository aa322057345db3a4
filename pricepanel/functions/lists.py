"""Aggregate expressions that join a group's values into ordered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ordered_join(sort_keys: list[Column], text: Column, sep: str = ", ") -> Column:
    """Join ``text`` over a group after sorting by ``sort_keys`` (then by the text).

    Repeats are kept. Sorting happens on the collected values of one group,
    so use it where a group's size is bounded (markets or samples of one shop
    in one period, factors of one item).
    """
    collected = F.array_sort(F.collect_list(F.struct(*sort_keys, text.alias("_text"))))
    return F.array_join(F.transform(collected, lambda x: x["_text"]), sep)
