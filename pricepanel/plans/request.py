"""The report request: which items, channels and periods to check."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from pricepanel.functions.radix import DEFAULT_ALPHABET
from pricepanel.operators.items import DEFAULT_ATTRIBUTES
from pricepanel.sources.catalog import grain_code


@dataclass(frozen=True)
class ReportRequest:
    """Parameters of one price-check report.

    Either ``tags`` (a list, or a DataFrame with a column ``tag``) with ``hierarchy_ids`` (tag mode) or ``item_ids`` (item
    mode; a list, or a DataFrame with a column ``item_id``) select the products. ``period_to`` and ``periods_back`` pick the last
    N calendar periods of ``grain`` ending at or before ``period_to``.
    ``strict`` makes a zero unit count raise instead of giving a NULL price.
    """

    channels: tuple[str, ...]
    grain: str
    period_to: int
    periods_back: int
    tags: tuple[str, ...] | DataFrame = ()
    hierarchy_ids: tuple[int, ...] = ()
    item_ids: tuple[int, ...] | DataFrame = ()
    attributes: Mapping[str, int] = field(default_factory=lambda: dict(DEFAULT_ATTRIBUTES))
    alphabet: str = DEFAULT_ALPHABET
    strict: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "channels", tuple(self.channels))
        if not isinstance(self.tags, DataFrame):
            object.__setattr__(self, "tags", tuple(self.tags))
        object.__setattr__(self, "hierarchy_ids", tuple(int(h) for h in self.hierarchy_ids))
        if not isinstance(self.item_ids, DataFrame):
            object.__setattr__(self, "item_ids", tuple(int(i) for i in self.item_ids))
        self.validate()

    @property
    def tag_mode(self) -> bool:
        return isinstance(self.tags, DataFrame) or bool(self.tags)

    @property
    def grain_code(self) -> str:
        return grain_code(self.grain)

    def validate(self) -> None:
        grain_code(self.grain)
        if not self.channels:
            raise ValueError("the channel list is empty")
        if self.periods_back < 1:
            raise ValueError("periods_back must be at least 1")
        by_items = isinstance(self.item_ids, DataFrame) or bool(self.item_ids)
        if self.tag_mode and by_items:
            raise ValueError("give tags or item ids, not both")
        if self.tag_mode:
            if not self.hierarchy_ids:
                raise ValueError("tag mode needs a non-empty hierarchy list")
        elif not by_items:
            raise ValueError("give a non-empty tag list or item list")
        if not self.attributes:
            raise ValueError("the attribute mapping is empty")
        if len(set(self.alphabet)) != len(self.alphabet) or len(self.alphabet) < 36:
            raise ValueError("the tag alphabet needs 36 distinct characters")
