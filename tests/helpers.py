"""Small table builders for tests; every row here is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from pricepanel.sources import schemas

T0 = dt.datetime(2025, 1, 10, 12, 0, 0)


def d(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


def observations(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Observation rows from partial dicts; unspecified columns get plain defaults."""
    defaults = dict(
        grain="W", period_id=202501, shop_id="S1", item_id=1, record_type="VOLUMETRIC", signature=10,
        code_group="G1", code_ref="C1", code_group_match="G1", code_suffix=None, conv_factor=None,
        modified_flag=0, slot1=None, slot2=None, slot3=None, slot4=None, slot5=None, received_at=T0,
    )
    out = []
    for r in rows:
        full = {**defaults, **r}
        for k in ("conv_factor", "slot1", "slot2", "slot3", "slot4", "slot5"):
            full[k] = d(full[k])
        out.append(tuple(full[c] for c in schemas.OBSERVATION_COLUMNS))
    return spark.createDataFrame(out, schemas.OBSERVATIONS)


def table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    schema = schemas.TABLES[name]
    fixed = []
    for r in rows:
        fixed.append(
            tuple(
                d(v) if isinstance(f.dataType, type(schemas.DEC_MEASURE)) and v is not None and not isinstance(v, Decimal) else v
                for v, f in zip(r, schema.fields)
            )
        )
    return spark.createDataFrame(fixed, schema)
