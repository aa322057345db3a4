"""Table access for the panel jobs.

A :class:`PanelCatalog` names where each table lives and reads it with its
declared schema. Parquet is the default store; any table can be swapped for a
DataFrame from another source (JDBC, a metastore table, a stream) with
:meth:`PanelCatalog.with_table`, so the operators never care where rows come
from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricepanel.sources import schemas

GRAINS = {"W": "W", "M": "M", "weekly": "W", "monthly": "M"}

class SchemaMismatch(ValueError):
    """A stored table does not carry the columns and types it is declared with."""


def grain_code(grain: str) -> str:
    """Normalise ``weekly``/``monthly``/``W``/``M`` to the stored grain code."""
    try:
        return GRAINS[grain]
    except KeyError:
        raise ValueError(f"grain must be one of {sorted(GRAINS)}, got {grain!r}") from None


def check_schema(df: DataFrame, expected: T.StructType, name: str) -> DataFrame:
    """Fail fast when ``df`` lacks a declared column or stores it with another type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in expected.fields:
        if f.name not in actual:
            problems.append(f"missing column {f.name}")
        elif actual[f.name] != f.dataType:
            problems.append(f"{f.name} is {actual[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in expected.fields])


@dataclass
class PanelCatalog:
    """Locates the panel tables under one folder of ``<name>.parquet`` datasets."""

    spark: SparkSession
    root: str
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    # Frames read by this catalog, so a job that uses a table twice lists its files once.
    _read: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def with_table(self, name: str, df: DataFrame) -> "PanelCatalog":
        """Return a catalog that serves ``df`` for ``name`` (checked against its schema)."""
        expected = schemas.TABLES.get(name)
        if expected is not None:
            df = check_schema(df, expected, name)
        kept = {k: v for k, v in self._read.items() if k != name}
        return PanelCatalog(self.spark, self.root, {**self.overrides, name: df}, kept)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._read:
            self._read[name] = self._load(name)
        return self._read[name]

    def _load(self, name: str) -> DataFrame:
        # Read with the table's own schema and compare: a declared read would
        # silently null out a column whose stored type differs.
        return check_schema(self.spark.read.parquet(self.path(name)), schemas.TABLES[name], name)

    def grain_table(self, name: str, grain: str) -> DataFrame:
        """The weekly or monthly rows of a table that holds both grains."""
        return self.table(name).where(F.col("grain") == F.lit(grain_code(grain)))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.table(name)
        raise AttributeError(name)
