"""Keys that tell texts apart where ids are missing or shared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = "text_key"
_DIGITS = 19  # of a 63-bit number


def _joined(kind: T.DataType, part: Column) -> Column:
    """``id`` followed by ``part``, a number of up to 19 digits; in the order of the ids, missing ones last."""
    if isinstance(kind, T.IntegralType):
        # A missing id counts as the first number that no id can have.
        known = F.coalesce(F.col("id").cast("decimal(19,0)"), F.lit(str(1 << 63)).cast("decimal(19,0)"))
        return (known * F.lit(str(10**_DIGITS)).cast("decimal(20,0)") + part).cast("decimal(38,0)")
    text = F.coalesce(F.concat(F.lit(" "), F.col("id").cast("string")), F.lit("\U0010ffff"))
    return F.concat(text, F.lit("\0"), F.lpad(part.cast("string"), _DIGITS, "0"))


def with_text_keys(rows: DataFrame) -> DataFrame:
    """``rows`` of ``id`` and ``text`` with a key per id and text; rows equal in both share it.

    The id itself is the key if every row has one and none has two texts.
    Otherwise the text's hash is put behind it, which keeps the order of ids.
    """
    digest = F.xxhash64("text")
    shared = rows.groupBy("id").agg(F.min(digest).alias("low"), F.max(digest).alias("high")).where("id is null or low <> high")
    if shared.isEmpty():
        return rows.withColumn(KEY, F.col("id"))
    return rows.withColumn(KEY, _joined(rows.schema["id"].dataType, digest.bitwiseAND(F.lit((1 << 63) - 1))))


def id_of(key: Column, key_type: T.DataType, id_type: T.DataType) -> Column:
    """The id in a key from :func:`with_text_keys`."""
    if key_type == id_type and not isinstance(id_type, T.StringType):
        return key
    if isinstance(id_type, T.IntegralType):
        unit = F.lit(str(10**_DIGITS)).cast("decimal(20,0)")
        return F.call_function("div", key - F.pmod(key, unit), unit).cast(id_type)
    return F.regexp_replace(key, r"(?s)^ (.*)\x00\d{19}$", "$1").cast(id_type)
