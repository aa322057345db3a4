"""Declared schemas of the panel tables.

Tables are read with these schemas instead of inferring them, so a file whose
columns or types drift is rejected at load time rather than half-read.
"""

from pyspark.sql import types as T

DEC_MEASURE = T.DecimalType(18, 4)
DEC_FACTOR = T.DecimalType(10, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


OBSERVATIONS = _schema(
    ("grain", T.StringType()),
    ("period_id", T.IntegerType()),
    ("shop_id", T.StringType()),
    ("item_id", T.LongType()),
    ("record_type", T.StringType()),
    ("signature", T.LongType()),
    ("code_group", T.StringType()),
    ("code_ref", T.StringType()),
    ("code_group_match", T.StringType()),
    ("code_suffix", T.StringType()),
    ("conv_factor", DEC_FACTOR),
    ("modified_flag", T.IntegerType()),
    ("slot1", DEC_MEASURE),
    ("slot2", DEC_MEASURE),
    ("slot3", DEC_MEASURE),
    ("slot4", DEC_MEASURE),
    ("slot5", DEC_MEASURE),
    ("received_at", T.TimestampType()),
)

OBSERVATION_COLUMNS = tuple(OBSERVATIONS.fieldNames())

CALENDAR = _schema(
    ("period_id", T.IntegerType()),
    ("grain", T.StringType()),
    ("period_label", T.StringType()),
    ("first_day", T.DateType()),
    ("last_day", T.DateType()),
)

SHOPS = _schema(
    ("shop_id", T.StringType()),
    ("channel", T.StringType()),
    ("retailer", T.StringType()),
    ("shop_type", T.StringType()),
    ("country", T.StringType()),
    ("area", T.StringType()),
    ("shop_status", T.StringType()),
    ("shop_weight", DEC_FACTOR),
    ("record_layout", T.StringType()),
)

DESCRIPTIONS = _schema(
    ("signature", T.LongType()),
    ("code_ref", T.StringType()),
    ("description", T.StringType()),
)

DESCRIPTION_SUFFIXES = _schema(
    ("signature", T.LongType()),
    ("code_group", T.StringType()),
    ("code_ref", T.StringType()),
    ("valid_from", T.IntegerType()),
    ("valid_to", T.IntegerType()),
    ("description_suffix", T.StringType()),
)

SHOP_MARKETS = _schema(
    ("grain", T.StringType()),
    ("period_id", T.IntegerType()),
    ("shop_id", T.StringType()),
    ("market_id", T.StringType()),
    ("projection_id", T.IntegerType()),
)

MARKETS = _schema(
    ("market_id", T.StringType()),
    ("projection_id", T.IntegerType()),
    ("grain", T.StringType()),
    ("valid_from", T.IntegerType()),
    ("valid_to", T.IntegerType()),
    ("market_label", T.StringType()),
)

SHOP_SAMPLES = _schema(
    ("grain", T.StringType()),
    ("period_id", T.IntegerType()),
    ("shop_id", T.StringType()),
    ("sample_id", T.IntegerType()),
    ("sample_weight", DEC_FACTOR),
)

PRODUCT_CODE = T.StructType(
    [
        T.StructField("code_key", T.LongType(), True),
        T.StructField("conv_factor", DEC_FACTOR, True),
    ]
)

PRODUCTS = _schema(
    ("item_id", T.LongType()),
    ("item_type", T.StringType()),
    ("item_name", T.StringType()),
    ("module_id", T.IntegerType()),
    ("module_name", T.StringType()),
    ("supergroup_id", T.IntegerType()),
    ("supergroup_name", T.StringType()),
    ("codes", T.ArrayType(PRODUCT_CODE, True)),
)

ITEM_ATTRIBUTES = _schema(
    ("item_id", T.LongType()),
    ("attribute_id", T.IntegerType()),
    ("value_id", T.LongType()),
    ("value_text", T.StringType()),
)

PRICE_BENCHMARKS = _schema(
    ("key_type", T.StringType()),
    ("item_key", T.StringType()),
    ("store_group", T.StringType()),
    ("mean_price", DEC_MEASURE),
)

HIERARCHY = _schema(
    ("hierarchy_id", T.LongType()),
    ("node_id", T.DecimalType(38, 0)),
    ("item_id", T.LongType()),
)

TABLES: dict[str, T.StructType] = {
    "observations": OBSERVATIONS,
    "calendar": CALENDAR,
    "shops": SHOPS,
    "descriptions": DESCRIPTIONS,
    "description_suffixes": DESCRIPTION_SUFFIXES,
    "shop_markets": SHOP_MARKETS,
    "markets": MARKETS,
    "shop_samples": SHOP_SAMPLES,
    "products": PRODUCTS,
    "item_attributes": ITEM_ATTRIBUTES,
    "price_benchmarks": PRICE_BENCHMARKS,
    "hierarchy": HIERARCHY,
}
