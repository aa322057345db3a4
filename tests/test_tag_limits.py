from pyspark.sql import functions as F

from pricepanel.functions.radix import node_tag, tag_node_key


def test_leading_zeros_do_not_change_a_tag(spark):
    keys = spark.createDataFrame([("L" + "0" * 30 + "M",), ("LM",)], "tag string").select(tag_node_key(F.col("tag")).alias("k")).distinct()
    assert [r.k for r in keys.collect()] == ["100000000000000000022"]


def test_every_storable_node_id_round_trips(spark):
    ids = ["1" + str(n).zfill(20) for n in (1, 35, 36, 10**20 - 1, 10**33 + 7, 10**36 + 5)] + ["2" + "9" * 37]
    rows = spark.createDataFrame([(i,) for i in ids], "node string").withColumn("tag", node_tag(F.col("node")))
    assert rows.where(F.col("node") != F.coalesce(tag_node_key(F.col("tag")), F.lit(""))).isEmpty()
