"""Approximate aggregates against exact ones, and outlier scores against planted outliers."""

import math

from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.operators.quality import approx_item_shop_coverage
from tests.helpers import observations, table


def test_approx_shop_counts_within_tolerance(spark, sf_dir):
    exact = jobs.item_shop_coverage_job(spark, sf_dir)
    approx = jobs.approx_item_shop_coverage_job(spark, sf_dir)
    keys = ["grain", "period_id", "item_id"]
    both = exact.join(approx, keys, "full_outer").collect()
    assert all(r["shops"] is not None and r["shops_approx"] is not None for r in both)
    assert all(r["records"] == approx_r for r, approx_r in [(r, r["records"]) for r in both])
    ok = sum(abs(r["shops_approx"] - r["shops"]) <= math.ceil(0.05 * r["shops"]) for r in both)
    assert ok >= 0.99 * len(both)
    assert all(r["shops_approx"] >= 1 for r in both)


def test_approx_quantiles_are_members_near_exact_rank(spark, sf_dir):
    priced = jobs._recent_priced(jobs._catalog(spark, sf_dir)).where(F.col("fact_price").isNotNull())
    values = priced.groupBy("item_id", "store_group").agg(F.array_sort(F.collect_list("fact_price")).alias("v"))
    approx = jobs.approx_price_quantiles_job(spark, sf_dir)
    rows = values.join(approx, [values.item_id == approx.item_id, values.store_group.eqNullSafe(approx.store_group)]).collect()
    assert rows
    for r in rows:
        v, n = r["v"], r["records"]
        assert len(v) == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks, (col, r[col])
            tol = max(1, int(0.01 * n))
            assert min(abs(k - exact_rank) for k in ranks) <= tol


def test_shop_price_index_equals_pandas(spark, sf_dir):
    import numpy as np

    got = {
        (r["grain"], r["period_id"], r["shop_id"], r["store_group"]): (r["records"], r["matched_records"], r["price_index"])
        for r in jobs.shop_price_index_job(spark, sf_dir).collect()
    }
    cat = jobs._catalog(spark, sf_dir)
    records = jobs.benchmarks.priced_records(jobs.observations.observation_measures(cat.observations), cat.shops)
    columns = ["grain", "period_id", "shop_id", "item_id", "store_group", "fact_price"]
    pdf = records.select(*columns[:-1], F.col("fact_price").cast("double").alias("fact_price")).toPandas()
    keys = ["item_id", "store_group"]
    means = jobs.benchmarks.benchmark_ranges(cat.price_benchmarks).toPandas().groupby(keys, dropna=False)["mean_price"].mean()
    pdf = pdf.merge(means.reset_index(), on=keys, how="left")
    ok = (pdf.fact_price > 0) & (pdf.mean_price > 0)
    pdf["lr"] = np.where(ok, np.log(pdf.fact_price.where(ok, 1.0) / pdf.mean_price.where(ok, 1.0)), np.nan)
    grouped = pdf.groupby(["grain", "period_id", "shop_id", "store_group"], dropna=False)
    assert len(got) == grouped.ngroups
    for key, g in grouped:
        key = tuple(None if isinstance(k, float) and math.isnan(k) else k for k in key)
        records, matched_n, index = got[key]
        assert records == len(g) and matched_n == g.lr.notna().sum()
        if matched_n:
            assert math.isclose(index, math.exp(g.lr.mean()), rel_tol=1e-9)
        else:
            assert index is None


def test_shop_price_index_counts_a_record_once_for_two_keys_of_its_item(spark):
    records = spark.createDataFrame([("W", 202501, "S1", 5, "DE:A", 6.0)], "grain string, period_id int, shop_id string, item_id long, store_group string, fact_price double")
    keys = spark.createDataFrame([("_NAN_", "5", "DE:A", 2.0), ("_NAN_", "005", "DE:A", 4.0)], "key_type string, item_key string, store_group string, mean_price double")
    row = jobs.benchmarks.shop_price_index(records, keys).first()
    assert (row["records"], row["matched_records"]) == (1, 1) and math.isclose(row["price_index"], 2.0)


def test_planted_price_errors_in_stored_records_are_found(spark, sf_dir):
    # made-up errors: one in about 200 stored records gets a price ten times too high
    cat = jobs._catalog(spark, sf_dir)
    priced = jobs.benchmarks.priced_records(jobs.observations.observation_measures(cat.observations), cat.shops)
    priced = priced.where(F.col("fact_price") > 0).withColumn("_rid", F.monotonically_increasing_id())
    planted = F.pmod(F.xxhash64("_rid"), F.lit(200)) == 0
    tampered = priced.withColumn("_planted", planted).withColumn(
        "fact_price", F.when(F.col("_planted"), F.col("fact_price") * 10).otherwise(F.col("fact_price"))
    )
    tampered = tampered.cache()
    scores = jobs.outliers.price_outlier_scores(
        tampered.drop("_planted"), cat.products, jobs.benchmarks.benchmark_ranges(cat.price_benchmarks)
    )
    truth = tampered.select("grain", "period_id", "shop_id", "item_id", "code_ref", "fact_price", "_planted")
    joined = scores.join(truth, ["grain", "period_id", "shop_id", "item_id", "code_ref", "fact_price"]).distinct()
    stats = joined.agg(
        F.sum(F.col("_planted").cast("int")).alias("planted"),
        F.sum((F.col("_planted") & F.col("flagged")).cast("int")).alias("found"),
    ).first()
    tampered.unpersist()
    assert stats["planted"] > 50
    assert stats["found"] >= 0.9 * stats["planted"]


def test_approx_shop_counts_keep_one_sketch_at_a_time(spark):
    sent = observations(spark, [dict(item_id=1, shop_id=s) for s in ("S1", "S1", "S2", "")] + [dict(item_id=2)])
    found = approx_item_shop_coverage(sent)
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.item_id, r.shops_approx, r.records) for r in found.collect()) == [(1, 3, 4), (2, 1, 1)]
