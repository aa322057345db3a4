"""The price-check report: shop records of selected items beside benchmarks.

For the requested items, channels and last N periods, every surviving shop
record is laid out with its prices and volumes, texts, category and
attributes, sample and market membership, benchmark price range, registered
conversion factors and market-expanded measures (49 columns), together with
the tag mapping that selected the items.

The plan is one Spark job per output. Dimensions are reduced to one row per
join key (per period and shop, per item, per item and store group) before
they meet the fact rows, and every item-level table is semi-joined to the
selected items first. Period ids, bounded by the request, become literal
filters that reach the Parquet scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.measures import MEASURE_COLUMNS, store_group
from pricepanel.operators import benchmarks, estimates, items, observations, periods, samples, tags
from pricepanel.plans.request import ReportRequest
from pricepanel.session import run_folder
from pricepanel.sources import sinks
from pricepanel.sources.catalog import PanelCatalog

REPORT_COLUMNS = (
    "period_label", "period_id", "channel", "retailer",
    "store_group", "shop_id", "area", "markets", "shop_status", "samples", "sample_weight",
    "record_type", "signature", "description_suffix",
    "code_group", "code_ref", "description",
    "supergroup_id", "supergroup_name", "module_id", "module_name",
    "tags", "item_id", "item_type", "item_name",
    "pnu", "wtu", "piece", "brand", "packaging",
    "raw_price", "fact_price", "regular_price", "mean_price", "comments",
    "code_group_match", "code_suffix", "conv_factor", "modified_flag", "sales", "fact_sales",
    "value", "stock", "purchase", "factors", "min_mean_price", "max_mean_price",
    "expanded_sales", "expanded_value",
)

ATTRIBUTE_SLOT = REPORT_COLUMNS.index("pnu")


def report_columns(attribute_names) -> tuple[str, ...]:
    """The report's columns with the request's attribute columns in place of the default five."""
    tail = REPORT_COLUMNS[ATTRIBUTE_SLOT + 5 :]
    return (*REPORT_COLUMNS[:ATTRIBUTE_SLOT], *attribute_names, *tail)


PRICE_CHECK_COLUMNS = (
    "period_id", "shop_id", "item_id", "code_ref", "record_type", "store_group",
    "fact_price", "mean_price", "min_mean_price", "max_mean_price", "expanded_sales",
)


TEXT_COLUMNS = (
    "period_label", "period_id", "channel", "retailer", "store_group", "shop_id", "area", "markets", "shop_status", "samples",
    "record_type", "signature", "description_suffix", "code_group", "code_ref", "description", "supergroup_name", "module_name",
    "tags", "item_id", "item_type", "item_name", "pnu", "wtu", "piece", "brand", "packaging", "comments", "code_group_match",
    "code_suffix", "factors",
)


@dataclass
class ReportOutputs:
    """The two outputs of a report run."""

    tag_mapping: DataFrame
    data: DataFrame


def request_mapping(catalog: PanelCatalog, request: ReportRequest) -> DataFrame:
    """Tag mapping of the request; placeholder rows in item mode."""
    if isinstance(request.tags, DataFrame):
        # Of any length: the join itself narrows the hierarchy, and nothing is collected.
        return tags.tag_mapping(catalog.hierarchy, tags.tag_table(catalog.spark, request.tags), request.hierarchy_ids, request.alphabet)
    if request.tag_mode:
        requested = tags.tag_table(catalog.spark, list(request.tags))
        keyed, keys = tags.keyed_request(catalog.spark, requested, request.alphabet)
        return tags.tag_mapping(catalog.hierarchy, keyed, request.hierarchy_ids, request.alphabet, node_keys=keys)
    return tags.item_mode_mapping(catalog.spark, request.item_ids)


def _semi(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    return df.join(keys, on, "left_semi")


def build_report(catalog: PanelCatalog, request: ReportRequest) -> ReportOutputs:
    """Plan both report outputs for ``request``.

    In tag mode the selected items are resolved and stored right away; all else
    runs when the outputs are written or read.
    """
    request.validate()
    grain = request.grain_code
    period_rows = periods.last_periods(catalog.calendar, grain, request.period_to, request.periods_back)
    ids = periods.period_ids(period_rows)
    mapping = request_mapping(catalog, request)
    if request.tag_mode:
        # Five item-level tables are filtered by the items. Stored once, their list has
        # a known size, so Spark can send it to the scans instead of shuffling them.
        path = run_folder(catalog.spark, "report_items")
        tags.item_tag_lists(mapping).write.parquet(path)
        tag_lists = catalog.spark.read.schema("item_id bigint, tags array<string>").parquet(path)
        selected = tag_lists.select("item_id")
    else:
        selected = tags.selected_items(mapping)
        tag_lists = selected.select("item_id", F.array(F.lit("-1")).alias("tags"))

    if not ids:
        # No calendar period qualifies: an empty report with the full schema.
        ids = [-1]

    extract = observations.extract_observations(
        catalog.observations,
        catalog.shops,
        catalog.descriptions,
        catalog.description_suffixes,
        grain=grain,
        period_ids=ids,
        items=selected,
        channels=request.channels,
        strict=request.strict,
    )

    # Sample profile restricted to the selected periods; one row per (period, shop).
    def in_periods(df: DataFrame) -> DataFrame:
        return df.where((F.col("grain") == F.lit(grain)) & F.col("period_id").isin(ids))

    profile = samples.sample_profile(
        in_periods(catalog.shop_markets), catalog.markets, in_periods(catalog.shop_samples), grain
    )

    products = _semi(catalog.products, selected, "item_id")
    profile_items = items.item_profile(
        products, _semi(catalog.item_attributes, selected, "item_id"), request.attributes
    )
    factors = items.conversion_factors(products)
    ranges = benchmarks.benchmark_ranges(catalog.price_benchmarks, selected)

    # One table for all that is known per item, so the records meet it once.
    item_table = profile_items.join(factors, "item_id", "left").join(tag_lists, "item_id", "inner")
    labels = F.broadcast(period_rows.where(F.col("period_id").isin(ids)))
    rows = (
        extract.join(labels, "period_id", "inner")
        .withColumn("store_group", store_group())
        .join(profile, ["period_id", "shop_id"], "left")
        .join(item_table, "item_id", "inner")
    )
    rows = benchmarks.attach_benchmarks(rows, ranges.select("item_id", "store_group", "mean_price", "min_mean_price", "max_mean_price"))
    rows = estimates.with_expansion(rows).withColumn("comments", F.lit(""))
    doubles = {c: F.col(c).cast("double") for c in ("conv_factor", *MEASURE_COLUMNS)}
    data = rows.withColumns(doubles).select(*report_columns(request.attributes.keys()))
    return ReportOutputs(tag_mapping=mapping.select(*tags.TAG_MAPPING_COLUMNS), data=data)


def price_check_rows(report_data: DataFrame) -> DataFrame:
    """The report's row set with its key figures."""
    return report_data.select(*PRICE_CHECK_COLUMNS)


@dataclass
class WrittenReport:
    tag_mapping_path: str
    data_path: str


def write_report(outputs: ReportOutputs, folder: str, fmt: str = "parquet") -> WrittenReport:
    """Write ``tag_mapping/`` and ``data/`` under ``folder``, replacing earlier output.

    The data table is partitioned by period. CSV cannot hold arrays, so the tag
    list is joined with ``', '`` there.
    """
    data = outputs.data
    if fmt == "csv":
        data = data.withColumn("tags", F.array_join("tags", ", "))
    mapping_path = sinks.write_table(outputs.tag_mapping, f"{folder}/tag_mapping", fmt=fmt)
    data_path = sinks.write_table(data, f"{folder}/data", ("period_id",), fmt=fmt)
    return WrittenReport(mapping_path, data_path)


def report_summary(report_data: DataFrame) -> DataFrame:
    """Per (period, channel) of a report: size, coverage of benchmarks and samples, prices out of range.

    A one-glance check of a report run before anyone reads its rows.
    """
    outside = (F.col("fact_price") < F.col("min_mean_price")) | (F.col("fact_price") > F.col("max_mean_price"))
    return report_data.groupBy("period_id", "channel").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("shop_id").alias("shops"),
        F.countDistinct("item_id").alias("items"),
        F.count("mean_price").alias("with_benchmark"),
        F.count_if(F.coalesce(outside, F.lit(False))).alias("outside_range"),
        F.count("sample_weight").alias("with_sample_weight"),
        F.sum("expanded_value").alias("expanded_value"),
    )
