"""Runnable jobs: each takes a Spark session and the folder of panel tables.

Every job reads the tables it needs from ``tables_dir`` (``<name>.parquet``),
plans its work with the operators and returns a DataFrame. Jobs whose purpose
is to write (ingestion, record hygiene, report outputs) write under the
session's shared folder and return the written table read back, so the
returned frame is what a consumer of the table would see.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.functions.measures import AUDIT, VOLUMETRIC, store_group
from pricepanel.functions.radix import convert_radix, tag_node_key
from pricepanel.operators import (
    benchmarks,
    calibration,
    estimates,
    gaps,
    inflation,
    items,
    observations,
    outliers,
    overview,
    periods,
    promises,
    promotions,
    quality,
    records,
    samples,
    stock,
    tags,
)
from pricepanel.plans import report
from pricepanel.plans.request import ReportRequest
from pricepanel.plans.requests import MONTHLY_ITEM_REQUEST, MONTHLY_TAG_REQUEST, WEEKLY_ITEM_REQUEST, WEEKLY_TAG_REQUEST
from pricepanel.session import output_folder, run_folder
from pricepanel.sources import ingest, jdbc, sinks
from pricepanel.sources.catalog import PanelCatalog


def _catalog(spark: SparkSession, tables_dir: str) -> PanelCatalog:
    return PanelCatalog(spark, tables_dir)


def _weekly_measures(cat: PanelCatalog) -> DataFrame:
    return observations.observation_measures(cat.observations.where(F.col("grain") == "W"))


def _weekly_profile(cat: PanelCatalog) -> DataFrame:
    return samples.sample_profile(cat.shop_markets, cat.markets, cat.shop_samples, "W")


def _weekly_expanded(cat: PanelCatalog, extra_shop_columns=()) -> DataFrame:
    return estimates.expanded_measures(
        _weekly_measures(cat), cat.shops, _weekly_profile(cat), extra_shop_columns=extra_shop_columns
    )


def _weekly_tasks(cat: PanelCatalog) -> int:
    return records.task_count(cat.observations.where(F.col("grain") == "W"))


# --- selection -------------------------------------------------------------------------------


def last_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 12 weekly periods up to 202504, newest first."""
    req = WEEKLY_TAG_REQUEST
    return periods.last_periods(_catalog(spark, tables_dir).calendar, req.grain, req.period_to, req.periods_back)


def _standard_mapping(cat: PanelCatalog) -> DataFrame:
    return report.request_mapping(cat, WEEKLY_TAG_REQUEST)


def tag_mapping_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The standard tag request resolved to hierarchy rows, written as the tag-mapping table."""
    cat = _catalog(spark, tables_dir)
    path = sinks.write_table(_standard_mapping(cat), f"{run_folder(spark, 'tag_mapping')}/tag_mapping")
    return sinks.read_table(spark, path).select(*tags.TAG_MAPPING_COLUMNS)


def selected_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct items selected by the standard tag request: the item filter of the report."""
    return tags.selected_items(_standard_mapping(_catalog(spark, tables_dir)))


def item_tag_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per selected item, the sorted tags that selected it, repeats kept, as the report's tags column."""
    return tags.item_tag_lists(_standard_mapping(_catalog(spark, tables_dir)))


def unresolved_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested tags of the standard request that select nothing, with the reason, to catch typos before a run."""
    cat = _catalog(spark, tables_dir)
    requested = tags.tag_table(spark, list(WEEKLY_TAG_REQUEST.tags))
    return tags.unresolved_tags(_standard_mapping(cat), requested)


def node_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hierarchy node with its tag and how many hierarchies and items it covers, so users can choose tags."""
    return tags.node_tags(_catalog(spark, tables_dir).hierarchy)


def duplicate_hierarchy_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hierarchy rows stored more than once; they duplicate tags in the mapping and tag lists."""
    return tags.duplicate_hierarchy_rows(_catalog(spark, tables_dir).hierarchy)


# --- shop records ----------------------------------------------------------------------------


def observation_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every known-layout record with the eight common measures (prices, sales, value, stock, purchases)."""
    return observations.observation_measures(_catalog(spark, tables_dir).observations)


def observation_descriptions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with its description and period-valid suffix, multiplied by duplicate or overlapping texts."""
    cat = _catalog(spark, tables_dir)
    return observations.observation_descriptions(cat.observations, cat.descriptions, cat.description_suffixes)


def _extract(cat: PanelCatalog, request: ReportRequest) -> DataFrame:
    period_rows = periods.last_periods(cat.calendar, request.grain, request.period_to, request.periods_back)
    selected = tags.selected_items(report.request_mapping(cat, request))
    extract = observations.extract_observations(
        cat.observations,
        cat.shops,
        cat.descriptions,
        cat.description_suffixes,
        grain=request.grain,
        period_ids=periods.period_ids(period_rows) or [-1],
        items=selected,
        channels=request.channels,
    )
    return observations.extract_as_doubles(extract)


def extract_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly request-filtered records with shop data, texts and measures."""
    return _extract(_catalog(spark, tables_dir), WEEKLY_TAG_REQUEST)


def monthly_extract_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly request-filtered records with shop data, texts and measures."""
    return _extract(_catalog(spark, tables_dir), MONTHLY_TAG_REQUEST)


def store_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark peer group of every shop: country and shop type, NULL when either is missing."""
    shops = _catalog(spark, tables_dir).shops
    return shops.select("shop_id", "channel", store_group().alias("store_group"))


def record_type_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and shops per stored record type, exposing layouts the report silently drops."""
    return quality.record_type_profile(_catalog(spark, tables_dir).observations)


def unknown_shop_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shop ids in records that match no shop exactly, with a hint whether trimming and upper-casing would."""
    cat = _catalog(spark, tables_dir)
    return quality.unknown_shop_records(cat.observations, cat.shops)


def unknown_item_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item ids in records missing from the product master, with record and shop counts."""
    cat = _catalog(spark, tables_dir)
    return items.unknown_item_records(cat.observations, cat.products)


def zero_unit_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grain, period and shop: volumetric records whose zero or missing units leave no price."""
    return quality.zero_unit_records(_catalog(spark, tables_dir).observations)


def exact_duplicate_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records stored more than once, identical in every column, with their copy count."""
    return quality.exact_duplicate_records(_catalog(spark, tables_dir).observations)


def late_arrival_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grain and period: records, records later than 28 days after the period ended, longest delay."""
    cat = _catalog(spark, tables_dir)
    return quality.late_arrival_profile(cat.observations, cat.calendar)


def panel_continuity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and grain: maximal runs of consecutive calendar periods with records."""
    cat = _catalog(spark, tables_dir)
    return quality.panel_continuity(cat.observations, periods.period_sequence(cat.calendar))


def item_shop_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grain, period and item: distinct reporting shops and records."""
    return quality.item_shop_coverage(observations.known_records(_catalog(spark, tables_dir).observations))


def approx_item_shop_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item coverage with a sketch-based distinct shop count, cheap over the full history."""
    return quality.approx_item_shop_coverage(observations.known_records(_catalog(spark, tables_dir).observations))


def price_changes_between_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shop and item code: change of the average weekly fact price against the previous calendar week."""
    cat = _catalog(spark, tables_dir)
    sequence = periods.period_sequence(cat.calendar.where(F.col("grain") == "W"))
    return quality.price_changes_between_periods(_weekly_measures(cat), sequence)


def dedupe_resent_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated records written as a table partitioned by grain and period."""
    cat = _catalog(spark, tables_dir)
    path = ingest.write_records(records.dedupe_resent_records(records.dealt_by_period(cat.observations)), f"{run_folder(spark, 'deduped')}/records")
    return ingest.read_records(spark, path)


def apply_record_corrections_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate, then merge corrections into the partitions they affect."""
    cat = _catalog(spark, tables_dir)
    folder = run_folder(spark, "corrected")
    path = ingest.write_records(records.dedupe_resent_records(records.dealt_by_period(cat.observations)), f"{folder}/records")
    ingest.merge_corrections(spark, path)
    return ingest.read_records(spark, path)


def ingest_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load records into the partitioned table, quarantining unknown periods and shops."""
    cat = _catalog(spark, tables_dir)
    folder = output_folder(spark, "ingest", tables_dir)
    result = ingest.ingest_observations(
        spark, cat.path("observations"), cat.calendar, cat.shops, f"{folder}/records", f"{folder}/quarantine"
    )
    return ingest.read_records(spark, result.records_path)


# --- samples and markets ---------------------------------------------------------------------


def market_lists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grain, period and shop: the text list of valid market memberships."""
    cat = _catalog(spark, tables_dir)
    return samples.market_lists(cat.shop_markets, cat.markets)


def sample_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly period and shop: market list, sample list and largest sample weight."""
    return _weekly_profile(_catalog(spark, tables_dir))


def monthly_sample_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monthly period and shop: market list, sample list and largest sample weight."""
    cat = _catalog(spark, tables_dir)
    return samples.sample_profile(cat.shop_markets, cat.markets, cat.shop_samples, "M")


def sample_weight_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grain, period and sample: shops, rows, weight sum and missing weights."""
    return samples.sample_weight_totals(_catalog(spark, tables_dir).shop_samples)


def market_membership_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shops whose market set differs from the one in the calendar period just before."""
    cat = _catalog(spark, tables_dir)
    return samples.market_membership_changes(cat.shop_markets, periods.period_sequence(cat.calendar))


def weight_fallbacks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly (period, shop) pairs expanded with the shop's fallback weight."""
    cat = _catalog(spark, tables_dir)
    weekly = observations.known_records(cat.observations.where(F.col("grain") == "W"))
    return estimates.weight_fallbacks(weekly, cat.shops, _weekly_profile(cat))


# --- items -----------------------------------------------------------------------------------


def item_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item with a category and a wanted attribute: category path and the five attribute columns."""
    cat = _catalog(spark, tables_dir)
    return items.item_profile(cat.products, cat.item_attributes)


def items_without_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that leave the report because they lack a category or every wanted attribute."""
    cat = _catalog(spark, tables_dir)
    return items.items_without_profile(cat.products, cat.item_attributes)


def attribute_value_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items holding several texts for one wanted attribute, and the text the report keeps."""
    return items.attribute_value_conflicts(_catalog(spark, tables_dir).item_attributes)


def conversion_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: its distinct internal conversion factors in numeric order, as text."""
    return items.conversion_factors(_catalog(spark, tables_dir).products)


def conversion_factor_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volumetric records whose conversion factor is not registered for their item."""
    cat = _catalog(spark, tables_dir)
    return items.conversion_factor_mismatch(cat.observations, cat.products)


def duplicate_description_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description keys held by more than one row, which multiply report rows."""
    return quality.duplicate_description_keys(_catalog(spark, tables_dir).descriptions)


def overlapping_suffix_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of suffix versions of one code whose validity ranges overlap."""
    return quality.overlapping_suffix_ranges(_catalog(spark, tables_dir).description_suffixes)


def overlapping_market_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of market label versions whose validity ranges overlap."""
    return quality.overlapping_market_ranges(_catalog(spark, tables_dir).markets)


# --- benchmarks ------------------------------------------------------------------------------


def benchmark_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item benchmark prices per store group with each key's lowest and highest price."""
    return benchmarks.benchmark_ranges(_catalog(spark, tables_dir).price_benchmarks)


def irregular_benchmark_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item benchmark rows whose key is not a plain number or is zero-padded."""
    return benchmarks.irregular_benchmark_keys(_catalog(spark, tables_dir).price_benchmarks)


def benchmark_match_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of a known shop beside the benchmark price for its item and store group."""
    cat = _catalog(spark, tables_dir)
    measures = observations.observation_measures(cat.observations)
    return benchmarks.benchmark_match(measures, cat.shops, cat.price_benchmarks)


def price_outside_benchmark_range_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records priced below or above their item's benchmark range."""
    return benchmarks.price_outside_benchmark_range(benchmark_match_job(spark, tables_dir))


def benchmark_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly period and store group: records and how many find a benchmark price."""
    cat = _catalog(spark, tables_dir)
    return benchmarks.benchmark_coverage(_weekly_measures(cat), cat.shops, cat.price_benchmarks)


def _recent_priced(cat: PanelCatalog) -> DataFrame:
    req = WEEKLY_TAG_REQUEST
    ids = periods.period_ids(periods.last_periods(cat.calendar, req.grain, req.period_to, req.periods_back))
    measures = observations.observation_measures(
        cat.observations.where((F.col("grain") == "W") & F.col("period_id").isin(ids or [-1]))
    )
    return benchmarks.priced_records(measures, cat.shops)


def benchmark_recompute_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean shop fact price per item and store group over the last 12 weeks to 202504."""
    return benchmarks.benchmark_recompute(_recent_priced(_catalog(spark, tables_dir)))


def approx_price_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile fact price per item and store group, last 12 weeks."""
    return benchmarks.approx_price_quantiles(_recent_priced(_catalog(spark, tables_dir)))


# --- market estimates ------------------------------------------------------------------------


def expanded_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weekly record of a known shop with its weight and market-expanded sales and value."""
    return _weekly_expanded(_catalog(spark, tables_dir))


def expanded_totals_by_channel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market estimates per weekly period and channel."""
    return estimates.expanded_totals_by_channel(_weekly_expanded(_catalog(spark, tables_dir), ("channel",)))


def expanded_totals_by_module_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market estimates per weekly period and product module."""
    cat = _catalog(spark, tables_dir)
    return estimates.expanded_totals_by_module(_weekly_expanded(cat), cat.products)


def top_items_by_expanded_value_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five items with the largest expanded value per weekly period and module."""
    cat = _catalog(spark, tables_dir)
    return estimates.top_items_by_expanded_value(_weekly_expanded(cat), cat.products)


# --- reports ---------------------------------------------------------------------------------


def _report_data(spark: SparkSession, tables_dir: str, request: ReportRequest) -> DataFrame:
    return report.build_report(_catalog(spark, tables_dir), request).data


def price_report_by_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 49-column weekly report for the standard tag request."""
    return _report_data(spark, tables_dir, WEEKLY_TAG_REQUEST)


def price_report_by_tags_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly report for the standard tag request, written as tag mapping plus data; the data read back."""
    outputs = report.build_report(_catalog(spark, tables_dir), MONTHLY_TAG_REQUEST)
    written = report.write_report(outputs, output_folder(spark, "report_monthly", tables_dir))
    return sinks.read_table(spark, written.data_path).select(*report.REPORT_COLUMNS)


def price_report_by_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 49-column weekly report for the standard item list."""
    return _report_data(spark, tables_dir, WEEKLY_ITEM_REQUEST)


def _written_price_checks(spark: SparkSession, tables_dir: str, request: ReportRequest, name: str) -> DataFrame:
    outputs = report.build_report(_catalog(spark, tables_dir), request)
    outputs.data = report.price_check_rows(outputs.data)
    written = report.write_report(outputs, output_folder(spark, name, tables_dir))
    return report.price_check_rows(sinks.read_table(spark, written.data_path))


def price_check_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key figures of the weekly tag report, written partitioned by period and read back."""
    return _written_price_checks(spark, tables_dir, WEEKLY_TAG_REQUEST, "price_checks")


def price_check_rows_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key figures of the monthly tag report, written partitioned by period and read back."""
    return _written_price_checks(spark, tables_dir, MONTHLY_TAG_REQUEST, "price_checks_monthly")


def price_check_rows_by_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key figures of the weekly item-list report, written partitioned by period and read back."""
    return _written_price_checks(spark, tables_dir, WEEKLY_ITEM_REQUEST, "price_checks_by_items")


def report_output_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both outputs of the weekly tag report; return the data table as written."""
    outputs = report.build_report(_catalog(spark, tables_dir), WEEKLY_TAG_REQUEST)
    written = report.write_report(outputs, output_folder(spark, "report", tables_dir))
    return sinks.read_table(spark, written.data_path).select(*report.REPORT_COLUMNS)


def learned_price_outlier_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlier score of every priced record of a known shop, both grains, all periods."""
    cat = _catalog(spark, tables_dir)
    priced = benchmarks.priced_records(observations.observation_measures(cat.observations), cat.shops)
    ranges = benchmarks.benchmark_ranges(cat.price_benchmarks)
    return outliers.price_outlier_scores(priced, cat.products, ranges, records.task_count(cat.observations))


def tag_node_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hierarchy node's tag decoded back to its node key: the codec's round trip on real nodes."""
    nodes = tags.node_tags(_catalog(spark, tables_dir).hierarchy).where(F.col("tag").isNotNull())
    return nodes.select("node_id", "tag", tag_node_key(F.col("tag")).alias("node_key"))


def convert_radix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hierarchy node tags re-based from base 36 to base 10 and to base 16, prefix dropped."""
    nodes = tags.node_tags(_catalog(spark, tables_dir).hierarchy).where(F.col("tag").isNotNull())
    return nodes.select(
        "node_id",
        "tag",
        convert_radix(F.col("tag"), from_base=36, to_base=10).alias("node_number"),
        convert_radix(F.col("tag"), from_base=36, to_base=16).alias("node_number_hex"),
    )


def flagged_price_review_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grain and period, the records with the highest outlier scores: the manual-check queue."""
    return outliers.review_queue(learned_price_outlier_scores_job(spark, tables_dir))


def shop_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grain, period and shop: geometric-mean price level against the store group's benchmarks."""
    cat = _catalog(spark, tables_dir)
    priced = benchmarks.priced_records(observations.observation_measures(cat.observations), cat.shops)
    return benchmarks.shop_price_index(priced, cat.price_benchmarks)


def price_report_current_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The weekly tag report over the current records: re-sent copies removed, corrections applied."""
    cat = _catalog(spark, tables_dir)
    req = WEEKLY_TAG_REQUEST
    wanted = periods.period_ids(periods.last_periods(cat.calendar, req.grain, req.period_to, req.periods_back))
    # Grain and period identify a record, so other periods can't hold copies or corrections of these.
    recent = cat.observations.where((F.col("grain") == req.grain_code) & F.col("period_id").isin(wanted or [-1]))
    current = records.apply_record_corrections(records.dedupe_resent_records(recent))
    return report.build_report(cat.with_table("observations", current), WEEKLY_TAG_REQUEST).data


def price_report_by_items_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 49-column monthly report for the standard item list."""
    return _report_data(spark, tables_dir, MONTHLY_ITEM_REQUEST)


def price_report_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly period and channel of the standard tag report: rows, coverage and prices out of range."""
    return report.report_summary(_report_data(spark, tables_dir, WEEKLY_TAG_REQUEST))


def table_promise_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every promise of the panel tables (filled columns, unique keys, no repeated rows) with its violations."""
    return promises.promise_violations(_catalog(spark, tables_dir))


def conversion_factor_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conversion factor that would bring a price back into its benchmark range, where one does."""
    cat = _catalog(spark, tables_dir)
    return benchmarks.conversion_factor_suggestions(cat.observations, cat.shops, cat.price_benchmarks, cat.products)


def unknown_item_suggestions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For items missing from the product master: the known item that other records of the same code carry."""
    cat = _catalog(spark, tables_dir)
    return items.unknown_item_suggestions(cat.observations, cat.products)


def item_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly period and item: how many shops sell it, their weighted share, and what they are worth to its module."""
    cat = _catalog(spark, tables_dir)
    return estimates.item_distribution(_weekly_expanded(cat), cat.products, _weekly_tasks(cat))


def brand_market_shares_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly period and market: each brand's share of a product module's expanded value."""
    cat = _catalog(spark, tables_dir)
    entries = samples.market_entries(cat.shop_markets, cat.markets, "W")
    return estimates.brand_market_shares(_weekly_expanded(cat), cat.products, items.item_brands(cat.item_attributes), entries, _weekly_tasks(cat))


def audit_stock_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audited stock beside what the last stock, purchases and sales lead to expect."""
    cat = _catalog(spark, tables_dir)
    audited = cat.observations.where(F.col("record_type") == AUDIT)
    current = records.apply_record_corrections(records.dedupe_resent_records(audited))
    return stock.audit_stock_reconciliation(current, periods.period_sequence(cat.calendar))


def price_check_whole_assortment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key figures of the weekly report for every product, the item list taken as a table."""
    request = replace(WEEKLY_ITEM_REQUEST, item_ids=_catalog(spark, tables_dir).products.select("item_id"))
    return _written_price_checks(spark, tables_dir, request, "price_checks_whole_assortment")


def price_report_text_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text columns of every row of the weekly tag report."""
    return _report_data(spark, tables_dir, WEEKLY_TAG_REQUEST).select(*report.TEXT_COLUMNS)


def relational_read_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item ranges that split each large table into parallel reads of similar size."""
    cat = _catalog(spark, tables_dir)
    names = ("observations", "item_attributes", "products", "hierarchy")
    return reduce(DataFrame.unionByName, [jdbc.read_ranges(cat.table(name), name) for name in names])


def promotion_effects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item and channel: depth of weekly price promotions and how much more is sold during them."""
    cat = _catalog(spark, tables_dir)
    weekly = cat.observations.where((F.col("grain") == "W") & (F.col("record_type") == VOLUMETRIC))
    return promotions.promotion_effects(records.apply_record_corrections(records.dedupe_resent_records(weekly)), cat.shops)


def tag_price_check_overview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hierarchy tag: prices of the last 12 weeks outside their benchmark range, and what they are worth."""
    cat, req = _catalog(spark, tables_dir), WEEKLY_TAG_REQUEST
    wanted = periods.period_ids(periods.last_periods(cat.calendar, req.grain, req.period_to, req.periods_back))
    recent = cat.observations.where((F.col("grain") == "W") & F.col("period_id").isin(wanted or [-1]))
    priced = benchmarks.priced_records(observations.observation_measures(recent), cat.shops)
    weighted = estimates.attach_sample_weights(priced.join(cat.shops.select("shop_id", "shop_weight"), "shop_id"), _weekly_profile(cat))
    checks = overview.item_price_checks(estimates.with_expansion(weighted), cat.price_benchmarks)
    node_tags = tags.node_tags(cat.hierarchy).where(F.col("tag").isNotNull()).select("tag")
    return overview.tag_price_check_overview(cat.hierarchy, node_tags, checks)


def calibrated_sample_weights_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly sample weights on the scale of the shops' own weights, by channel and store group at once."""
    cat = _catalog(spark, tables_dir)
    return calibration.calibrated_sample_weights(_weekly_profile(cat), cat.shops)


def module_price_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly period and module: a price index that shifts in the items sold don't distort."""
    cat = _catalog(spark, tables_dir)
    return inflation.module_price_index(_weekly_expanded(cat), cat.products)


def missing_shop_estimates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated value of sampled shops in weeks without their records."""
    cat = _catalog(spark, tables_dir)
    weekly = records.apply_record_corrections(records.dedupe_resent_records(cat.observations.where(F.col("grain") == "W")))
    measures = observations.with_measures(observations.known_records(weekly), as_double=False)
    sequence = periods.period_sequence(cat.calendar.where(F.col("grain") == "W"))
    return gaps.missing_shop_estimates(measures, cat.shops, sequence, _weekly_profile(cat), cat.products)
