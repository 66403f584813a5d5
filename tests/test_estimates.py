"""Tests that sketches and samples stay within their error bounds relative to exact counts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from fibrescout.network.market_size import estimate_companies, store_district_sketches
from fibrescout.plans.queries import prospect_sites
from fibrescout.quality.profile import KEY_COLUMNS, find_frequent_keys
from fibrescout.quality.queries import approx_dominant_keys
from fibrescout.sales.products import compute_holding_benchmarks
from fibrescout.sales.queries import campaign_control_sample
from fibrescout.sources.definitions import HOLDINGS, REGISTRY, SEGMENTS
from fibrescout.sources.tables import TableSources
from tests.support import collect_multiset, data_dir, create_source_df


def test_merged_district_sketches_approximate_distinct_company_counts(spark, tmp_path):
    rng = random.Random(1)
    sketch_dir = f"{tmp_path}/sketches"
    districts = [("north", "a"), ("north", None), ("south", "a"), (None, None)]
    rows = [
        (rng.choice(["", "0"]) + str(rng.randrange(30_000)), *rng.choice(districts))
        for _ in range(60_000)
    ]
    rows += [("7", "south", "hamlet"), (None, "south", "nobody")]
    store_district_sketches(
        create_source_df(
            spark, REGISTRY, "rut_cliente nombre_region nombre_comuna", *rows
        ),
        sketch_dir,
    )

    companies_by_group = defaultdict(set)
    for tax_id, region, district in rows[:-1]:
        for group in ((0, None, None), (1, region, None), (2, region, district)):
            companies_by_group[group].add(int(tax_id))
    estimates = {
        tuple(row[:3]): row.companies
        for row in estimate_companies(spark.read.parquet(sketch_dir)).collect()
    }
    assert estimates == {
        group: pytest.approx(len(companies), rel=0.03)
        for group, companies in companies_by_group.items()
    }


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(2)
    segment_sizes = {
        f"class of {size}": size for size in (1, 2, 3, 10, 11, 100, 199, 30_000)
    }
    counts_by_segment = {
        segment: [rng.randrange(1, 50_000) for _ in range(size)]
        for segment, size in segment_sizes.items()
    }
    companies = [
        (segment, count)
        for segment, counts in counts_by_segment.items()
        for count in counts
    ]
    segments = [
        (f"{tax_id:010}", segment) for tax_id, (segment, _) in enumerate(companies)
    ]
    holdings = [(str(tax_id), count, -1) for tax_id, (_, count) in enumerate(companies)]
    benchmarks = compute_holding_benchmarks(
        create_source_df(
            spark,
            SEGMENTS,
            "rut10 segmento_propuesto",
            *segments,
            segments[0],
            ("0" * 10, None),
        ),
        create_source_df(
            spark,
            HOLDINGS,
            "rut_cliente pq_baf pq_tv",
            *holdings,
            ("00", 0, None),
            (None, 5, 5),
        ),
    ).collect()

    assert {(row.segmento, row.product): row.companies for row in benchmarks} == {
        (segment, "adsl"): size for segment, size in segment_sizes.items()
    }
    for row in benchmarks:
        counts = counts_by_segment[row.segmento]
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in counts
            assert sum(count < estimate for count in counts) <= (
                quantile + 0.001
            ) * len(counts)
            assert sum(count <= estimate for count in counts) >= (
                quantile - 0.001
            ) * len(counts)


def assert_frequent_keys(result_df, tables) -> None:
    estimates = {tuple(row[:3]): row.row_count for row in result_df.collect()}
    for source, df in tables.items():
        for column in KEY_COLUMNS[source]:
            exact_counts = Counter(df.select(column).toArrow()[column].to_pylist())
            total = exact_counts.total()
            for value, count in exact_counts.items():
                estimate = estimates.pop((source.name, column, value), None)
                if estimate is None:
                    assert count < 0.01 * total
                else:
                    assert count >= 0.005 * total
                    assert abs(estimate - count) <= 0.002 * total
    assert not estimates


def test_frequent_keys_in_high_cardinality_data(spark):
    registry_df = spark.range(200_000, numPartitions=6).selectExpr(
        "CASE id % 100 WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN 'null' ELSE string(id) END AS rut_cliente",
        "CASE WHEN id % 201 = 0 THEN 'too rare' ELSE string(id % 99) END AS id_direccion",
    )
    assert_frequent_keys(
        find_frequent_keys({REGISTRY: registry_df}), {REGISTRY: registry_df}
    )


def test_frequent_keys_in_all_null_column(spark):
    registry_df = create_source_df(spark, REGISTRY, "rut_cliente", ("1",), ("2",))
    assert_frequent_keys(
        find_frequent_keys({REGISTRY: registry_df}), {REGISTRY: registry_df}
    )


def test_frequent_keys_in_shared_dataset(spark):
    input_dir = data_dir("sf0.1")
    assert_frequent_keys(
        approx_dominant_keys(spark, input_dir),
        TableSources(spark, input_dir).tables(*KEY_COLUMNS),
    )


def test_control_group_is_ten_percent_of_each_segment(spark, messy_dir):
    companies = campaign_control_sample(spark, messy_dir).collect()
    site_counts = collect_multiset(prospect_sites(spark, messy_dir), "rut segmento")
    assert {(row.rut, row.segmento): row.sites for row in companies} == site_counts
    segment_sizes = Counter(row.segmento for row in companies)
    control_sizes = Counter(row.segmento for row in companies if row.is_control)
    assert control_sizes == {
        segment: math.ceil(size / 10) for segment, size in segment_sizes.items()
    }
