"""Prospects missing from or mislabelled in the published table, used to prioritize data fixes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.tax_ids import has_valid_check_digit, normalize_rut
from fibrescout.functions.text import fold_spelling
from fibrescout.operators.grouping import union_by_name
from fibrescout.operators.joins import skew_join
from fibrescout.plans.companies import get_target_companies
from fibrescout.plans.inventory import LINE_COLUMN, deduplicate_ports, parse_ports
from fibrescout.plans.registry import with_registry_keys
from fibrescout.plans.sites import compute_site_states
from fibrescout.quality.row_flow import count_published_rows
from fibrescout.sources.base import Inputs
from fibrescout.vocabulary import SITE_KEY, TARGET_SEGMENTS

_COMBINING_TILDE = "\N{COMBINING TILDE}"


def compare_corrections(inputs: Inputs, process_date: date) -> DataFrame:
    """Measure the impact of the two corrections on the prospect table, per district.

    ``mislabelled_rows`` are vacant but published as occupied, ``regained_rows`` are currently lost to site key
    collisions, and ``available_rows`` could be connected immediately. Neither version of the table is built:
    the deduplicated ports of both versions are unioned and their output row counts are computed together.
    """
    ports = parse_ports(inputs.inventory)
    deduplicated_ports = union_by_name(
        deduplicate_ports(ports, exact_site_key=corrected).withColumn(
            "corrected", F.lit(corrected)
        )
        for corrected in (False, True)
    ).withColumns(
        {"vacant": F.col(LINE_COLUMN) == "", "has_room": F.col("vacancia") > 0}
    )
    row_counts = count_published_rows(
        deduplicated_ports,
        inputs,
        process_date,
        "comuna",
        "corrected",
        "vacant",
        "has_room",
    )
    metric_weights = {
        "published_rows": "int(NOT corrected)",
        "mislabelled_rows": "int(NOT corrected AND vacant)",
        "regained_rows": "if(corrected, 1, -1)",
        "available_rows": "if(corrected AND vacant AND has_room, 1, 0)",
    }
    totals = (
        F.expr(f"sum(footprint_rows * {weight}) AS {name}")
        for name, weight in metric_weights.items()
    )
    return row_counts.filter("footprint_rows > 0").groupBy("comuna").agg(*totals)


def find_formatting_misses(
    inventory: DataFrame, registry: DataFrame, segments: DataFrame
) -> DataFrame:
    """Find target companies at fibre sites that are missed only because of tax id or segment formatting.

    Only tax ids with a valid check digit are included, so normalization cannot match the wrong company.
    """
    normalized_segment = fold_spelling(
        F.replace("segmento_propuesto", F.lit(_COMBINING_TILDE))
    )
    canonical_segment = F.coalesce(
        *(
            F.when(normalized_segment == fold_spelling(F.lit(target)), target)
            for target in TARGET_SEGMENTS
        )
    )
    cleaned_segments = segments.withColumns(
        {"rut10": normalize_rut("rut10"), "segmento_propuesto": canonical_segment}
    )

    current_targets = get_target_companies(segments).selectExpr("rut", "true AS found")
    unmatched = (
        skew_join(with_registry_keys(registry), current_targets, ["rut"], "left")
        .withColumn("rut", normalize_rut("rut_cliente"))
        .groupBy("rut", *SITE_KEY)
        .agg(F.count("found").alias("found"))
        .filter("found = 0")
    )
    prospects = skew_join(
        skew_join(unmatched, get_target_companies(cleaned_segments), ["rut"]),
        compute_site_states(inventory),
        SITE_KEY,
    )
    return prospects.filter(has_valid_check_digit("rut")).select(
        "rut", *SITE_KEY, "segmento", "estado_fibra"
    )
