"""Site and prospect datasets without the prospect table's join fan-out. Most reports build on these."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.parsing import read_integer
from fibrescout.functions.rules import port_state
from fibrescout.functions.text import null_if_empty
from fibrescout.operators.joins import skew_join
from fibrescout.plans.companies import get_target_companies
from fibrescout.plans.registry import get_company_sites
from fibrescout.vocabulary import SITE_KEY


def get_valid_ports(inventory: DataFrame) -> DataFrame:
    """Return inventory rows with parseable site ids and a non-null ``osp_areatel``.

    Adds ``address_id``, ``unit_id`` and ``line``. ``line`` is null for vacant ports.
    """
    parsed_columns = {
        "address_id": read_integer(F.col("id_direccion_xygo")),
        "unit_id": read_integer(F.col("id_dependencia_xygo")),
        "line": null_if_empty("osp_areatel"),
    }
    is_valid = (
        "osp_areatel IS NOT NULL AND address_id IS NOT NULL AND unit_id IS NOT NULL"
    )
    return inventory.withColumns(parsed_columns).filter(is_valid)


def compute_site_states(inventory: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute one state per site: occupied if any port has a line, otherwise based on maximum free capacity.

    The state does not depend on ``line_count``, so callers that drop that column avoid the extra shuffle
    for its distinct count.
    """
    free_ports = F.max("osp_eqpt_disponibles")
    equipment_id = (
        F.col("osp_eq_id")
        if "osp_eq_id" in inventory.columns
        else F.lit(None).cast("bigint")
    )
    return (
        get_valid_ports(inventory)
        .groupBy(*extra_keys, *SITE_KEY)
        .agg(
            F.count_distinct("line").alias("line_count"),
            free_ports.alias("vacancia"),
            port_state(F.count("line") > 0, free_ports).alias("estado_fibra"),
            F.min("comuna_xygo").alias("comuna"),
            F.min(read_integer(F.col("osp_idavba"))).alias("idavba"),
            F.min(equipment_id).alias("equipment_id"),
        )
    )


def get_target_sites(registry: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each target company's sites and ``segmento``, regardless of fibre coverage."""
    return skew_join(
        get_company_sites(registry), get_target_companies(segments), ["rut"]
    )


def find_prospects(
    inventory: DataFrame, registry: DataFrame, segments: DataFrame
) -> DataFrame:
    """Return one row per target company and fibre site, with the site's state."""
    prospects = skew_join(
        get_target_sites(registry, segments), compute_site_states(inventory), SITE_KEY
    )
    return prospects.select(
        "rut", *SITE_KEY, "segmento", "estado_fibra", "vacancia", "comuna"
    )
