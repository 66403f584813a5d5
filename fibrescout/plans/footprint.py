"""Build the prospect table, or *footprint*: target companies at fibre sites, with company and site attributes."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fibrescout.functions.rules import weeks_since
from fibrescout.operators.joins import skew_join
from fibrescout.plans.companies import build_company_profiles, filter_target_segments
from fibrescout.plans.enrichment import enrich_ports
from fibrescout.plans.inventory import (
    ADDRESS_COLUMN,
    UNIT_COLUMN,
    rename_to_port_site_key,
    deduplicate_ports,
    parse_ports,
)
from fibrescout.plans.registry import get_company_sites
from fibrescout.plans.schema import FOOTPRINT_SCHEMA, with_reserved_products
from fibrescout.sources.base import Inputs
from fibrescout.vocabulary import FREE_MONTH_RIVALS, RESERVED_PRODUCTS, TARGET_SEGMENTS

# A prospect is a company at a site. This key is not unique in the table.
PROSPECT_KEY = ["rut", ADDRESS_COLUMN, UNIT_COLUMN]


@dataclass(frozen=True)
class FootprintOptions:
    """Options for building the prospect table. The defaults produce the output downstream consumers expect.

    Attributes:
        target_segments: The company size segments to include.
        free_month_rivals: The rivals whose presence qualifies an address for the free-month offer.
        exact_site_key: Deduplicate vacant sites on the id pair instead of the concatenated ids, which can collide.
        blank_line_is_vacant: Label vacant ports by their free capacity, not as occupied.
        reserved_products: Add the reserved product columns, filled with nulls.
    """

    target_segments: tuple[str, ...] = TARGET_SEGMENTS
    free_month_rivals: tuple[str, ...] = FREE_MONTH_RIVALS
    exact_site_key: bool = False
    blank_line_is_vacant: bool = False
    reserved_products: bool = False

    @property
    def schema(self) -> StructType:
        """The output schema for these options."""
        return (
            with_reserved_products(FOOTPRINT_SCHEMA)
            if self.reserved_products
            else FOOTPRINT_SCHEMA
        )


CORRECTED_OPTIONS = FootprintOptions(exact_site_key=True, blank_line_is_vacant=True)


def join_ports_to_companies(ports: DataFrame, company_sites: DataFrame) -> DataFrame:
    """Inner-join ports to ``company_sites`` on the site key, producing one row per port and company ``rut``."""
    return skew_join(
        ports, rename_to_port_site_key(company_sites), [ADDRESS_COLUMN, UNIT_COLUMN]
    )


def build_footprint(
    inputs: Inputs, process_date: date, options: FootprintOptions = FootprintOptions()
) -> DataFrame:
    """Build the prospect table for one process date.

    Each source is scanned once. Ports are deduplicated first, since filtering earlier would change which
    duplicate is kept. Ports without a target company are dropped next, before any lookup join.
    Every join input is distinct and all of its columns are retained, so the wide result is distinct without
    another shuffle.
    """
    ports = deduplicate_ports(
        parse_ports(inputs.inventory), exact_site_key=options.exact_site_key
    )
    target_companies = filter_target_segments(
        inputs.segments, options.target_segments
    ).distinct()
    target_sites = skew_join(
        get_company_sites(inputs.registry), target_companies, ["rut"], "left_semi"
    )
    enriched = enrich_ports(
        join_ports_to_companies(ports, target_sites),
        inputs.subscriptions,
        inputs.rivals,
        inputs.projects,
        process_date,
        free_month_rivals=options.free_month_rivals,
        blank_line_is_vacant=options.blank_line_is_vacant,
    )
    profiles = build_company_profiles(
        inputs.segments,
        inputs.legal_names,
        inputs.portfolio,
        inputs.holdings,
        options.target_segments,
    )
    constant_columns = {
        "direccion_comercial": F.lit(1),
        "fecha_proceso": F.lit(process_date),
        **dict.fromkeys(RESERVED_PRODUCTS, F.lit(None).cast("int")),
    }
    return (
        skew_join(enriched, profiles, ["rut"])
        .withColumns(constant_columns)
        .select(*options.schema.names)
    )


def with_calendar_columns(prospects: DataFrame, process_date: date) -> DataFrame:
    """Recompute ``fecha_proceso`` and ``semanas_liberacion`` for the given process date."""
    process_date_col = F.lit(process_date)
    return prospects.withColumns(
        {
            "fecha_proceso": process_date_col,
            "semanas_liberacion": weeks_since("fecha_liberacion", process_date_col),
        }
    )
