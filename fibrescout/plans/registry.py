"""Transformations for the address registry, which maps companies to sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions import tax_ids
from fibrescout.functions.parsing import read_integer
from fibrescout.vocabulary import SITE_KEY


def with_registry_keys(registry: DataFrame) -> DataFrame:
    """Add the normalized ``rut``, trim the site ids and parse them into ``address_id`` and ``unit_id``."""
    address = F.trim("id_direccion")
    unit = F.trim("id_dependencia")
    return registry.withColumns(
        {
            "rut": tax_ids.join_form("rut_cliente"),
            "id_direccion": address,
            "id_dependencia": unit,
            "address_id": read_integer(address),
            "unit_id": read_integer(unit),
        }
    )


def get_company_sites(registry: DataFrame) -> DataFrame:
    """Return distinct (``rut``, ``address_id``, ``unit_id``) rows with no nulls."""
    return with_registry_keys(registry).select("rut", *SITE_KEY).dropna().distinct()


def get_registered_sites(registry: DataFrame) -> DataFrame:
    """Return the distinct sites in the registry, with or without a tax id."""
    return with_registry_keys(registry).select(*SITE_KEY).dropna().distinct()


def build_company_site_bridge(registry: DataFrame) -> DataFrame:
    """Return one row per company and site id variant, with the tax id in join and display formats."""
    company_sites = (
        with_registry_keys(registry)
        .select("rut", "id_direccion", "id_dependencia", *SITE_KEY)
        .distinct()
    )
    return company_sites.withColumn("rutdv", tax_ids.display_form("rut"))


def count_site_id_variants(registry: DataFrame) -> DataFrame:
    """Count registry rows and distinct companies for each pair of trimmed, unparsed site ids."""
    return (
        with_registry_keys(registry)
        .groupBy("id_direccion", "id_dependencia")
        .agg(
            F.count("*").alias("registry_rows"),
            F.count_distinct("rut").alias("companies"),
        )
    )


def build_exchange_keys(registry: DataFrame) -> DataFrame:
    """Build the composite string keys that external systems use for sites, company sites and postal addresses."""
    site_key = F.concat("id_direccion", F.lit("|"), "id_dependencia")
    keys = with_registry_keys(registry).select(
        "rut",
        site_key.alias("llave2"),
        F.concat(site_key, F.lit("|"), F.trim("rut_cliente")).alias("llave"),
        F.concat(
            "nombre_calle", "numero_municipal", "numero_dependencia", "nombre_comuna"
        ).alias("concatena"),
    )
    return keys.distinct()
