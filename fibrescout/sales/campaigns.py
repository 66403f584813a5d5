"""Campaign call lists and control groups. ``prospects`` has one row per target company and fibre site."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.rules import free_month_flag
from fibrescout.operators.grouping import top_per_group
from fibrescout.operators.joins import skew_join
from fibrescout.operators.sampling import mark_stratified_sample
from fibrescout.plans.companies import (
    get_account_executives,
    get_max_holdings,
    clean_product_count,
    select_holdings,
    select_legal_names,
    select_sales_staff,
)
from fibrescout.plans.rivals import aggregate_rivals_by_address
from fibrescout.storage import materialize
from fibrescout.vocabulary import (
    AVAILABLE,
    FREE_MONTH_RIVALS,
    PRODUCT_COLUMNS,
    SITE_KEY,
)


def _filter_connectable(prospects: DataFrame) -> DataFrame:
    return prospects.filter(F.col("estado_fibra") == AVAILABLE)


def _get_min_per_company(df: DataFrame, column_name: str) -> DataFrame:
    return (
        df.filter(F.col(column_name) != "")
        .groupBy("rut")
        .agg(F.min(column_name).alias(column_name))
    )


def build_free_month_call_list(
    prospects: DataFrame,
    rivals: DataFrame,
    legal_names: DataFrame,
    portfolio: DataFrame,
    targeted_rivals: Sequence[str] = FREE_MONTH_RIVALS,
) -> DataFrame:
    """Return one row per company with a connectable site where a targeted rival is present."""
    eligible_addresses = aggregate_rivals_by_address(rivals).filter(
        free_month_flag(targeted_rivals) == 1
    )
    rival_site_counts = {f"{rival}_sites": F.sum(rival) for rival in targeted_rivals}
    companies = (
        skew_join(_filter_connectable(prospects), eligible_addresses, ["address_id"])
        .groupBy("rut")
        .agg(
            F.min("segmento").alias("segmento"),
            F.count("*").alias("sites"),
            *(site_count.alias(name) for name, site_count in rival_site_counts.items()),
        )
    )
    return (
        companies.join(
            _get_min_per_company(select_legal_names(legal_names), "razon_social"),
            "rut",
            "left",
        )
        .join(
            _get_min_per_company(select_sales_staff(portfolio), "ejecutivo"),
            "rut",
            "left",
        )
        .select(
            "rut", "segmento", "razon_social", "ejecutivo", "sites", *rival_site_counts
        )
    )


def find_copper_leads(prospects: DataFrame, holdings: DataFrame) -> DataFrame:
    """Find connectable copper customers without fibre, selecting the site with the most free capacity for each."""
    max_capacity_site = F.min(F.struct(-F.col("vacancia"), *SITE_KEY))
    companies = (
        _filter_connectable(prospects)
        .groupBy("rut")
        .agg(
            F.min("segmento").alias("segmento"),
            F.count("*").alias("available_sites"),
            max_capacity_site.alias("best"),
        )
    )
    copper_customers = get_max_holdings(holdings).filter("adsl > 0 AND fo = 0")
    return companies.join(copper_customers, "rut").select(
        "rut",
        "segmento",
        "adsl",
        "stb",
        "available_sites",
        "best.address_id",
        "best.unit_id",
    )


def get_top_leads(
    prospects: DataFrame, portfolio: DataFrame, holdings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each executive's ``top_n`` companies, ranked by connectable site count and then by product count."""
    total_products = sum(
        clean_product_count(product).cast("bigint") for product in PRODUCT_COLUMNS
    )
    leads = (
        _filter_connectable(prospects)
        .groupBy("rut")
        .agg(F.count("*").alias("available_sites"))
        .join(
            select_holdings(holdings)
            .groupBy("rut")
            .agg(F.max(total_products).alias("products")),
            "rut",
            "left",
        )
        .fillna({"products": 0})
    )
    accounts = skew_join(get_account_executives(portfolio), leads, ["rut"])
    sort_order = [F.desc("available_sites"), F.desc("products"), "rut"]
    ranked = top_per_group(accounts, ["ejecutivo"], sort_order, top_n, "lead_rank")
    return ranked.select("ejecutivo", "lead_rank", "rut", "available_sites", "products")


def assign_control_group(
    prospects: DataFrame, fraction: Fraction = Fraction(1, 10), seed: int = 42
) -> DataFrame:
    """Return one row per company; ``is_control`` flags a reproducible random ``fraction`` of each segment."""
    companies = prospects.groupBy("rut", "segmento").agg(F.count("*").alias("sites"))
    return mark_stratified_sample(
        materialize(companies, "prospects"),
        "segmento",
        "rut",
        fraction,
        seed,
        "is_control",
    )
