"""Graph analysis of companies connected by shared sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.site_keys import pack_site
from fibrescout.functions.tax_ids import BLANK_RUT
from fibrescout.operators.graph import nearest_origins, with_components
from fibrescout.operators.joins import skew_join
from fibrescout.plans.companies import select_holdings
from fibrescout.plans.registry import get_company_sites
from fibrescout.storage import materialize


def _get_site_memberships(registry: DataFrame) -> DataFrame:
    """Return company-site edges, excluding the blank rut because it would connect unrelated companies."""
    company_sites = get_company_sites(registry).filter(F.col("rut") != BLANK_RUT)
    site_key = pack_site(F.col("address_id"), F.col("unit_id"))
    return materialize(
        company_sites.select(F.col("rut").alias("member"), site_key.alias("group")),
        "tenancies",
    )


def cluster_companies_by_site(registry: DataFrame) -> DataFrame:
    """Cluster companies into connected components by shared sites, labelling each cluster with its minimum rut."""
    labelled_edges = materialize(
        with_components(_get_site_memberships(registry)), "clusters"
    )
    companies = labelled_edges.select("member", "component").distinct()
    clusters = companies.groupBy("component").agg(
        F.min("member").alias("cluster_rut"), F.count("*").alias("cluster_companies")
    )
    site_counts = labelled_edges.groupBy("component").agg(
        F.count_distinct("group").alias("cluster_sites")
    )
    return skew_join(
        companies, clusters.join(site_counts, "component"), ["component"]
    ).select(
        F.col("member").alias("rut"),
        "cluster_rut",
        "cluster_companies",
        "cluster_sites",
    )


def find_referral_routes(registry: DataFrame, holdings: DataFrame) -> DataFrame:
    """Find each company's nearest fibre customer by shared-site hops, returning nulls if none is reachable."""
    edges = _get_site_memberships(registry)
    customers = (
        select_holdings(holdings)
        .filter("fo > 0")
        .selectExpr("rut AS member", "rut AS origin")
        .distinct()
    )
    routes = nearest_origins(skew_join(edges, customers, ["member"], "left"))
    return (
        edges.select("member")
        .distinct()
        .join(routes, "member", "left")
        .toDF("rut", "hops", "customer_rut")
    )
