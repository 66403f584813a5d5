"""Reconcile the network inventory with billing data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions import tax_ids
from fibrescout.operators.grouping import union_by_name
from fibrescout.operators.joins import skew_join
from fibrescout.plans.inventory import (
    ADDRESS_COLUMN,
    LINE_COLUMN,
    UNIT_COLUMN,
    deduplicate_ports,
)
from fibrescout.plans.registry import get_company_sites
from fibrescout.plans.subscriptions import get_active_subscriptions
from fibrescout.vocabulary import SITE_KEY


def reconcile_lines(inventory: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Classify each line as ``matched``, ``unbilled``, ``closed`` (still on a port) or ``no_port`` (billed only)."""
    inventory_lines = inventory.selectExpr("osp_areatel AS line", "true AS on_port")
    billing_lines = subscriptions.selectExpr(
        "service_id AS line", "valid_ind <=> 1 AS valid"
    )
    status = (
        F.when(F.col("inventory_rows") == 0, "no_port")
        .when(F.col("valid_rows") > 0, "matched")
        .when(F.col("other_rows") > 0, "closed")
        .otherwise("unbilled")
    )
    return (
        union_by_name([inventory_lines, billing_lines])
        .filter("line <> ''")
        .groupBy("line")
        .agg(
            F.count("on_port").alias("inventory_rows"),
            F.count_if("valid").alias("valid_rows"),
            F.count_if(~F.col("valid")).alias("other_rows"),
        )
        .filter("inventory_rows > 0 OR valid_rows > 0")
        .withColumn("status", status)
    )


def find_holder_mismatches(
    ports: DataFrame, registry: DataFrame, subscriptions: DataFrame
) -> DataFrame:
    """Find lines at company sites whose holder is not registered at that site."""
    lines = (
        deduplicate_ports(ports.filter(F.col(LINE_COLUMN) != ""))
        .select(LINE_COLUMN, ADDRESS_COLUMN, UNIT_COLUMN)
        .toDF("line", *SITE_KEY)
    )
    holders = (
        get_active_subscriptions(subscriptions)
        .select(
            F.col("service_id").alias("line"),
            tax_ids.join_form("rut_contratado").alias("holder_rut"),
        )
        .dropna()
        .distinct()
    )
    company_sites = get_company_sites(registry).withColumnRenamed("rut", "holder_rut")
    companies_per_site = company_sites.groupBy(*SITE_KEY).agg(
        F.count("*").alias("site_companies")
    )
    sites_per_holder = company_sites.groupBy("holder_rut").agg(
        F.count("*").alias("holder_sites")
    )

    lines_with_holders = skew_join(
        skew_join(lines, companies_per_site, SITE_KEY), holders, ["line"]
    )
    mismatches = skew_join(
        lines_with_holders, company_sites, ["holder_rut", *SITE_KEY], "left_anti"
    )
    return (
        skew_join(mismatches, sites_per_holder, ["holder_rut"], "left")
        .fillna({"holder_sites": 0})
        .select("line", "holder_rut", *SITE_KEY, "site_companies", "holder_sites")
    )
