"""Prospect rollups over the sales hierarchy and account executive suggestions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.functions.site_keys import pack_site
from fibrescout.functions.text import fold_spelling
from fibrescout.operators.grouping import compare_counts, first_per_group, union_by_name
from fibrescout.operators.joins import lookup_join, skew_join
from fibrescout.plans.companies import get_account_executives, select_sales_staff
from fibrescout.storage import materialize
from fibrescout.vocabulary import AVAILABLE, SALES_LEVELS, SHARED_DESKS

# A company is a chain if its site and branch counts both exceed this. For others, their join size is linear in input rows.
_CHAIN_FROM = 16


def rollup_sales_hierarchy(prospects: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Count distinct companies and sites at every level of the sales hierarchy, down to the executives.

    A company or site in two branches counts once in each and once in their common ancestors. Unassigned
    companies are grouped under null names.

    A chain can have many sites and many hierarchy branches, so they are never joined directly to avoid fan-out.
    Sites with the same set of chains are pre-aggregated, and the counts are joined to the branches of those
    chains. Non-chain companies add a site only to branches not already covered by that site's chains.
    """
    site_key = pack_site(F.col("address_id"), F.col("unit_id")).alias("site")
    available_flag = (
        F.col("estado_fibra").eqNullSafe(AVAILABLE).cast("int").alias("available_sites")
    )
    company_sites = materialize(
        prospects.select("rut", site_key, available_flag), "tenancies"
    )
    branches = materialize(
        _explode_branches(company_sites.select("rut").distinct(), portfolio), "branches"
    )

    counts_per_company = compare_counts(["rut"], sites=company_sites, branches=branches)
    chains = counts_per_company.filter(
        F.least("sites", "branches") > _CHAIN_FROM
    ).select("rut")
    chain_sites = materialize(
        _group_chains_by_site(skew_join(company_sites, chains, ["rut"], "left_semi")),
        "chain-sites",
    )
    chain_set_counts = chain_sites.groupBy("mix", "chains").agg(
        F.count("*").alias("sites"), F.sum("available_sites").alias("available_sites")
    )
    chain_set_members = chain_set_counts.withColumn("rut", F.explode("chains")).drop(
        "chains"
    )
    by_chain_set = (
        skew_join(chain_set_members.hint("merge"), branches, ["rut"])
        .drop("rut")
        .distinct()
    )

    non_chain_sites = skew_join(company_sites, chains, ["rut"], "left_anti")
    site_branches = skew_join(
        skew_join(non_chain_sites, chain_sites.select("site", "mix"), ["site"], "left"),
        branches,
        ["rut"],
    )
    uncounted_sites = skew_join(
        site_branches,
        by_chain_set.select("mix", "branch"),
        ["branch", "mix"],
        "left_anti",
    )
    by_site = uncounted_sites.selectExpr(
        "branch", "site", "1 AS sites", "available_sites"
    ).distinct()

    count_cols = ("companies", "sites", "available_sites")
    level_cols = (
        F.get("branch", position).alias(level)
        for position, level in enumerate(SALES_LEVELS)
    )
    partial_counts = union_by_name(
        [branches.withColumn("companies", F.lit(1)), by_chain_set, by_site]
    )
    totals = partial_counts.groupBy("branch").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    return totals.select(F.size("branch").alias("depth"), *level_cols, *count_cols)


def _group_chains_by_site(company_sites: DataFrame) -> DataFrame:
    """Collect each site's ``chains`` into a sorted array and add the hash of that array as ``mix``."""
    chains_per_site = company_sites.groupBy("site", "available_sites").agg(
        F.sort_array(F.collect_set("rut")).alias("chains")
    )
    return chains_per_site.withColumn("mix", F.unhex(F.sha2(F.to_json("chains"), 256)))


def _explode_branches(companies: DataFrame, portfolio: DataFrame) -> DataFrame:
    """Return one row per company and ``branch``, where a branch is any prefix of its sales hierarchy path."""
    with_staff = lookup_join(companies, select_sales_staff(portfolio).distinct(), "rut")
    exploded = with_staff.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(len(SALES_LEVELS))))
    )
    return exploded.select(
        "rut", F.slice(F.array(*SALES_LEVELS), 1, "depth").alias("branch")
    ).distinct()


def suggest_executives(
    prospects: DataFrame,
    portfolio: DataFrame,
    shared_desks: Sequence[str] = SHARED_DESKS,
) -> DataFrame:
    """For each unassigned prospect company, suggest the executive with the most accounts in one of its districts.

    ``shared_desks`` are not individual executives: they are never suggested, and a company with only a desk counts
    as unassigned. District names are normalized to unaccented uppercase, merging spelling variants. The suggestion
    is null if no executive has an account in any of the company's districts.
    """
    is_shared_desk = fold_spelling("ejecutivo").isin(
        *(fold_spelling(F.lit(desk)) for desk in shared_desks)
    )
    accounts = get_account_executives(portfolio).filter(
        F.isnotnull(fold_spelling("ejecutivo")) & ~is_shared_desk
    )
    company_districts = prospects.select(
        "rut", fold_spelling("comuna").alias("comuna")
    ).distinct()
    grouped_accounts = skew_join(company_districts, accounts, ["rut"]).groupBy(
        "comuna", "ejecutivo"
    )
    sort_order = [F.desc("district_accounts"), "ejecutivo", F.asc_nulls_last("comuna")]
    top_executives = first_per_group(
        grouped_accounts.agg(F.count("*").alias("district_accounts")),
        ["comuna"],
        sort_order,
    )

    unassigned = skew_join(
        company_districts, accounts.select("rut").distinct(), ["rut"], "left_anti"
    )
    candidates = skew_join(unassigned, top_executives, ["comuna"], "left")
    return first_per_group(candidates, ["rut"], sort_order).select(
        "rut", "comuna", "ejecutivo", "district_accounts"
    )
