"""Named sales queries over a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fibrescout.plans.companies import get_target_companies
from fibrescout.plans.sites import find_prospects, compute_site_states, get_target_sites
from fibrescout.sales.accounts import find_referral_routes, cluster_companies_by_site
from fibrescout.sales.campaigns import (
    assign_control_group,
    find_copper_leads,
    build_free_month_call_list,
    get_top_leads,
)
from fibrescout.sales.hierarchy import rollup_sales_hierarchy, suggest_executives
from fibrescout.sales.outcomes import (
    attribute_sales,
    compute_campaign_uplift,
    compute_yield_by_attempt,
)
from fibrescout.sales.products import mine_association_rules, compute_holding_benchmarks
from fibrescout.sales.timing import find_disconnected_site_leads, find_pre_release_leads
from fibrescout.sources.definitions import (
    CAMPAIGN_MEMBERS,
    HOLDINGS,
    INVENTORY,
    LEGAL_NAMES,
    PORTFOLIO,
    PROJECTS,
    REGISTRY,
    RIVALS,
    SALES_CALLS,
    SEGMENTS,
    SUBSCRIPTIONS,
    Source,
)
from fibrescout.sources.tables import open_sources
from fibrescout.vocabulary import REPORT_DATE


def _load_prospects_and_sources(
    spark: SparkSession, data_dir: str, process_date: date, *others: Source
) -> list[DataFrame]:
    """Return the prospects, followed by the current rows of each source in ``others``."""
    inventory, registry, segments, *other_dfs = open_sources(spark, data_dir).current(
        process_date, INVENTORY, REGISTRY, SEGMENTS, *others
    )
    return [find_prospects(inventory, registry, segments), *other_dfs]


def free_month_campaign(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Build the free-month offer's call list: companies with an available site that a competitor also covers."""
    return build_free_month_call_list(
        *_load_prospects_and_sources(
            spark, data_dir, process_date, RIVALS, LEGAL_NAMES, PORTFOLIO
        )
    )


def copper_migration_leads(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find copper broadband customers who can migrate to fibre now."""
    return find_copper_leads(
        *_load_prospects_and_sources(spark, data_dir, process_date, HOLDINGS)
    )


def top_leads_per_executive(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Return the top ten leads for each account executive."""
    return get_top_leads(
        *_load_prospects_and_sources(spark, data_dir, process_date, PORTFOLIO, HOLDINGS)
    )


def campaign_control_sample(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE, seed: int = 42
) -> DataFrame:
    """Hold out a reproducible 10% of each segment's prospects as a campaign control group."""
    return assign_control_group(
        *_load_prospects_and_sources(spark, data_dir, process_date), seed=seed
    )


def sales_hierarchy_rollup(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Count distinct prospect companies and sites at every level of the sales hierarchy."""
    return rollup_sales_hierarchy(
        *_load_prospects_and_sources(spark, data_dir, process_date, PORTFOLIO)
    )


def company_site_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies linked by shared sites, so that related accounts can be handled together."""
    return cluster_companies_by_site(open_sources(spark, data_dir).table(REGISTRY))


def referral_distance(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find each company's nearest fibre customer in the shared-site graph, as a potential referrer."""
    return find_referral_routes(
        *open_sources(spark, data_dir).current(process_date, REGISTRY, HOLDINGS)
    )


def approx_holdings_quantiles(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Compute approximate quantiles of product counts for each segment."""
    return compute_holding_benchmarks(
        *open_sources(spark, data_dir).current(process_date, SEGMENTS, HOLDINGS)
    )


def cross_sell_rules(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Mine association rules from product holdings to find cross-sell opportunities."""
    return mine_association_rules(
        open_sources(spark, data_dir).current_rows(HOLDINGS, process_date)
    )


def unassigned_prospect_routing(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Route each unassigned prospect to the executive with the strongest presence in its districts."""
    return suggest_executives(
        *_load_prospects_and_sources(spark, data_dir, process_date, PORTFOLIO)
    )


def presale_leads(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find target companies whose rollout project is due for release within the next 90 days."""
    inventory, registry, segments, projects = open_sources(spark, data_dir).current(
        process_date, INVENTORY, REGISTRY, SEGMENTS, PROJECTS
    )
    return find_pre_release_leads(
        compute_site_states(inventory),
        get_target_sites(registry, segments),
        projects,
        process_date,
    )


def win_back_leads(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Find target companies at sites that previously had a line and can be reconnected."""
    store = open_sources(spark, data_dir)
    target_sites = get_target_sites(*store.current(process_date, REGISTRY, SEGMENTS))
    return find_disconnected_site_leads(store.table(INVENTORY), target_sites)


def campaign_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion uplift of each campaign's called companies over its control group."""
    tables = open_sources(spark, data_dir).tables(
        CAMPAIGN_MEMBERS, SALES_CALLS, SUBSCRIPTIONS
    )
    return compute_campaign_uplift(*tables.values())


def sale_attribution(
    spark: SparkSession, data_dir: str, max_days: int = 60
) -> DataFrame:
    """Attribute each newly billed line to its holder's last sales call with a positive outcome."""
    return attribute_sales(
        *open_sources(spark, data_dir).tables(SUBSCRIPTIONS, SALES_CALLS).values(),
        max_days
    )


def call_attempt_yield(
    spark: SparkSession, data_dir: str, process_date: date = REPORT_DATE
) -> DataFrame:
    """Compute contact and conversion rates by call attempt, numbering the attempts per company."""
    store = open_sources(spark, data_dir)
    subscriptions, calls = store.tables(SUBSCRIPTIONS, SALES_CALLS).values()
    companies = get_target_companies(store.current_rows(SEGMENTS, process_date))
    return compute_yield_by_attempt(
        calls, attribute_sales(subscriptions, calls), companies
    )
