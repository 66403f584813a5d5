"""Product holdings analysis: benchmarks for upselling and association rules for cross-selling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.operators.joins import skew_join
from fibrescout.plans.companies import get_max_holdings, select_segments
from fibrescout.vocabulary import PRODUCT_COLUMNS

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_holding_benchmarks(segments: DataFrame, holdings: DataFrame) -> DataFrame:
    """Compute the number of holders and approximate quantiles of the quantity held, per segment and product."""
    companies = skew_join(
        select_segments(segments).dropna().distinct(),
        get_max_holdings(holdings),
        ["rut"],
    )
    quantiles = F.percentile_approx(
        "held", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        companies.unpivot("segmento", list(PRODUCT_COLUMNS), "product", "held")
        .filter("held > 0")
        .groupBy("segmento", "product")
        .agg(
            F.count("*").alias("companies"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def mine_association_rules(
    holdings: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5
) -> DataFrame:
    """Mine product association rules of the form ``held`` -> ``offer``, with their confidence and lift.

    Each company's basket is encoded as a bitmask. Counting by bitmask leaves at most one row per possible
    basket regardless of the number of companies, and all rules are derived from those counts.
    """
    products = sorted(PRODUCT_COLUMNS)
    basket_mask = F.expr(
        " + ".join(
            f"if({product} > 0, {1 << bit}, 0)" for bit, product in enumerate(products)
        )
    )
    itemset_supports = (
        get_max_holdings(holdings)
        .groupBy(basket_mask.alias("basket"))
        .count()
        .withColumn(
            "items", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(products) - 1)))
        )
        .filter("items & basket = items")
        .groupBy("items")
        .agg(F.sum("count").alias("holders"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("items", "holders"))).alias(
                "holders"
            )
        )
    )
    support_counts = F.col("holders")
    antecedent = F.col("items")
    consequent = F.expr("shiftleft(1, bit)")
    total_companies = support_counts[0]
    rule_support_count = support_counts[antecedent.bitwiseOR(consequent)]
    confidence = rule_support_count / support_counts[antecedent]
    antecedent_names = F.filter(
        F.lit(products), lambda _, bit: F.getbit(antecedent, bit) == 1
    )
    return (
        itemset_supports.withColumn("items", F.explode(F.map_keys(support_counts)))
        .select("*", F.posexplode(F.lit(products)).alias("bit", "offer"))
        .filter((antecedent > 0) & (antecedent.bitwiseAND(consequent) == 0))
        .filter(
            (rule_support_count / total_companies >= min_support)
            & (confidence >= min_confidence)
        )
        .select(
            F.array_join(antecedent_names, ",").alias("held"),
            "offer",
            rule_support_count.alias("companies"),
            confidence.alias("confidence"),
            (confidence / (support_counts[consequent] / total_companies)).alias("lift"),
        )
    )
