"""Temperature mixing: weight sources by a power of their token share and sample them to fill a token budget.

An exponent of 1 keeps the original distribution and 0 weights all sources equally. It is found by bisection.

Each source's documents are hashed into blocks, and the block order is permuted per epoch. A source contributes as
many full epochs as fit in its quota, then a partial epoch up to the first document that does not fit. The sampling
plan is therefore one cut point per source, and each document's epochs can be computed locally. The block count is
roughly the square root of the source's document count, which keeps both cumulative sum windows small even when one
source dominates the corpus.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fibrescout.llm import arrays, frames
from fibrescout.operators.joins import skew_join
from fibrescout.storage import drop_scratch_tables

# Interpolation factor for the default target entropy, from the corpus's own (0) to that of uniform weights (1).
DEFAULT_FLATTENING = 0.75


@dataclass(frozen=True)
class SourceSizes:
    """Histogram of source sizes: the distinct token totals and the number of sources with each total."""

    tokens: np.ndarray
    sources: np.ndarray

    def normaliser(self, exponent: float) -> float:
        """Return the normalising constant for the weights: the sum of ``tokens ** exponent`` over all sources."""
        return float(self.sources @ self.tokens**exponent)

    def entropy(self, exponent: float) -> float:
        """Return the entropy of the weights, in bits."""
        weights = self.tokens**exponent / self.normaliser(exponent)
        return float(-self.sources @ (weights * np.log2(weights)))

    def most_epochs(self, exponent: float, budget: float) -> float:
        """Return the number of epochs of the most repeated source."""
        return (
            float(np.max(self.tokens ** (exponent - 1)))
            * budget
            / self.normaliser(exponent)
        )

    def exponent(
        self, budget: float, target_entropy: float | None, max_epochs: float
    ) -> float:
        """Find the largest exponent up to 1 that meets ``target_entropy``, raised if ``max_epochs`` requires it."""
        if not len(self.tokens):
            return 1.0
        if budget > max_epochs * self.normaliser(1.0):
            raise ValueError(
                f"A budget of {budget} tokens takes more than {max_epochs} epochs of the whole corpus"
            )
        if target_entropy is None:
            target_entropy = self.entropy(1.0) + DEFAULT_FLATTENING * (
                self.entropy(0.0) - self.entropy(1.0)
            )
        target_exponent = 1 - _bisect_threshold(
            lambda delta: self.entropy(1 - delta) >= target_entropy
        )
        return max(
            target_exponent,
            _bisect_threshold(
                lambda alpha: self.most_epochs(alpha, budget) <= max_epochs
            ),
        )


def mix_sources(
    docs: DataFrame,
    *,
    budget: int | None = None,
    target_entropy: float | None = None,
    max_epochs: float = 4.0,
    tokens: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Sample a weighted mixture of documents by ``source``, returning one row per sampled document and epoch.

    ``budget`` defaults to the corpus token count, and ``tokens`` to each document's word count. The weights reach
    ``target_entropy`` bits unless that would repeat a source more than ``max_epochs`` times. No source exceeds its
    rounded share of the budget, and any shortfall is smaller than its next document. Adds ``n_tokens``, the
    source's ``weight``, a zero-based ``epoch`` and a ``position`` roughly in [0, 1]. Ordering by ``position``
    maintains the source weights throughout the output.

    A null source is treated as its own source, and sources with no tokens are dropped. Null and empty texts count
    as zero tokens and are sampled with their block; long texts are never truncated. Rows with the same id and text
    are sampled together, and null ids are sampled like any other. Other columns pass through unless they collide
    with an output column. Empty input returns an empty DataFrame.
    """
    if budget is not None and budget < 0:
        raise ValueError("budget must not be negative")
    counted_df = _with_token_counts(docs, tokens)
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    doc_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)
    sizes_df = frames.materialize(
        counted_df.select(source.alias("source"), doc_hash.alias("lot"), "n_tokens"),
        "mixing",
    )
    quotas_df = _compute_quotas(sizes_df, budget, target_entropy, max_epochs)
    plan_df = frames.materialize(_with_cut_points(quotas_df, sizes_df, seed), "mixing")
    drop_scratch_tables(sizes_df)

    join_key, plan_col, sample_col = (
        frames.unique_column_name(counted_df, name)
        for name in ("source", "plan", "use")
    )
    joined_df = skew_join(
        counted_df.withColumn(join_key, source),
        plan_df.select("source", F.struct("*")).toDF(join_key, plan_col),
        [join_key],
    )
    sampled_df = joined_df.withColumn(
        sample_col, F.explode(_document_repeats(F.col(plan_col), doc_hash, seed))
    ).drop(join_key, plan_col)
    return frames.flatten_struct(
        sampled_df, sample_col, ["weight", "epoch", "position"]
    )


def _bisect_threshold(predicate: Callable[[float], bool]) -> float:
    """Find the smallest value in [0, 1] that satisfies a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 0.0 if predicate(0.0) else 1.0
    while not math.isclose(low, high, abs_tol=1e-12, rel_tol=0):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _with_token_counts(docs: DataFrame, tokens: Column | None) -> DataFrame:
    if tokens is not None:
        return docs.withColumn("n_tokens", F.greatest(tokens.cast("long"), F.lit(0)))
    return frames.add_columns(
        docs,
        lambda texts: [arrays.lengths(arrays.split_words(texts))],
        "n_tokens long",
        frames.sanitize_text(),
    )


def _compute_quotas(
    sizes_df: DataFrame,
    budget: int | None,
    target_entropy: float | None,
    max_epochs: float,
) -> DataFrame:
    """Compute each source's ``weight``, number of ``blocks``, full epochs (``whole``) and leftover quota (``rest``)."""
    totals_df = sizes_df.groupBy("source").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("documents")
    )
    totals_df = frames.materialize(totals_df.filter("tokens > 0"), "mixing")
    # Safe to collect: T tokens give fewer than sqrt(2 T) distinct totals, regardless of the number of sources.
    histogram = totals_df.groupBy("tokens").count().toArrow().sort_by("tokens")
    source_sizes = SourceSizes(
        *(column.to_numpy().astype(float) for column in histogram.columns)
    )
    budget = source_sizes.normaliser(1.0) if budget is None else budget
    exponent = source_sizes.exponent(budget, target_entropy, max_epochs)

    weight = F.try_divide(
        F.pow("tokens", exponent), F.lit(source_sizes.normaliser(exponent))
    )
    return totals_df.withColumns(
        {"weight": weight, "quota": F.round(weight * budget).cast("long")}
    ).selectExpr(
        "source",
        "weight",
        "shiftleft(1L, CAST(log2(documents) / 2 AS int)) AS blocks",
        "quota DIV tokens AS whole",
        "quota % tokens AS rest",
    )


def _shuffled_block_position(
    plan: Column, doc_hash: Column, epoch: Column, seed: int
) -> Column:
    """Return the position of a document's block within an epoch.

    The block count is a power of two, so any odd stride yields a permutation.
    """
    stride, offset = (
        F.pmod(F.xxhash64(F.lit(seed), F.lit(n), plan["source"], epoch), plan["blocks"])
        for n in (0, 1)
    )
    return (doc_hash % plan["blocks"] * (2 * stride + 1) + offset) % plan["blocks"]


def _with_cut_points(quotas_df: DataFrame, sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add the block position (``cut_turn``) and hash (``cut_lot``) of each source's first document over quota."""
    plan = F.col("plan")
    positions_df = skew_join(
        sizes_df, quotas_df.select("source", F.struct("*").alias("plan")), ["source"]
    ).select(
        *sizes_df.columns,
        _shuffled_block_position(plan, F.col("lot"), plan["whole"], seed).alias("turn"),
        plan["rest"].alias("room"),
    )
    cut_blocks_df = _find_first_overflow(positions_df, ["source"], "turn")
    cut_block_docs_df = skew_join(
        positions_df.drop("room"), cut_blocks_df, ["source", "turn"]
    )
    cut_points_df = _find_first_overflow(cut_block_docs_df, ["source", "turn"], "lot")
    return quotas_df.join(
        cut_points_df.selectExpr("source", "turn AS cut_turn", "lot AS cut_lot"),
        "source",
    )


def _find_first_overflow(
    df: DataFrame, group_cols: list[str], order_col: str
) -> DataFrame:
    """Find the first ``order_col`` value per group where cumulative tokens exceed the quota in ``room``.

    In the result, ``room`` is the quota remaining just before that value.
    """
    totals_df = df.groupBy(*group_cols, "room", order_col).agg(
        F.sum("n_tokens").alias("tokens")
    )
    prior_tokens = F.sum("tokens").over(
        Window.partitionBy(*group_cols).orderBy(order_col)
    ) - F.col("tokens")
    return (
        totals_df.withColumn("room", F.col("room") - prior_tokens)
        .filter("room >= 0 AND room < tokens")
        .drop("tokens")
    )


def _document_repeats(plan: Column, doc_hash: Column, seed: int) -> Column:
    """Build an array with one (weight, epoch, position) struct for each epoch in which the document is sampled."""
    full_epochs = plan["whole"]
    cut_block_pos = plan["cut_turn"]
    cut_hash = plan["cut_lot"]

    def to_fractional_epoch(
        epoch: Column, block_pos: Column, hash_value: Column
    ) -> Column:
        return epoch + (block_pos + hash_value / 2.0**63) / plan["blocks"]

    def build_sample(epoch: Column) -> Column:
        position = to_fractional_epoch(
            epoch, _shuffled_block_position(plan, doc_hash, epoch, seed), doc_hash
        ) / to_fractional_epoch(full_epochs, cut_block_pos, cut_hash)
        return F.struct(
            plan["weight"].alias("weight"),
            epoch.alias("epoch"),
            position.alias("position"),
        )

    final_block_pos = _shuffled_block_position(plan, doc_hash, full_epochs, seed)
    before_cut = (plan["rest"] > 0) & (
        (final_block_pos < cut_block_pos)
        | (final_block_pos == cut_block_pos) & (doc_hash < cut_hash)
    )
    return F.transform(
        F.filter(
            F.sequence(F.lit(0), full_epochs),
            lambda epoch: (epoch < full_epochs) | before_cut,
        ),
        build_sample,
    )
