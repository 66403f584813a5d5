"""All pairs of 64-bit fingerprints within a Hamming distance, by the generalised pigeonhole principle.

Divide the bits into m partitions and give each a threshold of -1 or more, such that the thresholds add up to
``max_distance - m + 1``. Two fingerprints within ``max_distance`` are then within its threshold on at least one
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Each fingerprint picks the thresholds
that are estimated to bring it the fewest candidates, where -1 skips a partition. Estimates affect only the cost.

In a dense cluster every partition is crowded. A fingerprint there uses the one partition of all 64 bits, whose
candidates are all true neighbours, so its cost does not grow with the cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fibrescout.llm import arrays
from fibrescout.llm.frames import map_partitions
from fibrescout.operators.joins import skew_join

BITS = 64
_ALL_BITS = 2**BITS - 1

# The size of each partition's table of key counts, whatever the number of fingerprints.
_HISTOGRAM_BINS = 2**16

# A shuffled probe costs about as much as verifying this many candidates.
_PROBE_COST = 8

_KEY_BATCH_SIZE = 2**20


def find_near_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Each (``fingerprint``, smaller ``neighbour``) within ``max_distance`` bits, at least once.

    ``fingerprints`` is a stored table of distinct, non-null values in a column ``fingerprint``.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be from 0 to {BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_probes(fingerprints, max_distance)
    shared = fingerprints.sparkSession.sparkContext.broadcast(plan)
    probes = map_partitions(
        fingerprints,
        lambda batches: (
            probes
            for batch in batches
            for probes in shared.value.probes(_unsigned_fingerprints(batch))
        ),
        "part int, key long, fingerprint long",
    )
    masks = np.array([*plan.masks, _ALL_BITS], np.uint64).view(np.int64).tolist()
    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    index = fingerprints.select(
        F.posexplode(keys).alias("part", "key"), F.col("fingerprint").alias("neighbour")
    )
    verified = F.expr(
        f"neighbour < fingerprint AND bit_count(neighbour ^ fingerprint) <= {max_distance}"
    )
    # Size estimates do not see that a fingerprint may make many probes, so nothing is broadcast on their word.
    return (
        skew_join(probes.hint("merge"), index, ["key", "part"])
        .filter(verified)
        .select("fingerprint", "neighbour")
    )


@dataclass(frozen=True)
class ProbePlan:
    """The bits of each partition, and for each a table of estimated fingerprints per key, by the key's cell."""

    max_distance: int
    masks: tuple[int, ...]
    estimates: np.ndarray

    def probes(self, values: np.ndarray) -> Iterator[list]:
        """The partitions and keys to look up for some fingerprints. The partition of all bits is numbered last."""
        for part, (mask, thresholds) in enumerate(
            zip([*self.masks, _ALL_BITS], self.thresholds(values))
        ):
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                for asking, keys in _iter_probe_keys(
                    values[thresholds == threshold], mask, threshold
                ):
                    repeated = np.repeat(asking, keys.shape[1])
                    yield [
                        np.full(keys.size, part),
                        keys.ravel().view(np.int64),
                        repeated.view(np.int64),
                    ]

    def thresholds(self, values: np.ndarray) -> np.ndarray:
        """The cheapest thresholds that miss no neighbour, with a row per partition and a column per fingerprint."""
        # More than one above an even share multiplies the probes beyond anything it could save.
        highest = min(self.max_distance, self.max_distance // len(self.masks) + 1)
        costs = np.zeros((len(self.masks), highest + 2, len(values)))
        for part, mask in enumerate(self.masks):
            for threshold in range(highest + 1):
                near = _iter_probe_keys(values, mask, threshold)
                costs[part, threshold + 1] = np.concatenate(
                    [
                        (self.estimates[part][_hash_to_bins(keys)] + _PROBE_COST).sum(
                            axis=1
                        )
                        for _, keys in near
                    ]
                )
        shares, cost = allocate(costs, self.max_distance + 1)
        crowded = cost > _PROBE_COST * _hamming_ball_size(BITS, self.max_distance)
        return np.vstack(
            [
                np.where(crowded, -1, shares - 1),
                np.where(crowded, self.max_distance, -1),
            ]
        )


def allocate(costs: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Divide ``total`` among the partitions at least cost, for many queries at once, by dynamic programming.

    ``costs[part, share, query]`` is the cost of giving a partition that share. Returns the shares, with a row
    per partition, and their cost.
    """
    parts, options, queries = costs.shape
    least = np.full((total + 1, queries), np.inf)
    least[0] = 0
    choices = []
    for part in range(parts):
        offers = np.full((options, total + 1, queries), np.inf)
        for share in range(min(options, total + 1)):
            offers[share, share:] = least[: total + 1 - share] + costs[part, share]
        choices.append(offers.argmin(axis=0))
        least = offers.min(axis=0)

    shares = np.zeros((parts, queries), np.int64)
    for part in reversed(range(parts)):
        shares[part] = choices[part][total - shares.sum(axis=0), np.arange(queries)]
    return shares, least[total]


def plan_probes(fingerprints: DataFrame, max_distance: int) -> ProbePlan:
    """Choose the partitions and count their keys, over all fingerprints. Only tables of a fixed size are collected."""
    total = max(fingerprints.count(), 1)
    together = (
        _sum_batch_counts(fingerprints, _count_bit_cooccurrences, BITS * BITS).reshape(
            BITS, BITS
        )
        / total
    )
    covariance = together - np.outer(together.diagonal(), together.diagonal())
    spread = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    masks = group_correlated_bits(
        covariance / np.outer(spread, spread),
        _choose_partition_count(total, max_distance),
    )

    counts = _sum_batch_counts(
        fingerprints, partial(_count_keys_per_bin, masks), len(masks) * _HISTOGRAM_BINS
    ).reshape(len(masks), _HISTOGRAM_BINS)
    # Many keys share a cell. Only what a cell holds beyond chance is put down to the key that is asked for.
    usual = np.median(counts, axis=1, keepdims=True)
    excess = np.maximum(counts - usual - 3 * np.sqrt(usual), 0)
    even_share = np.array([[total / 2 ** mask.bit_count()] for mask in masks])
    return ProbePlan(max_distance, masks, (excess + even_share).astype(np.float32))


def group_correlated_bits(correlation: np.ndarray, parts: int) -> tuple[int, ...]:
    """Masks of ``parts`` partitions of about equal size, each grown by the free bit most correlated with it.

    That confines a crowd of fingerprints to few partitions, which their thresholds can then avoid.
    """
    strength = np.abs(correlation) * (1 - np.eye(BITS))
    free, masks = list(range(BITS)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [free.pop(strength[np.ix_(free, free)].max(axis=0).argmax())]
        while len(group) < size:
            group.append(free.pop(strength[np.ix_(group, free)].sum(axis=0).argmax()))
        masks.append(sum(1 << bit for bit in group))
    return tuple(masks)


def _choose_partition_count(total: int, max_distance: int) -> int:
    """The number of partitions that suits evenly spread fingerprints: fewer give longer keys but more probes."""

    def cost(parts: int) -> float:
        probes = sum(
            _hamming_ball_size(BITS // parts, (max_distance - part) // parts)
            for part in range(parts)
        )
        return probes * (_PROBE_COST + total / 2 ** (BITS / parts))

    return min(range(1, max_distance + 2), key=cost)


def _sum_batch_counts(fingerprints: DataFrame, count, size: int) -> np.ndarray:
    """The total of the ``size`` counters that ``count`` gives for each batch of fingerprints."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        counters = sum(
            (count(_unsigned_fingerprints(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield [np.flatnonzero(counters), counters[counters > 0]]

    counted = (
        map_partitions(fingerprints, per_task, "counter long, n long")
        .groupBy("counter")
        .sum("n")
        .toArrow()
    )
    return np.bincount(counted[0].to_numpy(), counted[1].to_numpy(), size)


def _count_bit_cooccurrences(values: np.ndarray) -> np.ndarray:
    bits = ((values[:, None] >> np.arange(BITS, dtype=np.uint64)) & 1).astype(
        np.float64
    )
    return (bits.T @ bits).astype(np.int64).ravel()


def _count_keys_per_bin(masks: tuple[int, ...], values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            np.bincount(_hash_to_bins(values & mask), minlength=_HISTOGRAM_BINS)
            for mask in masks
        ]
    )


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _hash_to_bins(keys: np.ndarray) -> np.ndarray:
    return (arrays.mix64(keys) & (_HISTOGRAM_BINS - 1)).astype(np.int64)


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flipped) for flipped in range(radius + 1))


@cache
def _bit_flip_masks(mask: int, radius: int) -> np.ndarray:
    bits = [1 << bit for bit in range(BITS) if mask >> bit & 1]
    return np.array(
        [
            sum(chosen)
            for size in range(radius + 1)
            for chosen in combinations(bits, size)
        ],
        np.uint64,
    )


def _iter_probe_keys(
    values: np.ndarray, mask: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A few fingerprints at a time, each with the row of all keys within ``radius`` of its own in a partition."""
    flips = _bit_flip_masks(mask, radius)
    for part in arrays.iter_slices(np.full(len(values), len(flips)), _KEY_BATCH_SIZE):
        yield values[part], (values[part] & mask)[:, None] ^ flips
