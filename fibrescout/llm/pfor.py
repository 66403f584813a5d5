"""Patched frame-of-reference (PFOR) encoding for unsigned 32-bit integers.

Each block is stored as offsets from its minimum, at a bit width that covers a chosen percentile of its values.
The high bits of each outlier go to an exception list, along with its position in the block. Packed values are
stored as bit planes: the first holds the lowest bit of every value in the block, the next the second bit, and so on.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from fibrescout.llm import arrays

BLOCK = 256
PLANE_BYTES = BLOCK // 8


class PackedBlocks(NamedTuple):
    """PFOR-encoded blocks.

    The first three arrays have one entry per block, ``planes`` has one row per bit plane, and the last two
    have one entry per exception.
    """

    minimums: np.ndarray
    widths: np.ndarray
    exception_counts: np.ndarray
    planes: np.ndarray
    exception_positions: np.ndarray
    exception_bits: np.ndarray

    @classmethod
    def joined(cls, parts: Sequence["PackedBlocks"]) -> "PackedBlocks":
        """Concatenate the blocks of all parts, in order."""
        return cls(*map(np.concatenate, zip(*parts)))


def pack(values: np.ndarray, percentile: float = 90) -> PackedBlocks:
    """Pack values into blocks, padding the final block with the last value.

    A block is packed at its full bit width if the exceptions would take more space than they save.
    """
    blocks = (
        np.append(values, np.repeat(values[-1:], -len(values) % BLOCK))
        .astype(np.uint32)
        .reshape(-1, BLOCK)
    )
    minimums = blocks.min(axis=1)
    deltas = blocks - minimums[:, None]
    percentile_deltas, max_deltas = np.sort(deltas, axis=1)[
        :, [int(np.ceil(percentile / 100 * BLOCK)) - 1, -1]
    ].T
    narrow_widths = np.frexp(percentile_deltas)[1]
    full_widths = np.frexp(max_deltas)[1]
    outlier_counts = np.count_nonzero(
        deltas >> narrow_widths.astype(np.uint32)[:, None], axis=1
    )
    patch_bytes = outlier_counts * (1 + (full_widths - narrow_widths + 7) // 8)
    widths = np.where(
        patch_bytes < (full_widths - narrow_widths) * PLANE_BYTES,
        narrow_widths,
        full_widths,
    ).astype(np.uint8)

    planes = np.empty((len(blocks), widths.max(initial=0), PLANE_BYTES), np.uint8)
    for bit in range(planes.shape[1]):
        planes[:, bit] = np.packbits(
            deltas & (1 << bit) != 0, axis=1, bitorder="little"
        )
    high_bits = deltas >> widths[:, None]
    block_indices, positions = np.nonzero(high_bits)
    return PackedBlocks(
        minimums,
        widths,
        np.bincount(block_indices, minlength=len(blocks)),
        planes[np.arange(planes.shape[1]) < widths[:, None]],
        positions.astype(np.uint8),
        high_bits[block_indices, positions],
    )


def unpack(packed: PackedBlocks) -> np.ndarray:
    """Decode all values, including the padding in the final block."""
    widths = packed.widths.astype(np.uint32)
    planes = np.zeros((len(widths), widths.max(initial=0), PLANE_BYTES), np.uint8)
    planes[np.arange(planes.shape[1]) < widths[:, None]] = packed.planes
    deltas = np.zeros((len(widths), BLOCK), np.uint32)
    for bit in reversed(range(planes.shape[1])):
        deltas <<= 1
        deltas |= np.unpackbits(planes[:, bit], axis=1, bitorder="little")
    block_indices = arrays.run_indices(packed.exception_counts)
    deltas[block_indices, packed.exception_positions] |= (
        packed.exception_bits.astype(np.uint32) << widths[block_indices]
    )
    return (deltas + packed.minimums[:, None]).ravel()
