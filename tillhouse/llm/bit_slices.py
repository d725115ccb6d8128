"""Bit-sliced Hamming distance search over 64-bit fingerprints, with 64 comparisons per machine word.

Fingerprints are transposed into bit planes: word ``w`` of plane ``p`` holds bit ``p`` of the block of
fingerprints ``64w`` to ``64w + 63``. One XOR compares a query bit with a whole block, and
carry-save adders accumulate the 64 distances in bit-sliced counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillhouse.llm.arrays import (
    bounded_slices,
    lengths_to_offsets,
    sequence_indices,
    positions_in_sequence,
)

BITS = 64

_ALL_LANES = ~np.uint64(0)
_BLOCKS_PER_BATCH = 2**15
# Candidates already match on a run of adjacent bits, so each round uses planes strided across the fingerprint.
_ROUNDS = np.arange(BITS).reshape(8, 8).T


def find_hamming_pairs(
    fingerprints: np.ndarray, ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, all index pairs ``i < j < ends[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = _to_bit_planes(fingerprints)
    first_blocks = (np.arange(len(fingerprints)) + 1) // BITS
    block_counts = (ends - 1) // BITS - first_blocks + 1
    for batch in bounded_slices(block_counts, _BLOCKS_PER_BATCH):
        offsets = lengths_to_offsets(block_counts[batch])
        query_indices = batch.start + sequence_indices(offsets)
        blocks = first_blocks[query_indices] + positions_in_sequence(offsets)
        lane_masks = _lane_mask_from(
            query_indices + 1 - blocks * BITS
        ) & ~_lane_mask_from(ends[query_indices] - blocks * BITS)
        match_indices, lane_masks = _match_lanes_within_radius(
            planes, fingerprints[query_indices], blocks, lane_masks, radius
        )
        rows, lanes = np.nonzero(_unpack_bits(lane_masks))
        yield query_indices[match_indices[rows]], blocks[
            match_indices[rows]
        ] * BITS + lanes


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS)))
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view(
        "<u8"
    )


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    return np.where(
        first_lane < BITS,
        _ALL_LANES << np.clip(first_lane, 0, BITS - 1).astype(np.uint64),
        0,
    )


def _match_lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of query-block pairs with an active lane within ``radius``, and masks of those lanes."""
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_width = max(1, radius.bit_length())
    bias = (1 << counter_width) - 1 - radius
    counter_bits = [
        np.full(len(queries), _ALL_LANES * ((bias >> bit) & 1))
        for bit in range(counter_width)
    ]
    match_indices = np.arange(len(queries))
    for round_planes in _ROUNDS.tolist():
        for pair in zip(round_planes[::2], round_planes[1::2]):
            a, b = (
                planes[plane].take(blocks) ^ -((queries >> plane) & 1) for plane in pair
            )
            counter_bits[0], carry = counter_bits[0] ^ a ^ b, (a & b) | (
                counter_bits[0] & (a ^ b)
            )
            for bit in range(1, counter_width):
                counter_bits[bit], carry = (
                    counter_bits[bit] ^ carry,
                    counter_bits[bit] & carry,
                )
            lane_masks = lane_masks & ~carry
        active = np.flatnonzero(lane_masks)
        match_indices, queries, blocks, lane_masks = (
            match_indices[active],
            queries[active],
            blocks[active],
            lane_masks[active],
        )
        counter_bits = [bit[active] for bit in counter_bits]
    return match_indices, lane_masks
