"""Length-limited canonical Huffman codes with vectorized encoding and decoding."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from plangauge.llm.arrays import lengths_to_offsets, run_start_mask

# A decoding table has 2 ** length entries, each packing an id (high bits) and code length (low bits).
MAX_CODE_LENGTH = 24
_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return each id's optimal code length, up to ``max_length`` bits, or 0 if its count is 0.

    Uses the package-merge algorithm (Larmore and Hirschberg, 1990). When counts are tied, the
    smaller id never gets the shorter code. If only one id occurs, it gets a one-bit code.
    """
    used_ids = np.flatnonzero(counts)
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    if not 1 <= max_length <= MAX_CODE_LENGTH or len(used_ids) > 1 << max_length:
        raise ValueError(
            f"cannot code {len(used_ids)} ids with a limit of {max_length} bits"
        )
    weights = items = counts[used_ids].astype(np.int64)
    leaf_masks = [np.ones(len(used_ids), bool)]
    for _ in range(max_length - 1):
        merged = np.append(weights, items[:-1:2] + items[1::2])
        order = np.argsort(merged, kind="stable")
        items = merged[order]
        leaf_masks.append(order < len(used_ids))
    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class CanonicalCode:
    """A prefix code that assigns consecutive codewords by ascending length, then ascending id.

    Bits are written most significant first, and each stream is padded to a multiple of 32 bits.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.uint8)
        self.longest = int(lengths.max(initial=1))

    def encode(self, ids: np.ndarray, block_ids: int) -> tuple[bytes, np.ndarray]:
        """Return the encoded bitstream and the bit offset of each block of ``block_ids`` ids."""
        lengths = self.lengths.take(ids)
        if not lengths.all():
            raise ValueError("an id has no code")
        offsets = lengths_to_offsets(lengths)
        starts = offsets[:-1]
        # Align each code within the 32-bit word where it starts; it may overflow into the next one.
        aligned = self._left_aligned.take(ids) >> (starts & 31).view(np.uint64)
        packed = np.bitwise_or.reduceat(
            aligned, np.flatnonzero(run_start_mask(starts >> 5))
        )
        words = np.append(packed >> np.uint64(32), np.uint64(0)).astype(">u4")
        words[1:] |= packed.astype(np.uint32)
        return words[: (offsets[-1] + 31) // 32].tobytes(), starts[::block_ids].copy()

    def decode(
        self, bits: bytes, checkpoints: np.ndarray, block_ids: int
    ) -> np.ndarray:
        """Decode ``block_ids`` ids per checkpoint. Values past the end of the stream are undefined.

        Blocks are independent, so they are decoded in lockstep with one table lookup per id.
        """
        words = np.frombuffer(bits + bytes(4), ">u4").astype(np.uint64)
        windows = words[:-1] << np.uint64(32) | words[1:]
        entries = np.empty((block_ids, len(checkpoints)), np.int32)
        offsets = np.array(checkpoints, np.int64)
        shift = np.uint64(64 - self.longest)
        for row in entries:
            lookahead = (
                windows.take(offsets >> 5, mode="clip")
                << (offsets & 31).view(np.uint64)
                >> shift
            )
            self._table.take(lookahead.view(np.int64), out=row, mode="clip")
            offsets += row & (1 << _LENGTH_BITS) - 1
        return (entries.T.ravel() >> _LENGTH_BITS).view(np.uint32)

    @cached_property
    def _shares(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids in canonical order, and the number of decoding table entries for each."""
        used_ids = np.flatnonzero(self.lengths)
        sorted_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        return sorted_ids, 1 << self.longest - self.lengths[sorted_ids].astype(np.int64)

    @cached_property
    def _left_aligned(self) -> np.ndarray:
        sorted_ids, entry_counts = self._shares
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[sorted_ids] = lengths_to_offsets(entry_counts)[:-1].view(
            np.uint64
        ) << np.uint64(64 - self.longest)
        return codes

    @cached_property
    def _table(self) -> np.ndarray:
        sorted_ids, entry_counts = self._shares
        return np.repeat(
            (sorted_ids << _LENGTH_BITS | self.lengths[sorted_ids]).astype(np.int32),
            entry_counts,
        )
