"""Benchmark overlap criteria and spaced-seed masks that guarantee no false negatives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations


def visible_positions(mask: str) -> list[int]:
    """Return the token positions that the mask requires to match."""
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for a benchmark overlap, and the seed ``masks`` used to detect it.

    An overlap is ``window`` aligned tokens with at most ``substitutions`` mismatches. An item
    shorter than the window must match over its full length, with the allowed substitutions scaled
    proportionally and rounded down: by default, one for 7 or more tokens and none for fewer.

    Attributes:
        shortest: minimum item length in tokens; shorter items are skipped. Increase it if the
            benchmark has items such as "Yes" that also occur in uncontaminated documents.
        crowd: fan-out threshold. A seed with more windows, or a class with more items, is handled
            without enumerating them for every hit. It never affects results.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    shortest: int = 1
    crowd: int = 128

    def __post_init__(self) -> None:
        if self.shortest < 1 or not 0 <= self.substitutions < self.window:
            raise ValueError("an overlap needs at least one equal token")
        for mismatches in self._missed(self.masks, self.window):
            raise ValueError(
                f"the masks would miss substitutions at tokens {mismatches}"
            )

    def allowed(self, length: int) -> int:
        """Return the maximum number of substitutions for a window or item of this length."""
        return self.substitutions * length // self.window

    def placements(self, length: int) -> list[tuple[str, int]]:
        """Return every (mask, offset) pair that fits a window or item of this length."""
        masks = self.masks if length == self.window else [self._short_mask(length)]
        return _placements(masks, length)

    def dense_masks(self, lengths: Iterable[int]) -> list[str]:
        """Return one mask per allowed substitution pattern at each length; zeros mark substitutions."""
        return [
            "".join("0" if pos in mismatches else "1" for pos in range(length))
            for length in lengths
            for n_mismatches in range(self.allowed(length) + 1)
            for mismatches in combinations(range(length), n_mismatches)
        ]

    def _short_mask(self, length: int) -> str:
        """Return the periodic mask with the most ones that detects every overlap of a short item."""
        sizes = range(1, length + 1)
        periodic = {
            (f"{'1' * run}0" * span)[:span].rstrip("0")
            for run in sizes
            for span in sizes
        }
        lossless = (
            mask
            for mask in periodic
            if next(self._missed([mask], length), None) is None
        )
        return max(lossless, key=lambda mask: (mask.count("1"), mask))

    def _missed(self, masks: Iterable[str], length: int) -> Iterator[tuple[int, ...]]:
        """Yield the combinations of allowed substitution positions that no seed would detect."""
        seeds = [
            {offset + pos for pos in visible_positions(mask)}
            for mask, offset in _placements(masks, length)
        ]
        patterns = combinations(range(length), self.allowed(length))
        return (
            mismatches
            for mismatches in patterns
            if not any(seed.isdisjoint(mismatches) for seed in seeds)
        )


def _placements(masks: Iterable[str], length: int) -> list[tuple[str, int]]:
    return [
        (mask, offset) for mask in masks for offset in range(length - len(mask) + 1)
    ]
