"""Minimum-cost path search, with ties broken by the lexicographically smallest audit trail.

Copying a trail of edits at every step, or comparing two from the start, would take quadratic time.
Trails are persistent instead: each node holds one edit and shares its prefix with other candidates.
A rolling hash and binary lifting (links to the ancestors 1, 2, 4, ... edits back) locate the first
difference between two trails in logarithmic time. Hash matches are always verified.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

MODULUS = (1 << 61) - 1

_HASH_BASE = 1_000_003


class Transition(NamedTuple):
    """A state transition within one step, with its cost and the edits it records."""

    source: int
    target: int
    cost: int
    edits: Sequence[int]


class AuditTrail:
    """An immutable sequence of edits. Only trails built from the same empty root are comparable."""

    __slots__ = ("_ancestors", "_digest", "_edit", "_length")

    def __init__(self, before: AuditTrail | None = None, edit: int = 0) -> None:
        self._edit = edit
        self._length = 0
        self._digest = 0
        self._ancestors = []
        if before is not None:
            self._length = before._length + 1
            self._digest = (before._digest * _HASH_BASE + edit) % MODULUS
            ancestors = self._ancestors = [before]
            while len(ancestors) <= len(ancestors[-1]._ancestors):
                ancestors.append(ancestors[-1]._ancestors[len(ancestors) - 1])

    def extended(self, edits: Iterable[int]) -> AuditTrail:
        """Return a trail with ``edits`` appended, leaving this one unchanged."""
        trail = self
        for edit in edits:
            trail = AuditTrail(trail, edit)
        return trail

    def edits(self) -> list[int]:
        """Return all edits in order."""
        reversed_edits, node = [], self
        while node._length:
            reversed_edits.append(node._edit)
            node = node._ancestors[0]
        return reversed_edits[::-1]

    def __lt__(self, other: AuditTrail) -> bool:
        prefix_length = self._common_length(other)
        if prefix_length == min(self._length, other._length):
            return self._length < other._length
        return (
            self._prefix(prefix_length + 1)._edit
            < other._prefix(prefix_length + 1)._edit
        )

    def _prefix(self, length: int) -> AuditTrail:
        node = self
        while node._length > length:
            node = node._ancestors[(node._length - length).bit_length() - 1]
        return node

    def _common_length(self, other: AuditTrail) -> int:
        node = self._prefix(other._length)
        other = other._prefix(self._length)
        if node._digest != other._digest:
            for level in reversed(range(len(node._ancestors))):
                if level < len(node._ancestors):
                    ancestors = node._ancestors[level], other._ancestors[level]
                    if ancestors[0]._digest != ancestors[1]._digest:
                        node, other = ancestors
            node = node._ancestors[0]
            other = other._ancestors[0]
        # Verify each edit back to a shared node. Candidates are already at one unless hashes collided.
        prefix_length = node._length
        while node is not other:
            if node._edit != other._edit:
                prefix_length = node._length - 1
            node = node._ancestors[0]
            other = other._ancestors[0]
        return prefix_length


def find_min_cost_paths(
    steps: Iterable[Iterable[Transition]], start: int
) -> dict[int, tuple[int, AuditTrail]]:
    """Return the minimum ``(cost, trail)`` for each state reachable with one transition per step.

    Equal-cost trails to the same state must not be prefixes of each other. This guarantees that
    their ordering is preserved when more edits are appended.
    """
    best = {start: (0, AuditTrail())}
    for transitions in steps:
        next_best: dict[int, tuple[int, AuditTrail]] = {}
        for source, target, cost, edits in transitions:
            if source not in best:
                continue
            total_cost = best[source][0] + cost
            existing = next_best.get(target)
            if existing is None or total_cost <= existing[0]:
                candidate = total_cost, best[source][1].extended(edits)
                next_best[target] = (
                    candidate if existing is None else min(candidate, existing)
                )
        best = next_best
    return best
