"""Minimum-cost edits that make a conversation well formed.

A well-formed conversation is empty, or an optional system turn followed by one or more
user/assistant pairs. Each turn is encoded as two characters: its role *initial* and its *fault*
code. An audit is an edit script: K keeps a turn, R relabels it with the expected role, D deletes
it, and I inserts an empty turn with the expected role.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

from plangauge.llm.edit_paths import Transition, find_min_cost_paths

BLANK, DUPLICATE, TRUNCATED, SOUND = "bdt-"
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1

# State machine states, tracking how the repaired prefix of the conversation ends.
NOTHING, SYSTEM, USER, ASSISTANT, CLOSED = _STATES = range(5)

_ROLES = {USER: "user", ASSISTANT: "assistant"}
_ROLE_BY_INITIAL = {"s": SYSTEM, "u": USER, "a": ASSISTANT}


def plan_repair(
    initials: str, faults: str, source: int = NOTHING, target: int = CLOSED
) -> dict:
    """Return the ``cost``, ``audit`` and ``plan`` of the optimal repair for the given turns.

    The plan has one entry per output turn: its ``edit``, its ``index`` in the input (``None`` if
    inserted), and its new ``role`` (``None`` if kept).
    """
    cost, audit = _find_best_audits(initials, faults, source, closing=target == CLOSED)[
        target
    ]
    plan, state, index = [], source, 0
    for edit in audit:
        if edit != "D":
            state = (
                _ROLE_BY_INITIAL[initials[index]]
                if edit == "K"
                else _expected_role(state)
            )
            role = None if edit == "K" else _ROLES[state]
            plan.append(
                {"edit": edit, "index": None if edit == "I" else index, "role": role}
            )
        index += edit != "I"
    return {"cost": cost, "audit": audit, "plan": plan}


def crossings(initials: str, faults: str, closing: bool) -> list[Transition]:
    """Collapse a chunk of turns into one step, with the optimal transition for each state pair.

    Each audit is replaced by an integer that preserves its sort order within the source state.
    """
    transitions = []
    for source in range(CLOSED):
        paths = _find_best_audits(initials, faults, source, closing)
        for rank, target in enumerate(sorted(paths, key=lambda state: paths[state][1])):
            transitions.append(
                Transition(
                    source, target, paths[target][0], [rank * len(_STATES) + target]
                )
            )
    return transitions


def find_boundary_states(chunks: Iterable[Iterable[Transition]]) -> list[int]:
    """Return the optimal repair's state at every chunk boundary, given each chunk's ``crossings``."""
    _, audit = find_min_cost_paths(chunks, NOTHING)[CLOSED]
    return [NOTHING, *(code % len(_STATES) for code in audit.edits())]


def _find_best_audits(
    initials: str, faults: str, source: int, closing: bool
) -> dict[int, tuple]:
    steps = [
        *map(_turn_transitions, initials, faults),
        *([_closing_transitions()] if closing else []),
    ]
    paths = find_min_cost_paths(steps, source).items()
    return {
        state: (cost, bytes(audit.edits()).decode()) for state, (cost, audit) in paths
    }


@cache
def _turn_transitions(initial: str, fault: str) -> list[Transition]:
    """Return all transitions for one turn, including preceding insertions, cheapest first."""
    transitions = []
    turn_role = _ROLE_BY_INITIAL.get(initial)
    penalty = TRUNCATED_COST if fault == TRUNCATED else 0
    for source, inserted, state in _insertions():
        transitions.append(_make_transition(source, state, inserted + "D"))
        if fault not in (BLANK, DUPLICATE):
            transitions.append(
                _make_transition(source, _expected_role(state), inserted + "R", penalty)
            )
            if turn_role == _expected_role(state) or (state, turn_role) == (
                NOTHING,
                SYSTEM,
            ):
                transitions.append(
                    _make_transition(source, turn_role, inserted + "K", penalty)
                )
    return sorted(transitions, key=lambda transition: transition.cost)


@cache
def _closing_transitions() -> list[Transition]:
    accepting = (
        insertion for insertion in _insertions() if insertion[2] in (NOTHING, ASSISTANT)
    )
    return [
        _make_transition(source, CLOSED, inserted) for source, inserted, _ in accepting
    ]


def _insertions() -> Iterator[tuple[int, str, int]]:
    """Yield ``(source, edits, target)`` for up to two insertions; a third would only add a cycle."""
    for source in range(CLOSED):
        yield source, "", source
        yield source, "I", _expected_role(source)
        yield source, "II", _expected_role(_expected_role(source))


def _expected_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _make_transition(
    source: int, target: int, edits: str, penalty: int = 0
) -> Transition:
    return Transition(
        source,
        target,
        penalty + sum(EDIT_COSTS[edit] for edit in edits),
        edits.encode(),
    )
