"""Pure-Python reference implementation of conversation repair, using exhaustive search over edits."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from functools import cache
from operator import add

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_repairs(rows) -> dict:
    """Map each conversation id to its report metrics and repaired ``(role, text)`` turns."""
    conversations = defaultdict(list)
    for conv_id, turn, *fields in rows:
        conversations[conv_id].append(
            (turn, *(" " if value is None else value for value in fields))
        )
    return {
        conv_id: expected_conversation_repair(turns)
        for conv_id, turns in conversations.items()
    }


def expected_conversation_repair(turns) -> tuple:
    """Return the metrics and repaired turns for one conversation's ``(turn, role, text)`` rows."""
    turns = sorted(turns, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    messages = [row[1:] for row in turns]
    defects = [_detect_defect(messages[i], messages[:i]) for i in range(len(messages))]

    @cache
    def find_best_repair(index, role_initials, insert_count):
        """Return the minimum-cost repair from ``index`` onward, given the preceding roles' initials."""
        if not re.fullmatch("s?(ua)*u?", role_initials):
            return None
        role_initials = role_initials.replace("uaua", "ua")
        candidates = []
        if index == len(messages) and re.fullmatch("(s?(ua)+)?", role_initials):
            return 0, "", ()
        for role in ("user", "assistant") * (insert_count < 3):
            candidates.append(
                (
                    2,
                    "I",
                    ((role, ""),),
                    find_best_repair(index, role_initials + role[0], insert_count + 1),
                )
            )
        if index < len(messages):
            candidates.append(
                (3, "D", (), find_best_repair(index + 1, role_initials, 0))
            )
            role_edits = [
                (0, "K", messages[index][0]),
                (2, "R", "user"),
                (2, "R", "assistant"),
            ]
            for cost, edit, role in role_edits * (
                defects[index] not in ("blank", "duplicate")
            ):
                rest = find_best_repair(index + 1, role_initials + (role[:1] or "?"), 0)
                candidates.append(
                    (
                        cost + bool(defects[index]),
                        edit,
                        ((role, messages[index][1]),),
                        rest,
                    )
                )
        repairs = (tuple(map(add, first, rest)) for *first, rest in candidates if rest)
        return min(repairs, default=None)

    cost, edit_script, repaired_turns = find_best_repair(0, "", 0)
    turn_numbers = {row[0] for row in turns} - {None}
    missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    transitions = [
        previous[0][:1] + current[0][:1]
        for previous, current in zip(messages, messages[1:])
    ]
    invalid_transitions = sum(
        transition not in ("su", "ua", "au") for transition in transitions
    )
    digest = hashlib.sha256(
        "\n".join(map(":".join, repaired_turns)).encode()
    ).hexdigest()
    defect_counts = map(defects.count, ("blank", "duplicate", "truncated"))
    return (
        missing_turns,
        *defect_counts,
        invalid_transitions,
        cost,
        edit_script,
        digest,
    ), repaired_turns


def _detect_defect(message, previous_messages):
    text = message[1].strip(" \t\n\x0b\x0c\r")
    if not text:
        return "blank"
    if message in previous_messages:
        return "duplicate"
    return None if text[-1] in ".!?" else "truncated"
