"""Test conversation repair against a string-based reference search. All turns are synthetic."""

import random
from itertools import product

import pytest

from plangauge.llm import edit_paths
from plangauge.llm.conversations import repair_conversations
from plangauge.llm.edit_paths import AuditTrail
from plangauge.llm.turn_edits import plan_repair
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.conversation_search import (
    TURNS_SCHEMA,
    expected_repairs,
    expected_conversation_repair,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, table


def random_turns(rng, conv_id, n_turns):
    roles = [*["user", "assistant"] * 4, "system", "tool", "User", "agent", "", None]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"No {n}{suffix}"
            for n in range(n_turns)
            for suffix in (".", "? \n", "!", "")
        ),
    ]
    turn_numbers = [None, *range(-2, n_turns + 3)]
    return [
        (conv_id, *map(rng.choice, (turn_numbers, roles, texts)))
        for _ in range(n_turns)
    ]


@pytest.mark.parametrize("modulus", [edit_paths.MODULUS, 5, 1])
def test_audit_trails_compare_lexicographically_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(edit_paths, "MODULUS", modulus)
    rng, audits = random.Random(1), [AuditTrail()]
    for _ in range(150):
        audits.append(
            rng.choice(audits[-9:]).extended(rng.choices(b"DI", k=rng.randrange(6)))
        )
    audits_with_edits = [(audit, audit.edits()) for audit in audits]
    assert all(
        (left < right) == (a < b)
        for (left, a), (right, b) in product(audits_with_edits, repeat=2)
    )


def test_repair_matches_reference_for_all_conversations_up_to_four_turns():
    turn_types = list(product("sua?", "-tb"))
    for turns in (
        conversation for n in range(5) for conversation in product(turn_types, repeat=n)
    ):
        texts = (
            {"-": f"{n}.", "t": f"{n}", "b": ""}[defect]
            for n, (_, defect) in enumerate(turns)
        )
        role_codes, defect_codes = ("".join(turn[i] for turn in turns) for i in (0, 1))
        expected_metrics, _ = expected_conversation_repair(
            zip(range(4), role_codes, texts)
        )
        plan = plan_repair(role_codes, defect_codes)
        assert (plan["cost"], plan["audit"]) == expected_metrics[5:7]


def test_repairs_match_hand_computed_results(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Hi there"),
        (1, 5, "assistant", " \n"),
        (2, None, "assistant", "Unasked."),
    ]
    repairs = repair_conversations(table(spark, rows, TURNS_SCHEMA))
    report = repairs.report(expected=spark.range(2, 4).toDF("conv_id"))
    assert sorted(row[:-1] for row in report.collect()) == [
        (1, 2, 1, 1, 1, 2, 9, "KKDRD"),
        (2, 0, 0, 0, 0, 0, 2, "IK"),
        (3, 0, 0, 0, 0, 0, 0, ""),
    ]
    assert sorted(repairs.turns().collect()) == [
        (1, 0, "system", "Be brief.", "K", 0),
        (1, 1, "user", "Hello?", "K", 1),
        (1, 2, "assistant", "Hi there", "R", 4),
        (2, 0, "user", "", "I", None),
        (2, 1, "assistant", "Unasked.", "K", None),
    ]
    assert get_physical_plan(repairs.report()).count("Exchange") == 1


@pytest.mark.parametrize(
    ("session", "segment_bytes"), [("spark", 10**6), ("cluster_like", 1500)]
)
def test_repairs_edge_cases_with_and_without_segmentation(
    request, session, segment_bytes
):
    rng = random.Random(1)
    rows = [row for n in range(150) for row in random_turns(rng, n, 1 + n % 12)]
    rows += [*random_turns(rng, None, 150), *[(200, 1, "user", "Again.")] * 60]
    rows += [
        (201, 1, "user", generate_text(1, 30_000)),
        (201, 2**62, "assistant", "Yes."),
    ]
    turns = table(request.getfixturevalue(session), rows, TURNS_SCHEMA)
    repairs = repair_conversations(turns, segment_bytes)
    expected = expected_repairs(rows).items()
    assert_same_rows(
        repairs.report().collect(), ((n, *metrics) for n, (metrics, _) in expected)
    )
    expected_turns = (
        (n, i, *turn)
        for n, (_, repaired) in expected
        for i, turn in enumerate(repaired)
    )
    assert_same_rows((row[:4] for row in repairs.turns().collect()), expected_turns)
    if session == "cluster_like":
        assert (
            max(len(row.audit.replace("I", "")) for row in repairs.parts.collect()) <= 6
        )


def test_handles_empty_input(spark):
    repairs = repair_conversations(table(spark, [], TURNS_SCHEMA))
    assert repairs.report().isEmpty() and repairs.turns().isEmpty()
