"""Tests for assignment history against hand-calculated and brute-force results."""

import random
from datetime import date

from plangauge.jobs.assignments import (
    ASSIGNMENT_HISTORY_TABLE,
    write_assignment_history,
)
from plangauge.operators.intervals import resolve_overlaps
from plangauge.sources.store import Store
from tests.comparison import assert_same_rows


def plan(user_id, first, last, unit="U", regime="R", **overrides):
    assignment = {
        "usuario_id": user_id,
        "unidade_id": unit,
        "tipo_modalidade_id": regime,
    }
    return {"data_inicio": first, "data_fim": last, **assignment, **overrides}


def test_assignment_history_overwrites_table_with_expected_intervals(
    tables_of, spark, tmp_path
):
    plans = [
        plan("resumes", "2025-01-01", "9999-12-31 23:59:59"),
        plan("resumes", "2025-03-01", "2025-03-31", "V"),
        plan("resumes", "2025-03-10", "2025-04-10", "V", None),
        plan("resumes", "2025-05-01", "2025-05-31"),
        plan("returns", "2025-01-01", "2025-01-31", None, None),
        plan("returns", "2025-02-01", "2025-02-28", None, None),
        plan("returns", "2025-03-02 18:00", "2025-03-02 09:00", "V"),
        plan("ties", "2025-01-01", "2025-01-20", "greater id", id="b"),
        plan("ties", "2025-01-01", "2025-01-10", "least id", id="B"),
        plan("ties", "2025-01-01 00:00:01", "2025-01-05", "later time", id="c"),
        plan("uncovered", "2025-01-02", "2025-01-01"),
        plan("uncovered", "2025-01-01", None),
        plan("uncovered", "2025-01-01", "2025-12-31", deleted_at="2025-06-01"),
        plan(None, "2025-01-01", "2025-12-31"),
    ]
    intervals = [
        ("resumes", "2025-01-01", "2025-02-28", "U", "R", "Entrada"),
        ("resumes", "2025-03-01", "2025-03-09", "V", "R", "Unidade"),
        ("resumes", "2025-03-10", "2025-04-10", "V", None, "Modalidade"),
        ("resumes", "2025-04-11", "9999-12-31", "U", "R", "Unidade"),
        ("returns", "2025-01-01", "2025-02-28", None, None, "Entrada"),
        ("returns", "2025-03-02", "2025-03-02", "V", "R", "Retorno"),
        ("ties", "2025-01-01", "2025-01-05", "later time", "R", "Entrada"),
        ("ties", "2025-01-06", "2025-01-10", "least id", "R", "Unidade"),
        ("ties", "2025-01-11", "2025-01-20", "greater id", "R", "Unidade"),
    ]
    expected = [
        (row[0], *map(date.fromisoformat, row[1:3]), *row[3:]) for row in intervals
    ]
    store = Store(spark, str(tmp_path))
    with store.change() as transaction:
        transaction.replace(ASSIGNMENT_HISTORY_TABLE, spark.range(3))
    history_df = write_assignment_history(store, tables_of(planos_trabalhos=plans))
    assert_same_rows(history_df.collect(), expected)
    assert_same_rows(store.latest().read(ASSIGNMENT_HISTORY_TABLE).collect(), expected)


def test_resolve_overlaps_matches_brute_force_on_large_groups(cluster_like):
    rng = random.Random(1)
    starts = [rng.randrange(-3000, 3000) for _ in range(1500)]
    rows = [
        (0, start, start + rng.choice([-1, 0, 1, 2, 5, 17]), rng.random())
        for start in starts
    ]
    rows += [(1, -width, width, float(width)) for width in range(1, 513)]
    rows += [
        (2, start, start + rng.randrange(900), rng.random()) for start in starts[:300]
    ]
    intervals_df = cluster_like.createDataFrame(
        rows, "owner int, start int, stop int, claim double"
    )

    def get_min_claim(owner, point):
        owner_intervals = (row[1:] for row in rows if row[0] == owner)
        return min(
            (claim for start, stop, claim in owner_intervals if start <= point < stop),
            default=None,
        )

    endpoints = {
        (owner, point)
        for owner, start, stop, _ in rows
        if start < stop
        for point in (start, stop)
    }
    expected = [(*endpoint, get_min_claim(*endpoint)) for endpoint in endpoints]
    assert_same_rows(resolve_overlaps(intervals_df, "owner").collect(), expected)
