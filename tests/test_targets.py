"""Test performance group robustness against brute force and recurring targets against known values."""

import random
from datetime import date
from fractions import Fraction
from itertools import combinations

import pytest

from plangauge.analyses.recurrence import recurring_targets
from plangauge.analyses.robustness import group_robustness
from plangauge.params import DEFAULT_PARAMS
from tests.comparison import assert_same_rows, get_physical_plan
from tests.sample_data import DELETED, make_full_year_row


def round_half_up(value, places):
    return Fraction(int(value * 10**places + Fraction(1, 2)), 10**places)


def brute_force_subset_metrics(deliveries, max_omitted):
    ratios, completion_flags = {}, []
    for delivery in deliveries:
        target = delivery["progresso_esperado"]
        progress = delivery["progresso_realizado"] or 0
        ratios[delivery["id"]] = round_half_up(Fraction(abs(progress), target), 8)
        completion_flags.append(Fraction(progress >= target))
    metrics = [len(completion_flags)]
    for values in (completion_flags, ratios.values()):
        sizes = range(
            max(len(completion_flags) - max_omitted, 1), len(completion_flags) + 1
        )
        means = [
            round_half_up(100 * sum(subset) / n, 2)
            for n in sizes
            for subset in combinations(values, n)
        ]
        groups = {(mean >= 90, mean >= 70, mean >= 50) for mean in means}
        metrics += [float(min(means)), float(max(means)), len(groups) > 1]
    mean_ratio = sum(ratios.values()) / len(ratios)
    return *metrics, min(
        ratios,
        key=lambda delivery_id: (-abs(ratios[delivery_id] - mean_ratio), delivery_id),
    )


@pytest.mark.parametrize("omitted", [2, 3])
def test_group_robustness_matches_brute_force(tables_of, omitted):
    rng = random.Random(omitted)
    delivery_ids = iter(random.Random(0).sample(range(1000), 1000))

    def make_delivery(plan_id):
        return {
            "id": f"{next(delivery_ids):03}",
            "plano_entrega_id": plan_id,
            "progresso_esperado": rng.choice([3, 10, 10, 10]),
            "progresso_realizado": rng.choice([None, -10, 5, 7, 9, 10, 10, 20]),
        }

    siglas = {str(number): str(number) if number else None for number in range(80)}
    deliveries_by_unit = {
        unit: [make_delivery(unit) for _ in range(1 + int(unit) % 10)]
        for unit in siglas
    }
    tables = tables_of(
        unidades=[{"id": unit, "sigla": sigla} for unit, sigla in siglas.items()],
        planos_entregas=[
            make_full_year_row(id=unit, unidade_id=unit) for unit in siglas
        ],
        planos_entregas_entregas=sum(deliveries_by_unit.values(), []),
    )
    expected = [
        (siglas[unit], *brute_force_subset_metrics(rows, omitted))
        for unit, rows in deliveries_by_unit.items()
    ]
    result_df = group_robustness(tables, DEFAULT_PARAMS, omitted)
    assert_same_rows(result_df.collect(), expected)
    assert {(row[4], row[7]) for row in expected} >= {(True, False), (False, True)}
    assert f"row_number(), {omitted}, Partial" in get_physical_plan(result_df)


def test_recurring_targets_handles_spelling_variants_gaps_and_revisions(tables_of):
    start_dates = {
        "first": "2023-01-01",
        "second": "2024-05-01",
        "same day": "2024-05-01 09:30",
        "third": "2024-09-01",
        "fourth": "2025-01-01",
        "fifth": "2025-05-01",
        "undated": None,
    }
    plans = [
        {"id": plan_id, "unidade_id": "u", "data_inicio": start}
        for plan_id, start in start_dates.items()
    ]
    plans += [
        {"id": "deleted", "unidade_id": "u", "data_inicio": "2022-01-01", **DELETED},
        {"id": "elsewhere", "unidade_id": "v", "data_inicio": "2022-01-01"},
    ]
    columns = (
        "plano_entrega_id",
        "descricao",
        "progresso_esperado",
        "progresso_realizado",
    )
    deliveries = [
        dict(zip(columns, row))
        for row in [
            ("first", " ação ", 10, 11),
            ("second", "AÇÃO", 4, -1),
            ("same day", "ação", 6, "11.01"),
            ("third", "acao", 20, 20),
            ("third", "acao", 0, 5),
            ("fourth", "Ação", 20, 21),
            *(
                (plan_id, "ação", 1, 1)
                for plan_id in ("undated", "deleted", "elsewhere")
            ),
            *((plan_id, " ", 1, 1) for plan_id in ("first", "second")),
            *((plan_id, "Once", 1, 1) for plan_id in ("second", "same day")),
        ]
    ]
    deliveries.append(
        {
            "plano_entrega_id": "fifth",
            "descricao_entrega": "Acao",
            "progresso_esperado": 30,
        }
    )
    tables = tables_of(planos_entregas=plans, planos_entregas_entregas=deliveries)
    rows = recurring_targets(tables).orderBy("inicio").collect()
    assert {row[:2] for row in rows} == {("u", "Acao")}
    assert [(*row[2:5], str(row.meta_executada), *row[6:]) for row in rows] == [
        (date(2023, 1, 1), 1, 10, "11.00", "Superexecutada", 1, None),
        (date(2024, 5, 1), 2, 10, "10.01", "Superexecutada", 2, 10),
        (date(2024, 9, 1), 1, 20, "20.00", "No alvo", 1, 10),
        (date(2025, 1, 1), 1, 20, "21.00", "Superexecutada", 1, 20),
        (date(2025, 5, 1), 1, 30, "0.00", "Subexecutada", 1, 20),
    ]
