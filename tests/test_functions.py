"""Tests for column expressions, checked against plain Python results."""

import math
import random
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from plangauge.functions.arithmetic import rounded_difference, percentage, safe_divide
from plangauge.functions.bands import band_by_lower_bound, band_by_upper_bound
from plangauge.functions.business_days import (
    FIXED_HOLIDAYS,
    BusinessCalendar,
    easter_sunday,
    movable_holidays,
)
from plangauge.functions.grades import parse_grade, json_unquote
from plangauge.functions.regimes import normalize_regime
from plangauge.functions.text import delivery_name
from plangauge.params import Period
from plangauge.plans.deliveries import attainment_ratio


def evaluate(spark, column, schema, rows):
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**places)


def test_safe_divide_rounds_exact_quotient(spark):
    cases = {
        (201, 200): 1.01,
        (-201, 200): -1.01,
        (300496, 100000): 3.0,
        (1004999999999, 1000000000000): 1.0,
        (1, 0): None,
        (None, 3): None,
    }
    assert evaluate(spark, safe_divide("a", "b"), "a long, b long", cases) == list(
        cases.values()
    )


@pytest.mark.parametrize("places", [1, 2])
def test_percentages_of_decimals_match_fractions(spark, places):
    rng = random.Random(places)
    denominators = [-1600, 3, 800, 1600, 3200, 40000, 99999]
    hundredths = [
        (rng.randint(-99999, 99999), rng.choice(denominators)) for _ in range(2000)
    ]
    rows = [(Decimal(part) / 100, Decimal(total) / 100) for part, total in hundredths]
    expected = [
        float(round_half_away_from_zero(Fraction(100 * a, b), places))
        for a, b in hundredths
    ]
    schema = "a decimal(5,2), b decimal(5,2)"
    assert evaluate(spark, percentage("a", "b", places), schema, rows) == expected


def test_attainment_ratio_is_exact_to_eight_decimal_places(spark):
    hundredths = [
        (actual, target)
        for actual in range(-40, 400)
        for target in (1, 3, 512, 51200, 99999)
    ]
    rows = [
        (Decimal(actual) / 100, Decimal(target) / 100) for actual, target in hundredths
    ]
    schema = "meta_executada decimal(5,2), meta_planejada decimal(5,2)"
    ratios = evaluate(spark, attainment_ratio(), schema, rows)
    assert ratios == [
        round_half_away_from_zero(Fraction(abs(a), b), 8) for a, b in hundredths
    ]


def test_rounded_difference_has_no_floating_point_error(spark):
    rows = [(4.4, 2.4), (2.2, 1.2), (0.3, 0.1)]
    assert evaluate(
        spark, rounded_difference("a", "b"), "a double, b double", rows
    ) == [2.0, 1.0, 0.2]


def test_band_bounds_are_inclusive_and_null_gets_default_label(spark):
    values = [90.0, 89.99, 50.0, None]
    by_lower = band_by_lower_bound("x", {"A": 90, "B": 50}, "C")
    by_upper = band_by_upper_bound("x", {"low": 50}, "high")
    assert evaluate(spark, by_lower, "x double", values) == ["A", "B", "B", "C"]
    assert evaluate(spark, by_upper, "x double", values) == [
        "high",
        "high",
        "low",
        "high",
    ]


def test_delivery_name_trims_only_spaces(spark):
    cases = {(" a ", "b"): "a", ("  ", " b"): "b", (None, ""): None, ("\t", "b"): "\t"}
    schema = "descricao string, descricao_entrega string"
    assert evaluate(spark, delivery_name(), schema, cases) == list(cases.values())


def test_parse_grade_handles_all_stored_formats(spark):
    cases = {
        '"Adequado"': 3,
        '"\\"Adequado\\""': 3,
        "Adequado": 3,
        '"N\\u00e3o executado"': 1,
        ' "Excepcional"\n': 5,
        '"4"': 4,
        "2": 2,
        '"adequado"': None,
        '"Nao executado"': None,
        '"Excepcional "': None,
        "'Adequado'": None,
        '"Adequado" x': None,
        "3.0": None,
        "7": None,
        None: None,
    }
    assert evaluate(spark, parse_grade(col("x")), "x string", cases) == list(
        cases.values()
    )


def test_only_valid_json_strings_are_unquoted_and_only_once(spark):
    cases = {
        '""': "",
        '"null"': "null",
        "null": "null",
        '"\\"a\\""': '"a"',
        '"a\\x"': '"a\\x"',
    }
    cases.update(
        {
            "[1,  2]": "[1,  2]",
            "1.50": "1.50",
            '"' + "ab\\n" * 9000 + '"': "ab\n" * 9000,
        }
    )
    assert evaluate(spark, json_unquote(col("x")), "x string", cases) == list(
        cases.values()
    )


def test_normalize_regime_maps_names_to_standard_regimes(spark):
    cases = {
        "Teletrabalho Integral": "Remoto",
        "TI": "Remoto",
        "REMOTO no exterior": "Remoto",
        "Não presencial": "Remoto",
        "Teletrabalho Parcial": "Hibrido",
        "Hi\u0301brido semanal ": "Hibrido",
        "Semipresencial": "Hibrido",
        "Remoto e presencial": "Hibrido",
        "Trabalho Presencial": "Presencial",
        "Presencial em tempo parcial": "Presencial",
        "Plantão em rodízio": "Presencial",
        "Tipo 9": "Nao classificado",
        "Tipo 7": "Remoto",
        " ": "N.I.",
        None: "N.I.",
    }
    normalized = normalize_regime(col("x"), overrides={"Tipo 7": "Remoto"})
    assert evaluate(spark, normalized, "x string", cases) == list(cases.values())


def test_business_days_match_brute_force_count(spark):
    period = Period(date(2022, 11, 12), date(2026, 4, 21))
    # A weekday, a Sunday and a fixed holiday: only the first reduces the business day count.
    extra_holidays = {date(2025, 4, 18), date(2025, 4, 20), date(2025, 4, 21)}
    rng = random.Random(0)
    starts = [date(2022, 6, 1) + timedelta(rng.randrange(1600)) for _ in range(400)]
    ranges = [
        (start, start + timedelta(rng.choice([0, 1, 6, 90, 1500]))) for start in starts
    ]

    def count_business_days(start_date, end_date):
        days = (
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        )
        weekdays = (
            day
            for day in days
            if period.start <= day <= period.end and day.weekday() < 5
        )
        return sum(
            day not in extra_holidays and str(day)[5:] not in FIXED_HOLIDAYS
            for day in weekdays
        )

    calendar = BusinessCalendar(period, extra_holidays)
    days_between = calendar.days_through("b") - calendar.days_before("a")
    actual = evaluate(
        spark, days_between, "a date, b date", [*ranges, (None, period.end)]
    )
    assert actual == [
        *(count_business_days(*date_range) for date_range in ranges),
        None,
    ]


def test_easter_sunday_matches_known_dates_including_edge_cases():
    expected = [
        "1818-03-22",
        "1943-04-25",
        "1954-04-18",
        "1981-04-19",
        "2000-04-23",
        "2024-03-31",
    ]
    assert [str(easter_sunday(int(day[:4]))) for day in expected] == expected


def test_movable_holidays_within_a_period():
    days = movable_holidays(Period(date(2025, 5, 1), date(2026, 6, 30)))
    assert list(map(str, days)) == ["2025-06-19", "2026-04-03", "2026-06-04"]
