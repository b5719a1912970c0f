"""Boundary tests for classification thresholds, using hand-calculated labels and metrics."""

from plangauge.analyses.execution import execution_diagnosis
from plangauge.analyses.grading import grading_diagnosis, scale_profiles
from plangauge.analyses.ownership import single_owner_share
from plangauge.analyses.panel import unit_panel
from plangauge.indicators.evaluation import exceptional_share
from plangauge.indicators.workload import responsibility_size
from plangauge.params import DEFAULT_PARAMS
from tests.comparison import assert_same_rows
from tests.sample_data import make_full_year_row


def make_organisation(progress=None, people_grades=None, unit_grades=None):
    """Build rows for units identified by sigla, each with one work plan and one delivery plan."""
    progress, people_grades, unit_grades = (
        progress or {},
        people_grades or {},
        unit_grades or {},
    )
    siglas = {*progress, *people_grades, *unit_grades}
    grades_by_foreign_key = {
        "plano_trabalho_consolidacao_id": people_grades,
        "plano_entrega_id": unit_grades,
    }
    return {
        "unidades": [{"id": sigla, "sigla": sigla} for sigla in siglas],
        "planos_entregas": [
            make_full_year_row(id=sigla, unidade_id=sigla) for sigla in siglas
        ],
        "planos_trabalhos": [
            make_full_year_row(id=sigla, unidade_id=sigla, usuario_id=sigla)
            for sigla in siglas
        ],
        "planos_trabalhos_consolidacoes": [
            {"id": sigla, "plano_trabalho_id": sigla} for sigla in siglas
        ],
        "planos_entregas_entregas": [
            {
                "plano_entrega_id": sigla,
                "progresso_esperado": 100,
                "progresso_realizado": value,
            }
            for sigla, progress_values in progress.items()
            for value in progress_values
        ],
        "tipos_avaliacoes_notas": [{"id": grade, "nota": grade} for grade in "12345"],
        "avaliacoes": [
            {foreign_key: sigla, "tipo_avaliacao_nota_id": grade}
            for foreign_key, grades_by_sigla in grades_by_foreign_key.items()
            for sigla, grades in grades_by_sigla.items()
            for grade in grades
        ],
    }


def labels(df, column):
    return [
        row[column]
        for row in sorted(df.collect(), key=lambda row: int(row.unidade_sigla))
    ]


def index_case_values(cases, position):
    return {str(index): case[position] for index, case in enumerate(cases)}


def test_team_sizes_count_distinct_people_and_use_min_unit_name(tables_of):
    units = [
        {"id": "0", "sigla": "A", "nome": "Zeta"},
        {"id": "1", "sigla": "A", "nome": "Alfa"},
    ]
    plans = [
        make_full_year_row(id=f"{n}", usuario_id=f"{n}", unidade_id=f"{n // 3}")
        for n in range(5)
    ]
    links = [
        {"plano_trabalho_id": f"{person}", "plano_entrega_entrega_id": f"{delivery}"}
        for delivery, size in enumerate([1, 1, 2, 3, 4, 5])
        for person in [0, *range(size)]
    ]
    tables = tables_of(
        unidades=units, planos_trabalhos=plans, planos_trabalhos_entregas=links
    )
    expected = [
        ("A", "Zeta", "1 servidor", 2),
        ("A", "Zeta", "2 servidores", 1),
        ("A", "Zeta", "3 servidores", 1),
        ("A", "Alfa", "4+ servidores", 2),
    ]
    assert_same_rows(responsibility_size(tables, DEFAULT_PARAMS).collect(), expected)
    assert_same_rows(
        single_owner_share(tables, DEFAULT_PARAMS).collect(), [("A", 6, 2, 33.33)]
    )


def test_recognition_levels_and_scale_profiles(tables_of):
    # Each case starts with the (exceptional, inadequate) counts out of 100 grades.
    cases = [
        ((40, 0), "Reconhecimento elevado", "Diferenciado"),
        ((39, 14), "Desempenho diferenciado", "Diferenciado"),
        ((20, 15), "Desempenho diferenciado", "Polarizado"),
        ((19, 15), "Destaque pontual", "Problematico"),
        ((5, 14), "Destaque pontual", "Conservador"),
        ((4, 0), "Escala subutilizada", "Conservador"),
    ]
    counts = index_case_values(cases, 0).items()
    grades = {
        sigla: ("5" * exceptional + "2" * inadequate).ljust(100, "3")
        for sigla, (exceptional, inadequate) in counts
    }
    tables = tables_of(**make_organisation(people_grades=grades))
    _, expected_levels, expected_profiles = map(list, zip(*cases))
    assert (
        labels(exceptional_share(tables, DEFAULT_PARAMS), "nivel_reconhecimento")
        == expected_levels
    )
    assert labels(scale_profiles(tables, DEFAULT_PARAMS), "perfil") == expected_profiles


def test_execution_patterns(tables_of):
    # The progress of each delivery towards a target of 100.
    cases = [
        ([0, *[100] * 8, 301], "Metas subestimadas"),
        ([0, *[100] * 8, 300], "Execucao consistente"),
        ([0, *[100] * 9], "Execucao consistente"),
        ([99, *[100] * 8], "Sem padrao"),
        ([70], "Execucao parcial generalizada"),
        ([69], "Sem padrao"),
        ([50], "Sem padrao"),
        ([49], "Subexecucao real"),
        ([100, 80], "Distribuicao bimodal"),
        ([100, 79], "Sem padrao"),
        ([100, 100, 99], "Distribuicao bimodal"),
        ([*[100] * 7, 99, 99, 99], "Sem padrao"),
    ]
    result_df = execution_diagnosis(
        tables_of(**make_organisation(index_case_values(cases, 0))), DEFAULT_PARAMS
    )
    assert labels(result_df, "diagnostico") == [label for _, label in cases]


def test_grading_patterns(tables_of):
    # Each case is (individual grades, unit grades, expected diagnosis).
    cases = [
        ("5333", "23", "Excelencia genuina"),
        ("54444", "4", "Excelencia genuina"),
        ("544444", "4", "Sem padrao"),
        ("5", "3", "Sem padrao"),
        ("5", "233", "Avaliacao por cordialidade"),
        ("33", "4", "Uso pro forma"),
        ("33", "445", "Sem padrao"),
        ("23", "3", "Desempenho consistente medio"),
        ("34", "3", "Sem padrao"),
        ("223", "5", "Problemas reconhecidos"),
        ("2", "1", "Problemas reconhecidos"),
        ("223", "1", "Sem padrao"),
    ]
    tables = tables_of(
        **make_organisation(
            {}, index_case_values(cases, 0), index_case_values(cases, 1)
        )
    )
    assert labels(grading_diagnosis(tables, DEFAULT_PARAMS), "diagnostico") == [
        c[2] for c in cases
    ]


def test_unit_panel_returns_null_for_missing_metrics(tables_of):
    rows = make_organisation({"A": [100, 50, 0]}, {"A": "255", "B": "3"}, {"A": "23"})
    links = [
        {"plano_trabalho_id": "A", "plano_entrega_entrega_id": delivery_id}
        for delivery_id in "xxy"
    ]
    panel_df = unit_panel(
        tables_of(**rows, planos_trabalhos_entregas=links), DEFAULT_PARAMS
    )
    expected = [
        ("A", "N.I.", 100.0, 33.33, 50.0, 2.0, 4.0, 33.33, 66.67, 2.5, 1.5),
        ("B", "N.I.", 100.0, None, None, None, 3.0, 0.0, 0.0, None, None),
    ]
    assert_same_rows(panel_df.collect(), expected)
