"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql.functions import coalesce, col, expr, lit, timestamp_seconds

import corpus_pipeline
from plangauge.sources.store import Store
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, unpack_token_ids, generate_text, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = generate_text(1000, 60)
ITEM = generate_text(1001, 20)
CLEAN_TEXTS = {n: generate_text(n, 60 + 40 * n) for n in range(12)} | {
    20: f"{generate_text(20, 900)} {PASSAGE}"
}


def write_corpus(spark, directory, texts):
    rows = [(n, text, None, "site", len(text or "")) for n, text in texts]
    table(spark, rows, SCHEMA).write.parquet(f"{directory}/documents.parquet")
    benchmark = table(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{directory}/benchmark.parquet")


def test_pipeline_applies_each_stage_and_resumes_after_failure(
    spark, plain_ids, tmp_path, monkeypatch
):
    injected = {
        30: CLEAN_TEXTS[20].upper(),
        31: f"{CLEAN_TEXTS[20]} more",
        40: f"{PASSAGE}\n{generate_text(40, 300)}",
        50: f"{generate_text(50, 80)} {ITEM}",
    }
    with_footer = [
        (n, f"{text}\nAll rights reserved") for n, text in CLEAN_TEXTS.items()
    ]
    edge_cases = [*enumerate(EDGE_CASE_TEXTS, 60), with_footer[0]]
    write_corpus(spark, tmp_path, [*with_footer, *injected.items(), *edge_cases])
    stages = corpus_pipeline.STAGES
    completed_stubs = [
        (name, lambda *_: pytest.fail("ran again")) for name, _ in stages
    ]

    def run_pipeline(pipeline_stages):
        monkeypatch.setattr(corpus_pipeline, "STAGES", pipeline_stages)
        return corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()

    def fail_during_write(_spark, docs, _directory):
        return docs.withColumn(
            "text", expr("IF(doc_id = 40, raise_error('lost'), text)")
        )

    with pytest.raises(Exception, match="lost"):
        run_pipeline([*stages[:2], (stages[2][0], fail_during_write)])
    segments = run_pipeline([*completed_stubs[:2], *stages[2:]])

    final_texts = CLEAN_TEXTS | {40: generate_text(40, 300)}
    expected_by_stage = {
        "quality_rules": [*(CLEAN_TEXTS | injected).items(), (0, CLEAN_TEXTS[0])],
        "near_duplicates": (CLEAN_TEXTS | {40: injected[40], 50: injected[50]}).items(),
        "repeated_passages": (final_texts | {50: injected[50]}).items(),
        "decontamination": final_texts.items(),
    }
    for name, texts in expected_by_stage.items():
        actual = Store(spark, f"{tmp_path}/out").latest().read(name)
        expected = table(
            spark, [(n, text, None, "site", len(text)) for n, text in texts], SCHEMA
        )
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual.collect(), expected.collect())
    packed_ids = {n: [] for n in final_texts}
    for segment in sorted(segments):
        packed_ids[segment.doc_id] += unpack_token_ids(segment.ids)
    assert packed_ids == {n: plain_ids(text) for n, text in final_texts.items()}
    assert_same_rows(run_pipeline(completed_stubs), segments)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_accepts_any_column_type_and_missing_source_column(
    cluster_like, tmp_path, name
):
    texts = [
        f"{PASSAGE} {generate_text(1, 60)}",
        f"{generate_text(2, 60)} {PASSAGE}",
        f"{generate_text(3, 60)} {ITEM}",
    ]
    texts += ["too short", texts[0].upper()]
    docs = cluster_like.range(5, numPartitions=2).select(
        col("id").alias("doc_id"),
        coalesce(lit(texts)[col("id")], lit("")).alias("text"),
        timestamp_seconds(col("id") * 10**8).alias("crawled"),
        expr(
            "struct(array(timestamp_seconds(id)) AS seen, map('n', 1.5) AS tags) AS nested"
        ),
    )
    write_corpus(cluster_like, tmp_path, [])
    result = dict(corpus_pipeline.STAGES)[name](cluster_like, docs, str(tmp_path))
    dropped_id = {"quality_rules": 3, "near_duplicates": 4, "decontamination": 2}.get(
        name
    )
    expected = [list(row) for row in docs.collect() if row.doc_id != dropped_id]
    if name == "repeated_passages":
        expected[1][1] = generate_text(2, 60)
    if name == "packing":
        assert {row.doc_id for row in result.collect()} == set(range(5))
    else:
        assert (
            result.dtypes == docs.dtypes
            and sorted(map(list, result.collect())) == expected
        )


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
