"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``benchmark.parquet``. All stages except the last preserve the input
schema, updating ``text`` and ``n_chars`` where text was removed. Only ``doc_id`` and ``text`` are
required. Texts are processed without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from plangauge.llm import decontamination, packing, quality_rules, simhash, substrings
from plangauge.llm.queries import read_table
from plangauge.llm.tokens import default_tokenizer_path
from plangauge.runtime.workspace import (
    new_temp_path,
    releasing_shuffles,
    temporary_stages,
)
from plangauge.sources.store import Store


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's frequent lines and drop short, repetitive or boilerplate documents.

    Null and empty texts count as short. Null or missing sources are treated as a single source.
    Duplicate rows count once towards line frequency and are kept or dropped together. Null ids do
    not affect the result.
    """
    return quality_rules.remove_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each SimHash group.

    Null texts and texts with no words form one group. Ties on id are broken by the smallest text.
    Rows with a null id are dropped, since each group is identified by its retained id.
    """
    return simhash.remove_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document.

    Documents emptied by the removal are dropped. Null, empty and short texts pass through
    unchanged. Rows with the same id are not deduplicated against each other, and null ids sort last.
    """
    return substrings.remove_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item.

    Null and empty texts are kept. Rows with the same id, including null, are kept or dropped
    together.
    """
    return decontamination.remove_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk: token ids, sequence position and packing certificate.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id each get
    their own chunks.
    """
    chunks = packing.split_into_pieces(docs, default_tokenizer_path())
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages in order, writing each output as Parquet for the next stage to read.

    Outputs are saved as tables of a ``Store`` in ``output_dir``, which defaults to a new path in the
    shared workspace. Each stage attempt writes to its own directory, so rerunning after a failure
    with the same ``output_dir`` and input resumes from the last completed stage.
    """
    store = Store(spark, output_dir or new_temp_path(spark, "corpus"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store.latest().names:
            with temporary_stages(spark), releasing_shuffles(
                spark
            ), store.change() as transaction:
                transaction.replace(name, stage(spark, docs, sf_dir))
        docs = store.latest().read(name)
    return docs
