"""Corpus operators exposed as ``query(spark, data_dir)`` functions, each run on a full table.

``data_dir`` contains ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    regexp_replace,
    sha2,
    size,
    trim,
)

from plangauge.llm import (
    collocations,
    decontamination,
    language_model,
    licenses,
    packing,
    quality_classifier,
    quality_rules,
    simhash,
    substrings,
    token_files,
    toxicity,
    url_filter,
)
from plangauge.llm.license_templates import MENTION
from plangauge.llm.tokens import default_tokenizer_path
from plangauge.llm.training import is_held_out
from plangauge.llm.url_filter import ALLOW, BLOCK, SITE, WILDCARD
from plangauge.runtime.workspace import new_temp_path

SITE_RULES = (
    (SITE, "org/", ALLOW),
    (SITE, "example.org/es/", BLOCK),
    (SITE, "example.org/en/1", BLOCK),
    (SITE, "com/fr/", ALLOW),
    (SITE, "com/de/", BLOCK),
)
MIN_GOOD_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the URL pattern blocklist."""
    blocklist_rules = (
        (WILDCARD, pattern, BLOCK) for pattern in url_filter.UNWANTED_PATTERNS
    )
    rules = url_filter.create_rule_table(spark, [*SITE_RULES, *blocklist_rules])
    return url_filter.evaluate_urls(read_table(spark, data_dir, "pages"), rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality; training excludes the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    network = quality_classifier.fit_quality(
        documents, _read_training_labels(spark, data_dir)
    )
    return quality_classifier.score_quality(documents, network).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= MIN_GOOD_SCORE).cast("int").alias("predicted"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity, 0 (clean) to 2; training excludes the held-out fold."""
    documents = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(documents, _read_training_labels(spark, data_dir))
    return toxicity.score_toxicity(documents, model).withColumn(
        "held_out", is_held_out()
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return language_model.score_within(read_table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and near-duplicate group."""
    return simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier passages, and hash the remaining text."""
    deduplicated_df = substrings.find_repeats(read_table(spark, data_dir, "documents"))
    normalised_text = trim(regexp_replace("text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's placement and checksum."""
    pieces = packing.split_into_pieces(
        read_table(spark, data_dir, "documents"), default_tokenizer_path()
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality-rule verdict, using ``source`` as the host."""
    verdicts_df = quality_rules.evaluate_documents(
        read_table(spark, data_dir, "documents")
    )
    n_removed_lines = size("removed_lines").cast("long")
    return verdicts_df.withColumn("n_removed_lines", n_removed_lines).drop(
        "removed_lines"
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's offset and checksum."""
    path = new_temp_path(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, path, default_tokenizer_path())
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text, how much, and from how many items."""
    documents = read_table(spark, data_dir, "documents")
    return decontamination.measure_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences; the ``base`` columns count and locate verbatim mentions."""
    licenses_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    mentions = F.filter(
        "matches", lambda match: (match["kind"] == MENTION) & match["verbatim"]
    )
    return licenses_df.withColumn("base", mentions).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(licenses.extract_labels(col("base")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations for each language."""
    return collocations.find_collocations(read_table(spark, data_dir, "documents"))


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
