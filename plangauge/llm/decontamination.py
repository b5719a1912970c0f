"""Detect benchmark text in training documents using spaced seeds and only built-in functions.

A seed hashes the tokens at the ones of a fixed mask and ignores those at its zeros (Ma, Tromp and
Li, 2002), so it tolerates substituted words. The masks are lossless: wherever the allowed
substitutions fall in a window, at least one mask avoids them all. Benchmark seeds are joined to
document seeds, and the window around each hit is verified token by token.

Documents are scanned once and never shuffled. Their seeds first pass through a Bloom filter of
bounded size, so only candidate hits reach the join, regardless of benchmark size.

A hit refers to a *class* of items rather than to individual items. Items that share a window form a
class. Windows with a hot seed (one shared by many windows, as in templated items) are instead
grouped by denser masks, one per overlap pattern. A membership table maps classes to items.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    from_json,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from plangauge.llm.bloom import MAX_WORDS, BloomFilter, join_findings
from plangauge.llm.documents import select_texts, pack_row
from plangauge.llm.seed_masks import OverlapConfig, visible_positions
from plangauge.operators.joins import join_hot
from plangauge.operators.reshape import union_by_name
from plangauge.runtime.workspace import materialize

# Scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
    r"\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)


@dataclass(frozen=True)
class BenchmarkMatches:
    """All overlaps, represented by class without expanding to document-item pairs.

    Attributes:
        windows: ``doc_id, start, length, class_id, substitutions``. The window matches each item
            in the class with at most that many substitutions.
        members: ``class_id, item_id``.
    """

    windows: DataFrame
    members: DataFrame


def match_benchmark(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> BenchmarkMatches:
    """Search the documents for benchmark items (``item_id, text``).

    A token is a lowercased run of letters and digits, or one character of a script without spaces.
    Null texts have no tokens. Items with the same ID, including null, are treated as one item.
    """
    item_windows = materialize(_build_benchmark_windows(benchmark, config))
    lengths = item_windows.agg(collect_set(size("wanted"))).first()[0] or [
        config.window
    ]
    seeds = materialize(
        _explode_seeds(item_windows.drop("item_id").distinct(), config, lengths)
    )
    candidates = materialize(
        _find_candidate_hits(select_texts(documents), seeds, config, lengths)
    )
    members = item_windows.select("class_id", "item_id")

    seed_counts = seeds.groupBy("seed").agg(
        count("*").alias("n"), collect_set("offset").alias("at")
    )
    hot_seeds = materialize(seed_counts.filter(col("n") > config.crowd).drop("n"))
    hits = []
    if not hot_seeds.isEmpty():
        flagged = materialize(
            join_hot(seeds, hot_seeds, "seed", "left", spread_by="class_id")
        )
        seeds = flagged.filter("at IS NULL").drop("at")
        masks = config.dense_masks(lengths)
        hot_windows = item_windows.join(
            flagged.filter("at IS NOT NULL"), "class_id", "left_semi"
        )
        dense_classes = materialize(_build_dense_classes(hot_windows, masks))
        members = union_by_name([members, dense_classes.select(members.columns)])
        hits.append(
            _match_hot_seeds(candidates, hot_seeds, dense_classes, config, masks)
        )
    hits.append(
        _align_hits(
            join_hot(candidates, seeds, "seed", "inner", spread_by="doc_id"), config
        )
    )
    return BenchmarkMatches(
        union_by_name(_verify_hits(df, config) for df in hits), members
    )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Expand ``BenchmarkMatches`` to one row per overlapping document window and item.

    Returns ``doc_id, item_id``, the window's ``start`` (0-based) and ``length`` in tokens, and its
    minimum ``substitutions``. The output is large when many documents quote a template shared by
    many items; ``measure_contamination`` computes counts without generating these rows.
    """
    matches = match_benchmark(documents, benchmark, config)
    windows = materialize(matches.windows.distinct())
    pairs = join_hot(windows, matches.members, "class_id", "inner", spread_by="doc_id")
    grouped = pairs.groupBy("doc_id", "item_id", "start", "length")
    return grouped.agg(F.min("substitutions").alias("substitutions"))


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_windows, n_items, first_item_id`` for each input row.

    ``first_item_id`` is the smallest matching item ID, and windows are counted by distinct start
    position. Null and empty texts are clean, as are all documents if the benchmark is empty. Rows
    with the same ID, including null, are evaluated together.
    """
    matches = match_benchmark(documents, benchmark, config)
    doc_matches = matches.windows.groupBy("doc_id").agg(
        size(collect_set("start")).cast("long").alias("n_windows"),
        sort_array(collect_set("class_id")).alias("classes"),
    )
    doc_matches = materialize(doc_matches.withColumn("profile", xxhash64("classes")))
    item_counts = materialize(
        _count_items_per_profile(doc_matches, matches.members, config.crowd)
    )
    doc_stats = join_hot(
        doc_matches.drop("classes"), item_counts, "profile", "inner", spread_by="doc_id"
    )
    doc_ids = select_texts(documents).select("doc_id")
    return join_findings(
        doc_ids, materialize(doc_stats.drop("profile")), ["doc_id"]
    ).selectExpr(
        "doc_id",
        "n_windows IS NOT NULL AS contaminated",
        "zeroifnull(n_windows) AS n_windows",
        "zeroifnull(n_items) AS n_items",
        "first_item_id",
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents that ``measure_contamination`` reports as clean, with all columns."""
    windows = match_benchmark(documents, benchmark, config).windows
    contaminated_ids = materialize(
        windows.selectExpr("doc_id", "true AS found").distinct()
    )
    rows = select_texts(documents, pack_row()).drop("text")
    return (
        join_findings(rows, contaminated_ids, ["doc_id"])
        .filter("found IS NULL")
        .select("row.*")
    )


def find_skipped_items(
    benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``item_id, n_tokens`` for items with fewer than ``config.shortest`` tokens.

    By default, only items with no tokens are skipped.
    """
    token_counts = benchmark.select("item_id", size(_tokenize_text()).alias("n_tokens"))
    return token_counts.filter(col("n_tokens") < config.shortest)


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each item's distinct token windows as ``item_id, wanted, class_id``."""
    items = benchmark.select("item_id", _tokenize_text().alias("tokens"))
    starts = sequence(lit(1), greatest(size("tokens") - config.window + 1, lit(1)))
    return (
        items.filter(size("tokens") >= config.shortest)
        .withColumn("start", explode(starts))
        .select("item_id", F.slice("tokens", "start", config.window).alias("wanted"))
        .distinct()
        .withColumn("class_id", xxhash64("wanted"))
    )


def _explode_seeds(
    windows: DataFrame, config: OverlapConfig, lengths: Sequence[int]
) -> DataFrame:
    """Explode each window into one row per ``seed, offset`` required for its length."""

    def build_seed_struct(mask: str, offset: int) -> Column:
        seed = _seed_hash("wanted", mask, lit(offset))
        return struct(seed.alias("seed"), lit(offset).alias("offset"))

    seeds_by_length = (
        when(
            size("wanted") == n,
            array(
                *(build_seed_struct(*placement) for placement in config.placements(n))
            ),
        )
        for n in lengths
    )
    return windows.select("*", inline(coalesce(*seeds_by_length)))


def _find_candidate_hits(
    texts: DataFrame, seeds: DataFrame, config: OverlapConfig, lengths: Sequence[int]
) -> DataFrame:
    """Return document seeds that pass the Bloom filter, with their ``place`` and ``context``."""
    masks, offsets = zip(
        *(placement for length in lengths for placement in config.placements(length))
    )
    seed_hashes = (
        _seed_hash("tokens", mask, col("place")) for mask in sorted(set(masks))
    )
    probes = (
        texts.select("doc_id", _tokenize_text().alias("tokens"))
        .withColumn("place", explode(sequence(lit(0), size("tokens"))))
        .withColumn("seed", explode(array(*seed_hashes)))
    )
    context_start = greatest(col("place") - max(offsets), lit(0))
    return (
        BloomFilter(seeds, ["seed"], MAX_WORDS)
        .passing(probes)
        .select(
            "doc_id",
            "seed",
            "place",
            context_start.alias("context_start"),
            F.slice("tokens", context_start + 1, max(offsets) + config.window).alias(
                "context"
            ),
        )
    )


def _build_dense_classes(item_windows: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Apply each dense mask to the benchmark windows, replacing masked-out tokens with null."""
    masked = _apply_masks(item_windows, "wanted", masks).filter(
        "size(visible) = size(wanted)"
    )
    return masked.selectExpr("class_id", "item_id", "visible AS wanted").distinct()


def _match_hot_seeds(
    candidates: DataFrame,
    hot_seeds: DataFrame,
    dense_classes: DataFrame,
    config: OverlapConfig,
    masks: Sequence[str],
) -> DataFrame:
    """Join the window around each hot-seed hit to at most one dense class per mask."""
    hot_hits = join_hot(candidates, hot_seeds, "seed", "inner", spread_by="doc_id")
    windows = _align_hits(hot_hits.withColumn("offset", explode("at")), config)
    windows = materialize(windows.select("doc_id", "start", "seen").distinct())
    classes = materialize(dense_classes.select("class_id", "wanted").distinct())
    probes = _apply_masks(windows, "seen", masks)
    return join_hot(probes, classes, "class_id", "inner", spread_by="doc_id")


def _apply_masks(
    windows: DataFrame, tokens_col: str, masks: Sequence[str]
) -> DataFrame:
    """Explode each row by mask, adding the ``visible`` tokens and their ``class_id``."""

    def mask_token(bit: Column, index: Column) -> Column:
        return when(bit == 1, get(tokens_col, index))

    masks_json = lit(json.dumps([list(map(int, mask)) for mask in masks]))
    masked = windows.withColumn(
        "mask", explode(from_json(masks_json, "array<array<int>>"))
    )
    masked = masked.withColumn("visible", transform("mask", mask_token))
    return masked.withColumn("class_id", xxhash64("mask", "visible"))


def _align_hits(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Add each hit's window ``start`` and tokens (``seen``), aligned by the seed's ``offset``."""
    window_tokens = F.slice(
        "context", expr("greatest(start - context_start, 0) + 1"), config.window
    )
    aligned = hits.withColumn("start", expr("place - offset")).filter("start >= 0")
    return aligned.withColumn("seen", window_tokens)


def _verify_hits(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep hits whose ``seen`` tokens match ``wanted`` within the substitution limit.

    Masked-out tokens count as substitutions.
    """
    compared = hits.filter("size(seen) >= size(wanted)").selectExpr(
        "doc_id",
        "start",
        "size(wanted) AS length",
        "class_id",
        "size(filter(wanted, (token, at) -> NOT token <=> get(seen, at))) AS substitutions",
    )
    return compared.filter(
        f"substitutions * {config.window} <= {config.substitutions} * length"
    )


def _count_items_per_profile(
    doc_matches: DataFrame, members: DataFrame, size_threshold: int
) -> DataFrame:
    """Compute ``n_items`` and ``first_item_id`` per ``profile``, a distinct set of ``classes``.

    Profiles with the same large classes share a *core*, whose items are expanded only once. Each
    profile then adds the items from its small classes that are not already in its core.
    """

    def expand_to_items(df: DataFrame, classes_col: str, *key_cols: str) -> DataFrame:
        exploded = df.select(*key_cols, explode(classes_col).alias("class_id"))
        items = join_hot(exploded, members, "class_id", "inner", spread_by=key_cols[0])
        return items.select(
            *key_cols, "item_id", xxhash64("core", "item_id").alias("pair")
        ).distinct()

    large_classes = materialize(
        members.groupBy("class_id").count().filter(col("count") > size_threshold)
    )
    classes = doc_matches.select("profile", explode("classes").alias("class_id"))
    grouped = join_hot(
        classes, large_classes, "class_id", "left", spread_by="profile"
    ).groupBy("profile")
    profiles = grouped.agg(
        expr(
            "sort_array(collect_set(class_id) FILTER (WHERE count IS NOT NULL)) AS large"
        ),
        expr("collect_set(class_id) FILTER (WHERE count IS NULL) AS small"),
    )
    profiles = materialize(profiles.withColumn("core", xxhash64("large")))
    core_items = materialize(
        expand_to_items(profiles.select("core", "large").distinct(), "large", "core")
    )
    small_class_items = expand_to_items(profiles, "small", "profile", "core")
    core_pairs = core_items.selectExpr("pair", "true AS known")
    small_class_items = join_hot(
        small_class_items, core_pairs, "pair", "left", spread_by="profile"
    )

    core_aggs = count("*").alias("n"), F.min("item_id").alias("item_id")
    core_stats = core_items.groupBy("core").agg(*core_aggs)
    partial_counts = [
        join_hot(
            profiles.select("profile", "core"),
            core_stats,
            "core",
            "inner",
            spread_by="profile",
        ),
        small_class_items.filter("known IS NULL").withColumn("n", lit(1)),
    ]
    profile_aggs = F.sum("n").alias("n_items"), F.min("item_id").alias("first_item_id")
    return union_by_name(partial_counts).groupBy("profile").agg(*profile_aggs)


def _tokenize_text() -> Column:
    text = lower(coalesce("text", lit("")))
    padded = regexp_replace(text, rf"[{_UNSPACED_SCRIPT_RANGES}]\p{{M}}*", " $0 ")
    # A cheap single-range check rules out unspaced scripts, so most texts skip the replacement.
    spaced = when(text.rlike(r"[\x{0E00}-\x{3FFFF}]"), padded).otherwise(text)
    return array_remove(split(spaced, r"[^\p{L}\p{N}\p{M}]+"), "")


def _seed_hash(tokens_col: str, mask: str, start: Column) -> Column:
    """Hash the tokens selected by ``mask`` when it is applied at position ``start``."""
    return xxhash64(
        xxhash64(lit(mask)),
        *(get(tokens_col, start + i) for i in visible_positions(mask)),
    )
