"""Per-language collocation extraction from the n-grams of a corpus.

Most n-grams are rare, and counting them all as strings would shuffle many times the corpus size.
Instead they are counted one length at a time, and each frequent n-gram gets an integer ID (the
``name`` column). A phrase can only be frequent if its prefix (all but the last word) and its suffix
(all but the first) are. Only those phrases are shuffled, encoded as a prefix ID and a last-word ID.

Each hash partition merges its input into a Misra-Gries summary (Misra and Gries, 1982; Agarwal
et al., 2012). A summary's capacity exceeds its partition's total count divided by the threshold, so
it contains every frequent n-gram. A second pass counts the candidates exactly. Keys map one-to-one
to n-grams, so hashing does not affect the result, and each phrase is decoded to text only once,
however many blocks contain it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    split,
    struct,
    xxhash64,
)

from plangauge.llm import blocks, cells
from plangauge.llm.arrays import lengths_to_offsets, run_start_mask
from plangauge.llm.cells import MAX_FANOUT, ShufflePlan
from plangauge.llm.documents import (
    BATCH_BYTES,
    Words,
    optional_column,
    normalize_texts,
    small_transfers,
    select_texts,
)
from plangauge.operators.joins import join_hot, lookup
from plangauge.operators.reshape import union_by_name
from plangauge.runtime.workspace import materialize, materialize_and_clean_up

UNKNOWN_LANGUAGE = "und"

# An ID pair is packed into one uint64 up to this many possible pairs, and into two beyond that.
_MAX_PAIRS = 2**64

# Spreads ID pairs across hash partitions. The multiplier is odd, so it is invertible modulo 2**64.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Partitions per language at each top-k stage. Each stage merges the top rows of the previous one.
_RANKING_PARTITIONS = (4096, 64, 4)


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation extraction.

    Attributes:
        max_words, min_count: a candidate has 2 to ``max_words`` words and occurs at least
            ``min_count`` times.
        nested_percent: a candidate is dropped if it is contained in a longer candidate, dropped or
            not, that has at least this percentage of its count.
        top: the maximum number of phrases reported per language.
    """

    max_words: int = 3
    min_count: int = 10
    nested_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("a phrase has at least two words and occurs at least once")


def find_collocations(
    documents: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    block_bytes: int = BATCH_BYTES,
    max_fan: int = MAX_FANOUT,
) -> DataFrame:
    """Return each language's top phrases as ``lang, rank`` (1-based), ``phrase, a, l, r, n, score``.

    ``a`` is the phrase count and ``n`` is the language's total word count. Splitting the phrase
    gives two parts with counts ``l`` and ``r``, and the exact score ``1e6 * a * a // (l * r)``. The
    lowest-scoring split is used, with ties going to the first. Phrases are ranked by score, then by
    count, both descending, then by their bytes. See ``count_frequent_ngrams`` for tokenization.
    Languages without candidates and empty inputs produce no rows.
    """
    counts = count_frequent_ngrams(
        documents, config, block_bytes, max_fan, with_ceiling=True
    )
    candidates = counts.filter("phrase LIKE '% %'").withColumnRenamed("count", "a")
    pruned = _prune_candidates(
        materialize(_drop_nested_candidates(candidates, config)), config.top
    )
    scored = _score_weakest_splits(materialize(pruned), counts)
    for n_partitions in _RANKING_PARTITIONS:
        scored = _rank_top_phrases(
            scored, config.top, "lang", pmod(xxhash64("phrase"), lit(n_partitions))
        )
    top_phrases = _rank_top_phrases(scored, config.top, "lang")
    totals = counts.filter("phrase = ''").select("lang", col("count").alias("n"))
    return top_phrases.join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def count_frequent_ngrams(
    documents: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    block_bytes: int = BATCH_BYTES,
    max_fan: int = MAX_FANOUT,
    with_ceiling: bool = False,
) -> DataFrame:
    """Return exact counts of frequent words and phrases, materialized as ``lang, phrase, count``.

    ASCII letters are lowercased, texts are split on ``PHRASE_DELIMITERS``, and words are separated
    by spaces and tabs. Overlapping occurrences and duplicate rows are all counted. The empty phrase
    holds the total word count. Null text is treated as empty, and a null or missing ``lang`` as
    ``und``. ``block_bytes`` and ``max_fan`` bound task memory and do not affect the result.
    ``with_ceiling`` adds a ``ceiling`` column: the score of the split before the phrase's last word.
    """
    lang = coalesce(optional_column(documents, "lang"), lit(UNKNOWN_LANGUAGE))
    texts = select_texts(documents, F.hex(lang).alias("lang")).drop("doc_id")

    def find_candidate_keys(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        summary = MisraGriesSummary.of(
            keys, counts, capacity=int(counts.sum()) // config.min_count + 1
        )
        return summary.possibly_reaching(config.min_count)

    def count_all_lengths() -> DataFrame:
        stored_blocks = blocks.store_blocks(
            texts, block_bytes, _encode_terms, "terms binary, places binary"
        )
        plan = ShufflePlan.of(stored_blocks.count(), max_fan)
        count_args = plan, find_candidate_keys, config.min_count
        table, ids = cells.assign_frequent_key_ids(
            _build_word_cells(stored_blocks, plan), *count_args, cells.TEXT
        )
        ngrams, rounds = [_decode_words(table)], []
        for length in range(2, config.max_words + 1):
            ngrams[-1] = materialize(ngrams[-1])
            encoder = _PairKeyEncoder.of(ngrams[-1], ngrams[0])
            rounds.append((ids, encoder))
            phrase_cells = _build_phrase_cells(stored_blocks, rounds, plan)
            has_next = length < config.max_words
            table, ids = cells.assign_frequent_key_ids(
                phrase_cells, *count_args, encoder.key_type, has_next
            )
            ngrams.append(_decode_phrases(table, encoder, ngrams[-1], ngrams[0]))
        return union_by_name(ngrams).select(
            "lang", "phrase", "count", *["ceiling"] * with_ceiling
        )

    with small_transfers(documents.sparkSession):
        return materialize_and_clean_up(documents.sparkSession, count_all_lengths)


@dataclass(frozen=True)
class MisraGriesSummary:
    """A Misra-Gries summary that undercounts each key (zero if absent) by at most ``error``.

    Each unit of error decrements more than ``capacity`` counters, so the error is at most the total
    count divided by ``capacity + 1``, regardless of merge order.
    """

    keys: np.ndarray
    counts: np.ndarray
    error: int = 0

    @classmethod
    def of(
        cls, keys: np.ndarray, counts: np.ndarray, capacity: int
    ) -> MisraGriesSummary:
        """Build a summary from weighted keys, merging them in chunks of ``capacity``."""
        summary = cls(keys[:0], counts[:0])
        for start in range(0, len(keys), capacity):
            chunk = slice(start, start + capacity)
            summary = summary.merged(cls(keys[chunk], counts[chunk]), capacity)
        return summary

    def merged(self, other: MisraGriesSummary, capacity: int) -> MisraGriesSummary:
        """Sum the counters by key, then decrement them all until at most ``capacity`` remain."""
        combined = np.append(self.keys, other.keys), np.append(
            self.counts, other.counts
        )
        keys, counts, _ = cells.group_by_key(*combined, np.add)
        excess = len(keys) - capacity
        decrement = (
            int(np.partition(counts, excess - 1)[excess - 1]) if excess > 0 else 0
        )
        keep = counts > decrement
        return MisraGriesSummary(
            keys[keep], counts[keep] - decrement, self.error + other.error + decrement
        )

    def possibly_reaching(self, threshold: int) -> np.ndarray:
        """Return a superset of the keys whose true count reaches a threshold above ``error``."""
        return self.keys[self.counts + self.error >= threshold]


@dataclass(frozen=True)
class _PairKeyEncoder:
    """Encodes a phrase's prefix ID and last-word ID as one key. Word IDs are less than ``base``."""

    base: int
    key_type: str

    @classmethod
    def of(cls, prefixes: DataFrame, words: DataFrame) -> _PairKeyEncoder:
        """Create an encoder with the narrowest key type that uniquely represents every ID pair."""
        limit, base = (
            (df.agg(F.max("name")).first()[0] or 0) + 1 for df in (prefixes, words)
        )
        return cls(base, "uint64" if limit * base <= _MAX_PAIRS else "S16")

    def keys(self, prefix_ids: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Encode each (prefix ID, word ID) pair as a key."""
        hashed = (prefix_ids * np.uint64(self.base) + words) * np.uint64(
            _HASH_MULTIPLIER
        )
        if self.key_type == "uint64":
            return hashed
        return (
            np.column_stack([hashed, prefix_ids])
            .astype(">u8")
            .view(self.key_type)
            .ravel()
        )

    def names(self, keys: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Decode keys into prefix IDs and word IDs."""
        inverse = np.uint64(pow(_HASH_MULTIPLIER, -1, 2**64))
        base = np.uint64(self.base)
        if self.key_type == "uint64":
            return np.divmod(np.frombuffer(keys, np.uint64) * inverse, base)
        hashed, prefix_ids = (
            np.frombuffer(keys, ">u8").astype(np.uint64).reshape(-1, 2).T
        )
        return prefix_ids, hashed * inverse - prefix_ids * base


def _encode_terms(batch: pa.RecordBatch) -> blocks.Columns:
    """Dictionary-encode a block as ``terms`` with their counts and per-token ``places``.

    ``places`` holds each token's term index and whether it starts a delimited fragment. A term has
    the form ``<hex language>:<word>``. The empty word holds the language's total word count.
    """
    fragments = pc.split_pattern(
        normalize_texts(batch["text"], PHRASE_DELIMITERS, b"\n"), "\n"
    )
    words = Words.of(fragments.flatten())
    languages = batch["lang"].dictionary_encode()
    fragment_langs = languages.indices.take(
        pc.list_parent_indices(fragments)
    ).to_numpy()
    # Arrow's pool would otherwise retain the memory of the split texts, which NumPy cannot reuse.
    del fragments
    pa.default_memory_pool().release_unused()
    token_langs = np.repeat(fragment_langs.astype(np.int64), words.lengths)
    pairs = pa.array(token_langs << 32 | words.codes).dictionary_encode()
    codes, (lang_codes, word_codes) = pairs.indices.to_numpy(), np.divmod(
        pairs.dictionary, 2**32
    )
    labels = languages.dictionary
    terms = [
        pc.binary_join_element_wise(
            labels.take(lang_codes), words.distinct.take(word_codes), ":"
        ),
        pc.binary_join_element_wise(labels, "", ":"),
    ]
    counts = np.append(
        np.bincount(codes), np.bincount(token_langs, minlength=len(labels))
    )
    terms, counts, term_indices = cells.group_by_key(
        pa.concat_arrays(terms), counts, np.add
    )
    is_fragment_start = np.zeros(len(codes) + 1, np.uint8)
    is_fragment_start[lengths_to_offsets(words.lengths)] = 1
    return {
        "terms": blocks.serialize_batch(
            pa.record_batch({"term": terms, "count": counts})
        ),
        "places": blocks.serialize_arrays(
            terms=term_indices.astype(np.int32)[codes], opens=is_fragment_start[:-1]
        ),
    }


def _build_word_cells(stored_blocks: DataFrame, plan: ShufflePlan) -> DataFrame:
    """Partition each block's terms and counts into shuffle cells."""

    def partition_block(block: dict) -> blocks.Columns:
        terms, counts = blocks.deserialize_batch(block["terms"]).columns
        return cells.partition_into_cells(
            block["block"], terms, counts.to_numpy(), plan.fan
        )

    return blocks.map_blocks(
        stored_blocks.drop("places"), partition_block, cells.CELL_SCHEMA
    )


def _build_phrase_cells(
    stored_blocks: DataFrame,
    rounds: list[tuple[DataFrame, _PairKeyEncoder]],
    plan: ShufflePlan,
) -> DataFrame:
    """Count candidate phrases of the next length and partition them into shuffle cells.

    ``rounds`` holds the ID assignments and the pair encoder for each shorter length.
    """
    id_assignments, encoders = zip(*rounds)

    def partition_block(
        block: dict, term_ids: np.ndarray, *phrase_ids_by_length: np.ndarray
    ) -> blocks.Columns:
        tokens = blocks.deserialize_arrays(block["places"])
        word_ids = term_ids.view(np.uint64)[tokens["terms"]]
        has_next = tokens["opens"][1:] == 0

        def extend_ngrams(
            ids: np.ndarray, length: int
        ) -> tuple[np.ndarray, np.ndarray]:
            positions = np.flatnonzero((ids[:-1] > 0) & (ids[1:] > 0) & has_next)
            return positions, encoders[length - 1].keys(
                ids[positions], word_ids[positions + length]
            )

        positions, keys = extend_ngrams(word_ids, 1)
        for length, phrase_ids in enumerate(phrase_ids_by_length, start=2):
            ids = np.zeros_like(word_ids)
            ids[positions] = phrase_ids[
                cells.group_by_key(keys, positions, np.minimum)[2]
            ]
            positions, keys = extend_ngrams(ids, length)
        keys.sort()
        bounds = np.flatnonzero(np.append(run_start_mask(keys), True))
        return cells.partition_into_cells(
            block["block"], keys[bounds[:-1]], np.diff(bounds), plan.fan
        )

    return blocks.map_blocks(
        stored_blocks.drop("terms"), partition_block, cells.CELL_SCHEMA, id_assignments
    )


def _decode_words(table: DataFrame) -> DataFrame:
    """Decode a table of frequent terms into ``name, count, lang, phrase`` rows."""

    def unpack_bucket(bucket: dict) -> blocks.Columns:
        ids, counts = np.frombuffer(bucket["values"], np.int64).reshape(2, -1)
        terms = cells.unpack_keys(pa.array([bucket["keys"]]), cells.TEXT)
        return {"name": ids, "count": counts, "term": terms}

    return blocks.map_blocks(
        table, unpack_bucket, "name long, count long, term string"
    ).selectExpr(
        "name",
        "count",
        "string(unhex(substring_index(term, ':', 1))) AS lang",
        "substring_index(term, ':', -1) AS phrase",
    )


def _decode_phrases(
    table: DataFrame, encoder: _PairKeyEncoder, prefixes: DataFrame, words: DataFrame
) -> DataFrame:
    """Decode frequent phrases by joining to their prefixes and last words. Hot keys are salted."""

    def unpack_bucket(bucket: dict) -> blocks.Columns:
        ids, counts = np.frombuffer(bucket["values"], np.int64).reshape(2, -1)
        prefix_ids, word_ids = (
            part.astype(np.int64) for part in encoder.names(bucket["keys"])
        )
        return {"name": ids, "count": counts, "start": prefix_ids, "word": word_ids}

    schema = "name long, count long, start long, word long"
    decoded = pairs = materialize(blocks.map_blocks(table, unpack_bucket, schema))
    for join_key, lookup_table in (
        ("word", words.selectExpr("name AS word", "phrase AS ending", "count AS r")),
        ("start", prefixes.selectExpr("name AS start", "lang", "phrase", "count AS l")),
    ):
        decoded = join_hot(
            decoded, lookup_table, join_key, "inner", spread_by="name", hot_in=pairs
        )
    phrase = concat_ws(" ", "phrase", "ending").alias("phrase")
    return decoded.select(
        "name", "count", "lang", phrase, _split_score("count").alias("ceiling")
    )


def _drop_nested_candidates(
    candidates: DataFrame, config: CollocationConfig
) -> DataFrame:
    """Drop candidates contained in a longer one with at least ``nested_percent`` of their count."""
    nested = (
        candidates.withColumn("words", split("phrase", " "))
        .filter("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS length")
        .selectExpr("*", "explode(sequence(1, size(words) - length + 1)) AS start")
        .groupBy(
            "lang", expr("array_join(slice(words, start, length), ' ')").alias("phrase")
        )
        .agg(F.max("a").alias("longer"))
    )
    joined = candidates.join(nested, ["lang", "phrase"], "left")
    return joined.filter(
        f"longer IS NULL OR 100 * longer < {config.nested_percent} * a"
    )


def _prune_candidates(candidates: DataFrame, top: int) -> DataFrame:
    """Drop candidates guaranteed to score below at least ``top`` others in their language.

    ``ceiling`` is an upper bound on a phrase's score and is exact for bigrams. Scores are at most
    one million, which bounds the number of rows per language in the window.
    """
    bigram_histogram = (
        candidates.filter("phrase NOT LIKE '% % %'").groupBy("lang", "ceiling").count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(desc("ceiling"))
    )
    valid_cutoffs = bigram_histogram.withColumn("as_good", cumulative_count).filter(
        col("as_good") >= top
    )
    cutoffs = materialize(
        valid_cutoffs.groupBy("lang").agg(F.max("ceiling").alias("bar"))
    )
    joined = lookup(candidates, cutoffs, "lang", "left", spread_by="phrase")
    return joined.filter("bar IS NULL OR ceiling >= bar").select("lang", "phrase", "a")


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the ``score, l, r`` of each candidate's lowest-scoring split. Hot keys are salted."""
    splits = candidates.selectExpr(
        "*", "size(split(phrase, ' ')) AS n_words"
    ).selectExpr("*", "explode(sequence(1, n_words - 1)) AS k")
    with_counts = splits
    for side, n_words in (("l", "k"), ("r", "k - n_words")):
        join_key = _term_key(expr(f"substring_index(phrase, ' ', {n_words})"))
        term_counts = counts.select(_term_key(col("phrase")), col("count").alias(side))
        hints = {"spread_by": "phrase", "hot_in": splits.select(join_key)}
        with_counts = join_hot(
            with_counts.select("*", join_key), term_counts, "term", "inner", **hints
        ).drop("term")
    weakest = F.min(struct(_split_score("a").alias("score"), "k", "l", "r")).alias(
        "cut"
    )
    return (
        with_counts.groupBy("lang", "phrase", "a")
        .agg(weakest)
        .select("*", "cut.*")
        .drop("cut")
    )


def _split_score(a: str) -> Column:
    """Score a split. Decimals are slow, so they are used only where a product may overflow."""
    return expr(
        f"IF({a} < {2**21} AND greatest(l, r) < {2**31}, 1000000 * {a} * {a} DIV (l * r),"
        f" 1000000 * CAST({a} AS DECIMAL(19)) * {a} DIV (CAST(l AS DECIMAL(19)) * r))"
    )


def _term_key(phrase: Column) -> Column:
    """Build a join key from phrase and language. Phrases never contain the newline separator."""
    return concat_ws("\n", phrase, "lang").alias("term")


def _rank_top_phrases(
    scored: DataFrame, top: int, *partition_cols: Column | str
) -> DataFrame:
    window = Window.partitionBy(*partition_cols).orderBy(
        desc("score"), desc("a"), "phrase"
    )
    ranked = scored.withColumn("rank", row_number().over(window).cast("long"))
    return ranked.filter(col("rank") <= top)
