"""Repair the structure of chat data with minimum-cost edits and record an audit trail.

Spark orders each conversation's turns, detects their faults and applies the edits. Only two
characters per turn are passed to the edit search, which is described in ``turn_edits``.

Turns are processed one *segment* at a time. A typical conversation is a single segment and needs
one shuffle. Longer ones are split by a range sort, and each segment is solved independently for
every pair of start and end states. The same search then runs over these small per-segment results
to choose the boundary states, so the result is the same as for the unsplit conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    first,
    floor,
    get,
    isnull,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_count,
    right,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from plangauge.llm import turn_edits
from plangauge.llm.blocks import LARGE_ROW_WRITE_OPTIONS
from plangauge.llm.turn_edits import BLANK, CLOSED, DUPLICATE, NOTHING, SOUND, TRUNCATED
from plangauge.operators.joins import join_hot, join_parents, sum_by
from plangauge.operators.reshape import union_by_name
from plangauge.runtime.shipping import ship_library
from plangauge.runtime.workspace import materialize

SEGMENT_BYTES = 2 << 20

# Fixed overhead added to each turn's size estimate, which bounds the number of turns per segment.
_TURN_OVERHEAD_BYTES = 256
_COUNT_COLUMNS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_PLAN_SCHEMA = "struct<cost: long, audit: string, plan: array<struct<edit: string, index: int, role: string>>>"
_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: long, edits: array<int>>>"
)


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments: ``whole`` holds unsplit conversations and ``parts`` holds split ones."""

    whole: DataFrame
    parts: DataFrame | None

    def turns(self) -> DataFrame:
        """Return the repaired turns as ``conv_id, position`` (0-based), ``role, text, edit, turn``.

        ``turn`` is the original turn number, or null for an inserted turn.
        """
        segments = [self.whole.withColumn("before", lit(0).cast("long"))]
        if self.parts is not None:
            offset = (F.sum("n_turns").over(_segment_window()) - col("n_turns")).alias(
                "before"
            )
            offsets = materialize(self.parts.select("segment", offset))
            segments.append(join_parents(self.parts, offsets, "segment"))
        rows = union_by_name(segments).select("conv_id", "before", posexplode("turns"))
        return rows.selectExpr("conv_id", "before + pos AS position", "col.*")

    def report(self, expected: DataFrame | None = None) -> DataFrame:
        """Return one row per ``conv_id`` with the faults found and the edits applied.

        * ``gaps``: count of missing turn numbers between the minimum and maximum;
        * ``blank, duplicate, truncated``: counts of turns, each classified by its first fault;
        * ``illegal``: adjacent role pairs other than system-user, user-assistant or assistant-user;
        * ``cost`` and ``audit``: the minimum-cost edits, with ties going to the first in ASCII order;
        * ``repaired_sha256``: digest of the repaired turns as ``role:text``, joined by newlines.

        Any ``conv_id`` in ``expected`` that has no turns is reported as an empty conversation.
        """
        digest = sha2(_transcript(), 256).alias("repaired_sha256")
        rows = self.whole.select("conv_id", *_COUNT_COLUMNS, "audit", digest)
        if self.parts is not None:
            rows = rows.unionByName(_aggregate_segment_reports(self.parts))
        if expected is None:
            return rows
        expected_ids = expected.select(col("conv_id").alias("listed")).distinct()
        joined = rows.join(expected_ids, expr("conv_id <=> listed"), "full")
        defaults = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
        with_ids = joined.withColumn("conv_id", coalesce("conv_id", "listed")).drop(
            "listed"
        )
        return with_ids.fillna({**dict.fromkeys(_COUNT_COLUMNS, 0), **defaults})


def repair_conversations(
    turns: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> RepairResult:
    """Repair each conversation in a table of ``conv_id, turn, role, text``.

    A turn is assigned the first fault that applies: blank, if it contains only ASCII whitespace;
    duplicate, if an earlier turn has the same role and text; truncated, if it does not end in ``.``,
    ``!`` or ``?``, ignoring whitespace. Roles are identified by their first letter.

    A null role or text is treated as a single space, and a null ``conv_id`` as a regular ID. Turns
    are ordered by number (nulls first), then role, then text, so a repeated row is a duplicate.
    Other columns are ignored, and empty input produces no rows. ``segment_bytes`` bounds task
    memory and does not affect the result.
    """
    ship_library(turns.sparkSession)
    rows = turns.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), ' ') AS role",
        "coalesce(string(text), ' ') AS text",
        "xxhash64(conv_id) AS key",
    )
    sizes = rows.groupBy("key").agg(F.sum(_estimate_turn_bytes()).alias("weight"))
    oversized = materialize(sizes.where(col("weight") > segment_bytes))
    if oversized.isEmpty():
        return RepairResult(_repair_whole_conversations(rows), None)
    flagged = join_hot(rows, oversized, "key", "left", spread_by="turn")
    parts = _repair_split_conversations(
        flagged.where("weight IS NOT NULL"), segment_bytes
    )
    return RepairResult(
        _repair_whole_conversations(flagged.where("weight IS NULL")), parts
    )


def _repair_whole_conversations(turns: DataFrame) -> DataFrame:
    occurrence = row_number().over(
        Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    )
    segments = _collect_segments(
        turns.repartition("conv_id").withColumn("seen", occurrence > 1), "conv_id"
    )
    boundary_cols = {
        "source": lit(NOTHING),
        "target": lit(CLOSED),
        "turn_before": lit(None).cast("long"),
        "initial_before": lit(""),
    }
    return _repair_segments(segments.withColumns(boundary_cols), "conv_id")


def _repair_split_conversations(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Split conversations into segments, repair them and materialize the result.

    Segment IDs increase in turn order; ``opening`` is the ID of a conversation's first segment.
    """
    segmented = materialize(_assign_segments(turns, segment_bytes))
    first_occurrences = segmented.groupBy("conv_id", "role", sha2("text", 256)).agg(
        F.min("place").alias("at")
    )
    flagged = segmented.join(first_occurrences.select("at"), expr("place = at"), "left")
    segments = _collect_segments(
        flagged.withColumn("seen", isnull("at")), "conv_id", "segment"
    )
    segments = materialize(segments, LARGE_ROW_WRITE_OPTIONS)

    window = _segment_window()
    boundaries = segments.select(
        "segment",
        first("segment").over(window).alias("opening"),
        lead("segment").over(window).isNull().alias("closing"),
        lag("last_turn").over(window).alias("turn_before"),
        lag(expr("right(initials, 1)"), default="")
        .over(window)
        .alias("initial_before"),
    )
    with_boundaries = join_parents(segments, materialize(boundaries), "segment")
    transitions = _apply_segment_udf(
        turn_edits.crossings, _TRANSITIONS_SCHEMA, "initials", "faults", "closing"
    )
    grouped = with_boundaries.select(
        "opening", "segment", transitions.alias("moves")
    ).groupBy("opening")
    states = materialize(
        grouped.applyInArrow(
            _resolve_boundary_states, "segment long, source long, target long"
        )
    )
    repaired = _repair_segments(
        join_parents(with_boundaries, states, "segment"),
        "conv_id",
        "opening",
        "segment",
    )
    return materialize(
        repaired.withColumn("n_turns", size("turns")), LARGE_ROW_WRITE_OPTIONS
    )


def _assign_segments(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Add an increasing row ID, ``place``, and a ``segment`` ID equal to its first turn's ``place``.

    Identical rows are interchangeable, so even a run of them is split, by input partition ID.
    """
    sort_cols = "conv_id", "turn", "role", "text"
    partitioned = turns.withColumn("reader", spark_partition_id()).repartitionByRange(
        *sort_cols, "reader"
    )
    id_cols = {"part": spark_partition_id(), "place": monotonically_increasing_id()}
    indexed = materialize(
        partitioned.sortWithinPartitions(*sort_cols)
        .select(*sort_cols)
        .withColumns(id_cols)
    )
    cumulative_bytes = F.sum(_estimate_turn_bytes()).over(
        Window.partitionBy("part", "conv_id").orderBy("place")
    )
    chunked = indexed.withColumn(
        "cut", floor((cumulative_bytes - _estimate_turn_bytes()) / segment_bytes)
    )
    segment_id = F.min("place").over(Window.partitionBy("part", "conv_id", "cut"))
    return chunked.select(*sort_cols, "place", segment_id.alias("segment"))


def _collect_segments(turns: DataFrame, *group_cols: str) -> DataFrame:
    """Collect each group's sorted turns into ``given``, with ``initials`` and ``faults`` strings."""
    last_char = right(btrim("text", lit(" \t\n\x0b\x0c\r")), lit(1))
    fault = (
        when(col("ending") == "", BLANK)
        .when(col("seen"), DUPLICATE)
        .when(col("ending").isin(".", "!", "?"), SOUND)
        .otherwise(TRUNCATED)
    )
    role_initial = expr(
        "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), '?') AS initial"
    )
    turn = struct("turn", "role", "text", "seen", role_initial, fault.alias("fault"))
    sorted_turns = sort_array(collect_list(turn)).alias("given")
    grouped = turns.withColumn("ending", last_char).groupBy(*group_cols)
    return grouped.agg(sorted_turns, F.max("turn").alias("last_turn")).withColumns(
        {
            "initials": array_join("given.initial", ""),
            "faults": array_join("given.fault", ""),
        }
    )


def _repair_segments(segments: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Apply each segment's edit plan and return its counts, ``audit`` and repaired ``turns``."""

    def apply_edit(step: Column) -> Column:
        original = get("given", step["index"])
        return struct(
            coalesce(step["role"], original["role"]).alias("role"),
            coalesce(original["text"], lit("")).alias("text"),
            step["edit"].alias("edit"),
            original["turn"].alias("turn"),
        )

    best_plan = _apply_segment_udf(
        turn_edits.plan_repair, _PLAN_SCHEMA, "initials", "faults", "source", "target"
    )
    turn_numbers = array_distinct(
        array_compact(array_append("given.turn", col("turn_before")))
    )
    fault_codes = {"blank": BLANK, "duplicate": DUPLICATE, "truncated": TRUNCATED}
    illegal_count = regexp_count(
        concat("initial_before", "initials"), lit("(?!su|ua|au).(?=.)")
    )
    return segments.withColumns({"best": best_plan, "numbers": turn_numbers}).select(
        *passthrough_cols,
        expr(
            "zeroifnull(array_max(numbers) - array_min(numbers) + 1 - size(numbers)) AS gaps"
        ),
        *(
            regexp_count("faults", lit(code)).cast("long").alias(name)
            for name, code in fault_codes.items()
        ),
        illegal_count.cast("long").alias("illegal"),
        "best.cost",
        "best.audit",
        transform("best.plan", apply_edit).alias("turns"),
    )


def _aggregate_segment_reports(segments: DataFrame) -> DataFrame:
    """Aggregate segment results into one report row per split conversation.

    SHA-256 is sequential, so each conversation's text is streamed through a single task.
    """
    segment_audits = sort_array(collect_list(struct("segment", "audit")))
    audit = array_join(segment_audits["audit"], "").alias("audit")
    transcripts = segments.select(
        "opening", "segment", _transcript().cast("binary").alias("lines")
    )
    transcripts = transcripts.repartition("opening").sortWithinPartitions("segment")
    digests = transcripts.mapInArrow(
        _compute_digests, "opening long, repaired_sha256 string"
    )
    totals = sum_by(segments, ["conv_id", "opening"], _COUNT_COLUMNS, audit)
    return totals.join(digests, "opening").drop("opening")


def _resolve_boundary_states(steps: pa.Table) -> pa.Table:
    steps = steps.sort_by("segment")
    transitions = (
        [tuple(transition.values()) for transition in row.as_py()]
        for row in steps["moves"]
    )
    states = turn_edits.find_boundary_states(transitions)
    return pa.table(
        {"segment": steps["segment"], "source": states[:-1], "target": states[1:]}
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for first_segment_id, group in groupby(segments, itemgetter("opening")):
        digest, separator = hashlib.sha256(), b""
        for lines in filter(None, map(itemgetter("lines"), group)):
            digest.update(separator + lines)
            separator = b"\n"
        yield pa.record_batch(
            {"opening": [first_segment_id], "repaired_sha256": [digest.hexdigest()]}
        )


def _apply_segment_udf(solver: Callable, return_type: str, *columns: str) -> Column:
    """Apply ``solver`` to a segment's small columns as an Arrow UDF."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def solve_batch(*arrays: pa.Array) -> pa.Array:
        inputs = list(zip(*(array.to_pylist() for array in arrays)))
        results = {args: solver(*args) for args in set(inputs)}
        return pa.array([results[args] for args in inputs], arrow_type)

    return arrow_udf(solve_batch, spark_type)(*columns)


def _segment_window() -> WindowSpec:
    """Return a window over a conversation's segments.

    It holds only one small row per segment, and a segment covers megabytes of text.
    """
    return Window.partitionBy("conv_id").orderBy("segment")


def _transcript() -> Column:
    return expr(
        r"array_join(transform(turns, it -> concat(it.role, ':', it.text)), '\n')"
    )


def _estimate_turn_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD_BYTES
    )
