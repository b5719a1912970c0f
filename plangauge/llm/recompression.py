"""Recompression (Jeż, 2015): a parse that gives equal substrings the same interior symbols.

Each level replaces every run of one symbol with a new symbol, then makes two passes that merge each
adjacent "left" and "right" symbol, with sides assigned by hashing the symbol ids. Each level is one
Spark round: blocks emit candidate symbols as hashes of their children, and the candidates are
aggregated across the corpus and assigned global ids. A symbol that occurs only once gets no id.

Only the ends of a window can be parsed differently between occurrences. At each step, trimming the
boundary symbols that could merge with a symbol outside the window leaves an interior that depends
only on the window's words. A window with an interior symbol that has no id therefore cannot be a
duplicate and is pruned. Two windows are equal if and only if their interiors and trimmed symbols
match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from plangauge.llm import blocks, cells
from plangauge.llm.arrays import lengths_to_offsets, mix64, pair_hash, run_start_mask
from plangauge.llm.cells import ShufflePlan
from plangauge.llm.documents import Words
from plangauge.runtime.workspace import materialize_and_clean_up

SIGNATURE_DTYPE = "S16"

_STEPS_PER_LEVEL = 3
_NO_ID = np.iinfo(np.int64).max


def count_levels(window_size: int) -> int:
    """Return the number of levels that shrink an interior to a few symbols; each roughly halves it."""
    return max((window_size - 1).bit_length() - 3, 1)


def recompress(
    blocks_df: DataFrame, shuffle_plan: ShufflePlan, window_size: int, levels: int
) -> DataFrame:
    """Return each ``block`` of documents with its serialized ``parse`` after ``levels`` rounds.

    Each round is written to the shared directory and deleted once the next has been materialized.
    """
    if not levels:
        return blocks_df

    def emit_candidates(block: dict) -> blocks.Columns:
        candidate_counts = np.unique(
            Parse.of(block, window_size).proposals(levels), return_counts=True
        )
        return cells.partition_into_cells(
            block["block"], *candidate_counts, shuffle_plan.fan
        )

    def advance_parse(block: dict, global_ids: np.ndarray) -> blocks.Columns:
        parse = Parse.of(block, window_size).risen(levels, global_ids.view(np.uint64))
        return {
            "block": [block["block"]],
            "parse": [blocks.serialize_arrays(**vars(parse))],
        }

    def build_level() -> DataFrame:
        previous_df = recompress(blocks_df, shuffle_plan, window_size, levels - 1)
        candidates_df = blocks.map_blocks(
            previous_df, emit_candidates, cells.CELL_SCHEMA
        )
        global_ids = blocks.store_and_release(
            cells.name_repeated_keys(candidates_df, shuffle_plan)
        )
        return blocks.map_blocks(
            previous_df, advance_parse, "block long, parse binary", [global_ids]
        )

    return materialize_and_clean_up(
        blocks_df.sparkSession, build_level, blocks.PRECOMPRESSED_WRITE_OPTIONS
    )


@dataclass(frozen=True)
class Parse:
    """A block's symbols at one level, and the windows that may still be duplicates.

    Attributes:
        names: the concatenated symbol ids of all texts.
        starts, ids: each window's word offset in the block, and its ``doc_id``; nulls sort last.
        low, end: each window's interior as a slice of ``names``, which may be empty.
        peeled: for each window, a digest of the symbols trimmed so far, including step and side.
    """

    names: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    low: np.ndarray
    end: np.ndarray
    peeled: np.ndarray

    @classmethod
    def of(cls, block: dict, window_size: int) -> Parse:
        """Load the block's stored parse, or build the initial one from its documents' words."""
        if "parse" in block:
            return cls(**blocks.deserialize_arrays(block["parse"]))
        batch = blocks.deserialize_batch(block["documents"])
        words = Words.of(batch["text"])
        starts, row_idx = words.windows(window_size)
        doc_ids = batch["doc_id"].fill_null(_NO_ID).to_numpy()[row_idx]
        starts = starts.astype(np.int32)
        initial_digests = np.zeros(len(starts), np.uint64)
        return cls(
            words.hashes(),
            starts,
            doc_ids,
            starts,
            starts + window_size,
            initial_digests,
        )

    def proposals(self, level: int) -> np.ndarray:
        """Return the next level's candidate symbols, each as a hash of its children."""
        return self._steps(level)[-1].parents

    def risen(self, level: int, global_ids: np.ndarray) -> Parse:
        """Build the next level from the global id (or zero) of each distinct candidate, in sorted order."""
        steps = self._steps(level)
        symbol_ids = global_ids[np.unique(steps[-1].parents, return_inverse=True)[1]]
        low, end = self.low, self.end
        for step in steps:
            low, end = step.interior(low, end)
        singletons_before = lengths_to_offsets(symbol_ids == 0)
        active_idx = np.flatnonzero(singletons_before[end] <= singletons_before[low])

        low = self.low[active_idx]
        end = self.end[active_idx]
        trimmed_digests = self.peeled[active_idx]
        for step in steps:
            trimmed_digests += step.peelings(low, end)
            low, end = step.interior(low, end)
        symbol_ids, low, end = _extract_interiors(symbol_ids, low, end)
        return Parse(
            symbol_ids,
            self.starts[active_idx],
            self.ids[active_idx],
            low,
            end,
            trimmed_digests,
        )

    def signatures(self) -> np.ndarray:
        """Return each window's signature: 64 bits for its trimmed symbols and 64 for its interior."""
        interior_hashes = np.zeros(len(self.low), np.uint64)
        positions = self.low.copy()
        active_idx = np.arange(len(positions))
        while len(
            active_idx := active_idx[positions[active_idx] < self.end[active_idx]]
        ):
            interior_hashes[active_idx] = pair_hash(
                interior_hashes[active_idx], self.names[positions[active_idx]]
            )
            positions[active_idx] += 1
        return (
            np.stack([self.peeled + interior_hashes, interior_hashes], axis=1)
            .view(SIGNATURE_DTYPE)
            .ravel()
        )

    def _steps(self, level: int) -> list[_MergeStep]:
        first_step = level * _STEPS_PER_LEVEL
        steps = [_merge_runs(mix64(self.names), first_step)]
        for step_number in range(first_step + 1, first_step + _STEPS_PER_LEVEL):
            steps.append(_merge_pairs(steps[-1].parents, step_number))
        return steps


@dataclass(frozen=True)
class _MergeStep:
    """One merge of ``symbols`` into ``parents``, whose start offsets are in ``bounds``.

    ``lows`` maps an interior's start offset in ``symbols`` to its start offset in ``parents``.
    ``ends`` does the same for its exclusive end offset.
    """

    number: int
    symbols: np.ndarray
    parents: np.ndarray
    bounds: np.ndarray
    lows: np.ndarray
    ends: np.ndarray

    def interior(
        self, low: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map slices of ``symbols`` to slices of ``parents``; empty slices stay empty."""
        return self.lows.take(low), self.ends.take(end)

    def peelings(self, low: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash each slice's two boundary symbols and the count trimmed from each side; 0 if empty."""
        if not len(self.symbols):
            return np.zeros(len(low), np.uint64)
        inner_low, inner_end = (
            self.bounds[parent_idx] for parent_idx in self.interior(low, end)
        )
        sides = (low, np.minimum(inner_low, end) - low), (
            end - 1,
            end - np.maximum(inner_end, low),
        )
        digest = np.full(len(low), self.number, np.uint64)
        for positions, n_trimmed in sides:
            symbol = self.symbols.take(positions, mode="clip")
            digest = pair_hash(pair_hash(digest, symbol), n_trimmed.astype(np.uint64))
        return digest * (low < end)


def _merge_runs(symbols: np.ndarray, step_number: int) -> _MergeStep:
    """Merge runs of equal symbols, trimming the first and last run from each interior."""
    is_head = run_start_mask(symbols)
    bounds = np.append(np.flatnonzero(is_head), len(symbols))
    heads_before = lengths_to_offsets(is_head)
    parents = symbols[is_head]
    lengths = np.diff(bounds).astype(np.uint64)
    run_idx = np.flatnonzero(lengths > 1)
    parents[run_idx] = pair_hash(parents[run_idx], lengths[run_idx])
    lows = np.append(heads_before[1:], len(parents))
    ends = np.maximum(heads_before - 1, 0)
    return _MergeStep(step_number, symbols, parents, bounds, lows, ends)


def _merge_pairs(symbols: np.ndarray, step_number: int) -> _MergeStep:
    """Merge left-right pairs, trimming any leading right and trailing left symbol from each interior."""
    multiplier = mix64(np.array([step_number], np.uint64)) | np.uint64(1)
    is_left = (symbols * multiplier).view(np.int64) < 0
    is_head = np.ones(len(symbols), bool)
    is_head[1:] = is_left[1:] | ~is_left[:-1]
    bounds = np.append(np.flatnonzero(is_head), len(symbols))
    heads_before = lengths_to_offsets(is_head)
    parents = symbols[bounds[:-1]]
    right_idx = np.flatnonzero(~is_head)
    parents[heads_before[right_idx] - 1] = pair_hash(
        symbols[right_idx - 1], symbols[right_idx]
    )
    stable_bounds = heads_before[1:] - is_left
    lows = np.append(stable_bounds, len(parents))
    ends = np.append(0, stable_bounds)
    return _MergeStep(step_number, symbols, parents, bounds, lows, ends)


def _extract_interiors(
    symbol_ids: np.ndarray, low: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbols covered by at least one slice, with the slices reindexed to match."""
    end = np.maximum(low, end)
    start_counts, end_counts = (
        np.bincount(offsets, minlength=len(symbol_ids) + 1) for offsets in (low, end)
    )
    is_covered = np.cumsum(start_counts - end_counts)[:-1] > 0
    new_offsets = lengths_to_offsets(is_covered).astype(np.int32)
    return symbol_ids[is_covered], new_offsets[low], new_offsets[end]
