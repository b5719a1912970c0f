"""Compile license templates into a single word-level nondeterministic finite automaton (NFA).

Templates use the markup of the SPDX License List:

* ``<<beginOptional>>`` and ``<<endOptional>>`` enclose an optional region and can be nested.
* ``<<var;match="...">>`` is a replaceable region; other attributes are ignored. Its pattern may
  contain literal text, ``|``, groups, ``?`` and wildcards. ``.{m,n}`` matches as many words as fit
  in n characters, and ``.+`` and ``.*`` match up to ``max_free_words``. A pattern with any other
  syntax is treated as a single wildcard of up to ``max_free_words`` words.

All other text is required and must match word for word. A word is a run of ASCII letters, digits
and non-ASCII characters, with A to Z lowercased, so whitespace, comment markers and ASCII
punctuation are ignored. So is typography: before matching, words are split further on curly
quotes, dashes, bullets, non-breaking spaces and similar non-ASCII marks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plangauge.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from plangauge.llm.documents import Words, normalize_texts

MAX_WILDCARD_WORDS = 30

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
# Unicode punctuation, symbols, spaces and invisible format characters.
_TYPOGRAPHY = r"[\p{P}\p{S}\p{Z}\p{Cf}]"
_TAG = re.compile(r"<<(beginOptional|endOptional|var)\b(.*?)>>", re.DOTALL)
_MATCH_ATTRIBUTE = re.compile(r'match="(.*?)"(?:;|$)', re.DOTALL)
_WORD_BREAK = re.compile(r"\\s\+?|\\[^\w\s]")
_LAZY_QUANTIFIER = re.compile(r"(?<=[*+}])\?")
_CHOICE = re.compile(r"\((?:\?:)?([^()?]*)\)(\??)|([^()|])(\?)")
_WILDCARD = re.compile(r"(\.(?:[*+]|\{\d*,(\d*)\}))")
_OTHER_SYNTAX = re.compile(r"[\\.^$*+?()\[\]{}]")

_START_STATE = 0
# Reserved symbols for wildcard edges and out-of-vocabulary words.
_ANY, _UNKNOWN = 0, 1
# Number of NFA runs simulated at once, which bounds memory for texts with many candidate starts.
_RUNS_PER_BATCH = 50_000


def split_license_words(texts: pa.Array) -> Words:
    """Normalize texts or templates and split them into words."""
    return Words.of(normalize_texts(texts, _SEPARATORS, b" "))


@dataclass(frozen=True)
class NormalizedWords:
    """Automaton input: the original words split on typographic marks, with the marks removed.

    Attributes:
        places: for each entry in ``words``, the position of the original word it came from.
        marked: the sorted positions of the original words that contain a mark.
    """

    words: Words
    places: np.ndarray
    marked: np.ndarray

    @classmethod
    def of(cls, original: Words) -> NormalizedWords:
        """Split each distinct word once. Words that consist only of marks are dropped."""
        normalized = pc.replace_substring_regex(original.distinct, _TYPOGRAPHY, " ")
        has_mark = pc.not_equal(normalized, original.distinct).to_numpy(
            zero_copy_only=False
        )
        parts = Words.of(normalized)
        counts = parts.lengths[original.codes]
        codes = parts.codes[
            concat_ranges(lengths_to_offsets(parts.lengths)[original.codes], counts)
        ]
        lengths = np.diff(
            lengths_to_offsets(counts)[lengths_to_offsets(original.lengths)]
        )
        positions = np.repeat(np.arange(len(counts)), counts)
        marked_positions = np.flatnonzero(has_mark[original.codes])
        return cls(Words(parts.distinct, codes, lengths), positions, marked_positions)

    def as_written(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Map spans back to original word positions and flag those with no typographic marks."""
        starts = self.places[starts]
        ends = self.places[ends - 1] + 1
        return (
            starts,
            ends,
            self.marked.searchsorted(starts) == self.marked.searchsorted(ends),
        )


@dataclass(frozen=True)
class Automaton:
    """An NFA that matches all templates from a shared start state.

    Attributes:
        vocabulary: the word for each symbol.
        edges, targets: sorted ``state * len(vocabulary) + symbol`` keys and their target states.
        accepts: the index of the template each state accepts, or -1 for non-accepting states.
    """

    vocabulary: pa.Array
    edges: np.ndarray
    targets: np.ndarray
    accepts: np.ndarray

    @classmethod
    def of(
        cls, templates: Sequence[str], max_free_words: int = MAX_WILDCARD_WORDS
    ) -> Automaton:
        """Compile templates, rejecting any with unbalanced regions or no required words."""
        builder = _AutomatonBuilder(max_free_words)
        accepting_states = [builder.add(markup) for markup in templates]
        accepts = np.full(builder.n_states, -1)
        for template_index, states in enumerate(accepting_states):
            accepts[list(states)] = template_index
        sources, symbols, targets = (
            np.array(sorted(builder.edges), np.int64).reshape(-1, 3).T
        )
        vocabulary = pa.array([None, None, *builder.symbols], pa.string())
        return cls(vocabulary, sources * len(vocabulary) + symbols, targets, accepts)

    def search(self, words: Words) -> np.ndarray:
        """Return a (template index, start, end) row for every match within a single text."""
        code_to_symbol = (
            pc.index_in(words.distinct, self.vocabulary).fill_null(_UNKNOWN).to_numpy()
        )
        starts = np.flatnonzero(np.isin(code_to_symbol, self.edges)[words.codes])
        symbols = code_to_symbol[words.codes]
        doc_offsets = lengths_to_offsets(words.lengths)
        matches = [np.empty((0, 3), np.int64)]
        for offset in range(0, len(starts), _RUNS_PER_BATCH):
            matches.extend(
                self._run(
                    starts[offset : offset + _RUNS_PER_BATCH], symbols, doc_offsets
                )
            )
        return np.concatenate(matches)

    def _run(
        self, starts: np.ndarray, symbols: np.ndarray, doc_offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Simulate the NFA from all ``starts``, one word at a time, until no run is active."""
        states = np.full(len(starts), _START_STATE)
        length = 0
        while len(starts):
            in_bounds = (
                starts + length
                < doc_offsets[np.searchsorted(doc_offsets, starts, "right")]
            )
            starts = starts[in_bounds]
            state_offsets = states[in_bounds] * len(self.vocabulary)
            edge_keys = np.append(
                state_offsets + symbols[starts + length], state_offsets + _ANY
            )
            edge_starts = np.searchsorted(self.edges, edge_keys)
            edge_counts = np.searchsorted(self.edges, edge_keys, "right") - edge_starts
            run_offsets = np.repeat(np.tile(starts, 2), edge_counts) * len(self.accepts)
            run_keys = np.sort(
                run_offsets + self.targets[concat_ranges(edge_starts, edge_counts)]
            )
            starts, states = np.divmod(
                run_keys[run_start_mask(run_keys)], len(self.accepts)
            )
            length += 1
            accepted = self.accepts[states] >= 0
            yield np.stack(
                [
                    self.accepts[states[accepted]],
                    starts[accepted],
                    starts[accepted] + length,
                ],
                1,
            )


class _AutomatonBuilder:
    """Builds an NFA with one state per word. ``frontier`` holds the end states of the markup so far."""

    def __init__(self, max_free_words: int) -> None:
        self._max_free_words = max_free_words
        self.n_states = 1
        self.symbols: dict[str, int] = {}
        self.edges: list[tuple[int, int, int]] = []

    def add(self, markup: str) -> set[int]:
        """Add a template and return its accepting states."""
        prefix, *parts = _TAG.split(markup)
        frontier = self._wording({_START_STATE}, prefix)
        optional_stack = []
        for tag, attributes, literal in zip(parts[::3], parts[1::3], parts[2::3]):
            if tag == "var":
                pattern = _MATCH_ATTRIBUTE.search(attributes)
                frontier = self._replaceable(frontier, pattern[1] if pattern else ".*")
            elif tag == "beginOptional":
                optional_stack.append(frontier)
            elif optional_stack:
                frontier = frontier | optional_stack.pop()
            else:
                raise ValueError(
                    f"an optional region ends that never began: {markup:.80}"
                )
            frontier = self._wording(frontier, literal)
        if optional_stack or _START_STATE in frontier:
            raise ValueError(
                f"a template needs mandatory words and closed regions: {markup:.80}"
            )
        return frontier

    def _replaceable(self, frontier: set[int], pattern: str) -> set[int]:
        variants = sorted(
            _expand_pattern(_LAZY_QUANTIFIER.sub("", _WORD_BREAK.sub(" ", pattern)))
        )
        if any(
            _OTHER_SYNTAX.search(_WILDCARD.sub("", variant)) for variant in variants
        ):
            return self._free_words(frontier, pattern)
        return set().union(*(self._spelling(frontier, variant) for variant in variants))

    def _spelling(self, frontier: set[int], variant: str) -> set[int]:
        prefix, *parts = _WILDCARD.split(variant)
        frontier = self._wording(frontier, prefix)
        for wildcard, max_chars, literal in zip(parts[::3], parts[1::3], parts[2::3]):
            frontier = self._wording(
                self._free_words(frontier, wildcard, max_chars), literal
            )
        return frontier

    def _free_words(
        self, frontier: set[int], pattern: str, max_chars: str | None = None
    ) -> set[int]:
        # Matches are unanchored, so wildcards before the first literal word need no edges.
        if frontier == {_START_STATE}:
            return frontier
        reachable = (
            set(frontier) if re.fullmatch(pattern, "") else frontier & {_START_STATE}
        )
        for _ in range(
            (int(max_chars) + 1) // 2 if max_chars else self._max_free_words
        ):
            frontier = self._chain(frontier - {_START_STATE}, [_ANY])
            reachable |= frontier
        return reachable

    def _wording(self, frontier: set[int], text: str) -> set[int]:
        words = NormalizedWords.of(split_license_words(pa.array([text]))).words
        word_list = words.distinct.take(words.codes).to_pylist()
        symbols = (
            self.symbols.setdefault(word, len(self.symbols) + 2) for word in word_list
        )
        return self._chain(frontier, symbols)

    def _chain(self, frontier: set[int], symbols: Iterable[int]) -> set[int]:
        for symbol in symbols:
            self.edges.extend((state, symbol, self.n_states) for state in frontier)
            frontier, self.n_states = {self.n_states}, self.n_states + 1
        return frontier


def _expand_pattern(pattern: str) -> set[str]:
    """Expand a pattern's alternatives and optional parts into all variants, innermost first."""
    choice = _CHOICE.search(pattern)
    if not choice:
        return set(pattern.split("|"))
    body, optional = (part for part in choice.groups() if part is not None)
    prefix = pattern[: choice.start()]
    suffix = pattern[choice.end() :]
    options = [*body.split("|"), *([""] if optional else [])]
    return set().union(
        *(_expand_pattern(prefix + option + suffix) for option in options)
    )
