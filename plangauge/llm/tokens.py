"""Token ids of whole documents, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from plangauge.llm.arrays import lengths_to_offsets, from_binary_array, to_binary_array
from plangauge.llm.documents import map_batches, select_texts

END_ID = 2
ID_TYPE = np.dtype("<u4")

# Byte-level BPE never merges a word with the white space after it, nor a letter with one of these.
_CLAUSE_MARKS = b".,;:!?"
# The last but one byte of every white-space character beyond ASCII, in UTF-8.
_SPACE_HINTS = b"\x80\x81\x9a\xa0\xc2"
# About 50 MB in each worker. The ids do not depend on it.
_REMEMBERED_CHUNKS = 340_000
_CHUNKS_PER_CALL = 128


def default_tokenizer_path() -> str:
    """The byte-level BPE in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokenize(
    documents: DataFrame, tokenizer_path: str, end_id: int = END_ID
) -> DataFrame:
    """For each row, ``doc_id`` and its ``ids`` as little-endian unsigned 32-bit integers.

    No special tokens are added but ``end_id``, which closes every document; a null or empty text
    is that id alone. Rows keep their order. Executors need no access to the tokenizer file.
    """

    def one_row_each(doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> dict:
        return {"doc_id": doc_ids, "ids": to_binary_array(ids, bounds)}

    return map_token_ids(
        documents, one_row_each, "doc_id long, ids binary", tokenizer_path, end_id
    )


def map_token_ids(
    documents: DataFrame,
    work: Callable[[pa.Array, np.ndarray, np.ndarray], dict],
    schema: str,
    tokenizer_path: str,
    end_id: int = END_ID,
) -> DataFrame:
    """Turn each batch's ``doc_id``, its ids laid end to end, and their bounds into columns."""
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(definition))

    def encoded(batch: pa.RecordBatch) -> dict:
        ids, bounds = encoder.value.encode(batch["text"])
        closed = np.insert(ids, bounds[1:], end_id)
        return work(batch["doc_id"], closed, bounds + np.arange(len(bounds)))

    texts = select_texts(documents).withColumn("text", make_valid_utf8("text"))
    return map_batches(texts, encoded, schema)


class Encoder:
    """A tokenizer that encodes each distinct word once.

    Texts are cut into chunks where the tokenizer would cut them anyway, and the ids of a bounded
    number of chunks are remembered. The ids are exactly those of the whole texts. A tokenizer whose
    cuts are not known gets the whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._by_chunks = _is_plain_byte_level(json.loads(definition))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts laid end to end, and the bounds of each text among them."""
        if not self._by_chunks:
            each = [self._ids(text).tobytes() for text in texts.to_pylist()]
            return from_binary_array(pa.array(each, pa.large_binary()), ID_TYPE)
        data, text_bounds = from_binary_array(texts, np.uint8)
        cuts = _find_chunk_bounds(data, text_bounds)
        chunks = to_binary_array(data, cuts).dictionary_encode()
        distinct = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = list(map(self._known.get, distinct))
        new = dict(
            self._encode_chunks([c for c, ids in zip(distinct, known) if ids is None])
        )
        self._known.update(islice(new.items(), _REMEMBERED_CHUNKS - len(self._known)))
        each = pa.array(
            [ids or new[c] for c, ids in zip(distinct, known)], pa.large_binary()
        )
        ids, chunk_bounds = from_binary_array(each.take(chunks.indices), ID_TYPE)
        return ids, chunk_bounds[np.searchsorted(cuts, text_bounds)]

    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each chunk with its ids. Those that stay apart when joined share a call."""
        joinable = []
        for chunk in chunks:
            if chunk[:1].isspace() and not chunk.decode()[-1].isspace():
                joinable.append(chunk)
            else:
                yield chunk, self._ids(chunk.decode()).tobytes()
        for first in range(0, len(joinable), _CHUNKS_PER_CALL):
            group = joinable[first : first + _CHUNKS_PER_CALL]
            ids = self._ids(b"".join(group).decode())
            ends = lengths_to_offsets(self._token_bytes[ids]).searchsorted(
                lengths_to_offsets(list(map(len, group)))
            )
            packed, ends = ids.tobytes(), (ends * ID_TYPE.itemsize).tolist()
            yield from zip(
                group, [packed[start:end] for start, end in zip(ends, ends[1:])]
            )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """How many bytes each id stands for; a byte-level vocabulary has a character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        return sizes


def _is_plain_byte_level(definition: dict) -> bool:
    """Whether a tokenizer splits by the usual byte-level pattern and no added token spans a cut."""
    splitter = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter.get("add_prefix_space", True)
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("end_of_word_suffix")
        and all(
            re.fullmatch(r"[\w<|/>]+", token["content"], re.ASCII)
            and not (token["lstrip"] or token["rstrip"])
            for token in definition.get("added_tokens", ())
        )
    )


def _find_chunk_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """The ascending bounds of the chunks of UTF-8 texts, those of the texts included."""

    def among(allowed: bytes, codes: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(256), list(allowed)).take(codes)

    is_cut = np.zeros(len(data) + 1, bool)
    places = np.flatnonzero(data[2:] <= max(_CLAUSE_MARKS)) + 2
    here = data[places]
    before = data[places - 1]
    earlier = data[places - 2]
    after_word = (before > 0x20) & ((before < 0x80) | ~among(_SPACE_HINTS, earlier))
    after_letter = among(bytes(range(ord("a"), ord("z") + 1)), before)
    at_space = among(b" \t\n\r", here)
    at_mark = among(_CLAUSE_MARKS, here)
    is_cut[places] = (at_space & after_word) | (at_mark & after_letter)
    is_cut[text_bounds] = True
    return np.flatnonzero(is_cut)
