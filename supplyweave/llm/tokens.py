"""Encode text as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from supplyweave.llm.arrays import (
    binary_column,
    flatten_bytes,
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
)

# Operators output token ids as binary columns of this dtype, readable with ``numpy.frombuffer``.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class Vocabulary:
    """The serialized tokenizer definition sent to executors, and the end-of-document token id."""

    definition: str
    end_id: int
    narrowest_type: np.dtype

    @staticmethod
    def load(path: str, end_id: int) -> Vocabulary:
        """Read a tokenizer file on the submitting machine. Executors do not need access to the file."""
        definition = Path(path).read_text("utf-8")
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        return Vocabulary(
            definition, end_id, np.dtype("<u2") if max_id < 1 << 16 else TOKEN_ID_DTYPE
        )


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, followed by the end id.

    With a plain byte-level tokenizer, a token never spans a word and the whitespace after it. In that case each
    distinct word is encoded once and cached, which is several times faster.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._end_id = vocabulary.end_id
        self._type = vocabulary.narrowest_type
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(vocabulary.definition))
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, self._type)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. ``texts`` must not contain nulls."""
        ids, offsets = (
            self._whole(texts)
            if self._token_bytes is None
            else self._word_by_word(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), self._type), lengths_to_offsets(
            np.array([len(seq) for seq in ids])
        )

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        codes, distinct_words = dictionary_encode(binary_column(data, boundaries))
        cache_indices = self._remember(distinct_words)
        lengths = np.diff(self._offsets)[cache_indices][codes]
        ids = self._ids[concat_ranges(self._offsets[cache_indices][codes], lengths)]
        return ids, lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return each word's cache index. ``words`` must be distinct."""
        if len(self._words) > _REMEMBERED_WORDS:
            n_retained = _REMEMBERED_WORDS // 2
            self._words, self._offsets = (
                self._words[:n_retained],
                self._offsets[: n_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        # Batch words into one call where no token can span them, then split the ids per word by token byte length.
        data, offsets = flatten_bytes(new_words)
        is_batch_boundary = ~_word_end_mask(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._whole(
            binary_column(data, offsets[is_batch_boundary]).cast(pa.string())
        )
        end_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets[1:]
        )

        self._offsets = np.concatenate([self._offsets, len(self._ids) + end_offsets])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, new_words])
        return cache_indices


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking each space or line feed that follows non-whitespace.

    Non-ASCII whitespace starts with the byte C2, E1, E2 or E3, so all such characters are treated as whitespace.
    """
    separators = np.flatnonzero((data[1:] == 0x20) | (data[1:] == 0x0A)) + 1
    last, second_last, third_last = (
        data[np.maximum(separators - lag, 0)] for lag in (1, 2, 3)
    )
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[separators] = (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    return is_word_end


def _token_bytes(definition: dict) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if this is not a plain byte-level BPE tokenizer."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    is_plain_bpe = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or {" ", "\n"} & set(token["content"])
            for token in added
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {token["id"]: len(token["content"].encode()) for token in added}
    lookup = np.zeros(max(byte_lengths) + 1, np.int64)
    lookup[list(byte_lengths)] = list(byte_lengths.values())
    return lookup
