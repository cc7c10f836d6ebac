"""Suffix array construction for repetitive text collections using prefix-free parsing (Boucher et al., 2019).

A trigger is a window whose rolling hash is divisible by a modulus, and a phrase runs from one trigger to the end of
the next. No phrase suffix longer than the window is a prefix of another, so corpus suffixes can be ordered by
their phrase suffixes, with ties broken by the phrases that follow. Only the dictionary of distinct phrases and
the parse need to be sorted, and both are small for repetitive texts.
"""

from __future__ import annotations

import numpy as np

from supplyweave.llm.arrays import (
    binary_column,
    sliding_uint64,
    flatten_bytes,
    mix64,
    dictionary_encode,
    lengths_to_offsets,
    concat_ranges,
    find_segment_indices,
)


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash for every full sliding window of ``width`` bytes."""
    n_windows = max(len(data) - width + 1, 0)
    words = sliding_uint64(data)
    word_hashes = mix64(words) if width >= 8 else None
    hashes = np.zeros(n_windows, np.uint64)
    for i in range(0, width, 8):
        hashes *= np.uint64(0xFF51AFD7ED558CCD)
        excess_bits = 8 * max(i + 8 - width, 0)
        hashes += (
            mix64(words[i : i + n_windows] << np.uint64(excess_bits))
            if excess_bits
            else word_hashes[i : i + n_windows]
        )
    return hashes


def sort_corpus_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    window: int = 4,
    modulus: int = 12,
    shortest: int = 1,
) -> np.ndarray:
    """Return the suffix array of ``data``, ending suffixes at text boundaries and omitting those under ``shortest`` bytes."""
    if not len(data):
        return np.empty(0, np.int64)
    triggers = np.flatnonzero(rolling_hashes(data, window) % np.uint64(modulus) == 0)
    triggers = triggers[
        triggers + window <= offsets[find_segment_indices(offsets, triggers) + 1]
    ]
    bounds = np.flatnonzero(np.bincount(np.concatenate([triggers, offsets])))
    starts = bounds[:-1]
    text_indices = find_segment_indices(offsets, bounds[:-1])
    is_last = bounds[1:] == offsets[text_indices + 1]
    lengths = np.diff(bounds) + np.where(is_last, 0, window)

    parse, phrases = dictionary_encode(
        binary_column(data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))
    )
    dictionary, phrase_offsets = flatten_bytes(phrases)
    dictionary_ranks = suffix_ranks(dictionary, phrase_offsets)
    parse_ranks = suffix_ranks(
        dictionary_ranks[phrase_offsets[parse]], np.searchsorted(starts, offsets)
    )

    suffix_counts = np.clip(
        offsets[text_indices + 1] - shortest + 1 - starts, 0, np.diff(bounds)
    )
    phrase_suffix_ranks = dictionary_ranks[
        concat_ranges(phrase_offsets[parse], suffix_counts)
    ]
    next_parse_ranks = np.repeat(
        np.where(is_last, 0, np.roll(parse_ranks, -1)), suffix_counts
    )
    return concat_ranges(starts, suffix_counts)[
        np.argsort(phrase_suffix_ranks << 32 | next_parse_ranks)
    ]


def suffix_ranks(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the inverse suffix array of multiple strings. A suffix's rank is the number of suffixes <= it.

    The initial sort packs as many symbols as fit into one int64. Prefix doubling then refines the order of the
    suffixes that have not yet been compared in full.
    """
    remaining = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(symbols))
    symbols = symbols.astype(np.int64) + 1
    symbol_bits = int(symbols.max()).bit_length()
    packed = np.zeros(len(symbols), np.int64)
    prefix_len = 63 // symbol_bits
    for shift in range(prefix_len):
        packed = packed << symbol_bits | np.roll(symbols, -shift) * (remaining > shift)
    _, inverse, counts = np.unique(packed, return_inverse=True, return_counts=True)
    ranks = np.append(np.cumsum(counts)[inverse], 0)
    while len(active := np.flatnonzero(remaining >= prefix_len)):
        pairs = ranks[active] << 32 | ranks[active + prefix_len] * (
            remaining[active] > prefix_len
        )
        unique_pairs, inverse, counts = np.unique(
            pairs, return_inverse=True, return_counts=True
        )
        prev_ranks = unique_pairs >> 32
        cum_counts = np.cumsum(counts)
        n_greater = (
            cum_counts[np.searchsorted(prev_ranks, prev_ranks, side="right") - 1]
            - cum_counts
        )
        ranks[active] = (prev_ranks - n_greater)[inverse]
        prefix_len *= 2
    return ranks[:-1]
