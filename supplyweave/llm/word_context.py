"""Word tokenization and context-window weighting for batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplyweave.llm.arrays import (
    binary_column,
    flatten_bytes,
    dictionary_encode,
    lengths_to_offsets,
    find_segment_indices,
)

# Cue words indicating that a term is being reported or discussed, or that it is directed at the reader.
REPORTING_CUES = """accused alleged allegedly called calling cited definition described dictionary insult labelled
    means phrase quote quoted reported said says slur term testified word words wrote""".split()
ADDRESSING_CUES = "u ur ya you your youre yours yourself yourselves".split()

_QUOTED, _REPORTED, _ADDRESSED = 0.15, 0.4, 1.3
_CUE_WINDOW_WORDS = 5
_MAX_QUOTE_BYTES = 200


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_IS_LETTER = _byte_mask(string.ascii_lowercase + string.digits) | (
    np.arange(256) >= 0x80
)
_IS_OBFUSCATION_SYMBOL = _byte_mask("*@$!")


class TokenizedTexts:
    """A batch of texts split into lower-cased alphanumeric words.

    A single obfuscation symbol between letters, as in ``id!ot``, is part of the word. ``codes`` holds the
    ``vocabulary`` index of every word, concatenated across texts; ``offsets`` marks the text boundaries.
    """

    def __init__(self, texts: pa.Array):
        lowercased = pc.utf8_lower(texts.cast(pa.string()).fill_null(""))
        normalized = pc.replace_substring_regex(lowercased, "[“”„«»]", '"')
        data, text_offsets = flatten_bytes(
            pc.replace_substring_regex(normalized, r"[^\x00-\x7f\pL\pM\pN]", " ")
        )
        self._data = np.insert(data, text_offsets, ord("\n"))
        in_word = _IS_LETTER[self._data]
        in_word[1:-1] |= (
            in_word[:-2] & in_word[2:] & _IS_OBFUSCATION_SYMBOL[self._data[1:-1]]
        )
        self._starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        self.codes, distinct_words = dictionary_encode(
            binary_column(self._data[in_word], lengths_to_offsets(ends - self._starts))
        )
        self.vocabulary = distinct_words.cast(pa.string())
        self.offsets = np.searchsorted(
            self._starts, text_offsets + np.arange(len(text_offsets))
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return find_segment_indices(self.offsets, positions)

    def window_sums(
        self,
        positions: np.ndarray,
        radius: int,
        value_positions: np.ndarray,
        values: np.ndarray,
    ) -> np.ndarray:
        """For each position, sum the ``values`` at ``value_positions`` within ``radius`` words in the same text."""
        text_ids = self.text_of(positions)
        low = np.searchsorted(
            value_positions, np.maximum(positions - radius, self.offsets[text_ids])
        )
        high = np.searchsorted(
            value_positions,
            np.minimum(positions + radius + 1, self.offsets[text_ids + 1]),
        )
        sums = np.add.reduceat(
            np.append(values, 0), np.column_stack([low, high]).ravel()
        )[::2]
        return np.where(low < high, sums, 0)

    def intent(self, positions: np.ndarray) -> np.ndarray:
        """Return a context multiplier per position: below 1 if quoted or reported, above 1 for direct address."""
        conditions = [
            self._quoted(positions),
            self._near(positions, ADDRESSING_CUES),
            self._near(positions, REPORTING_CUES),
        ]
        return np.select(conditions, [_QUOTED, _ADDRESSED, _REPORTED], 1.0)

    def _near(self, positions: np.ndarray, cues: list[str]) -> np.ndarray:
        is_cue = pc.is_in(self.vocabulary, pa.array(cues)).to_numpy(
            zero_copy_only=False
        )
        cue_positions = np.flatnonzero(is_cue[self.codes])
        return (
            self.window_sums(
                positions, _CUE_WINDOW_WORDS, cue_positions, np.ones(len(cue_positions))
            )
            > 0
        )

    def _quoted(self, positions: np.ndarray) -> np.ndarray:
        """Return whether each word is enclosed by quotes on the same line, both within ``_MAX_QUOTE_BYTES``."""
        starts = self._starts[positions]
        quote_offsets = np.append(
            np.flatnonzero(self._data == ord('"')), len(self._data)
        )
        newline_offsets = np.flatnonzero(self._data == ord("\n"))
        line = find_segment_indices(newline_offsets, starts)
        next_quote = np.searchsorted(quote_offsets, starts)
        is_open = (
            next_quote - np.searchsorted(quote_offsets, newline_offsets[line])
        ) % 2 == 1
        has_closing_quote = quote_offsets[next_quote] < np.minimum(
            newline_offsets[line + 1], starts + _MAX_QUOTE_BYTES
        )
        return (
            is_open
            & has_closing_quote
            & (starts - quote_offsets[next_quote - 1] < _MAX_QUOTE_BYTES)
        )
