"""Tokenize a batch of texts without allocating a Python object per token."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa

from ridemill.llm import ragged


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte value to the 1-based index of the first matching pattern, or 0 if none."""
    return bytes(
        next(
            (
                class_id
                for class_id, p in enumerate(patterns, 1)
                if re.match(p, bytes([value]))
            ),
            0,
        )
        for value in range(256)
    )


# Non-ASCII bytes are treated as letters, so multi-byte characters are never split.
NOT_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
LETTERS_AND_DIGITS = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")
WORDS_AND_PUNCTUATION = build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)


class TokenizedTexts:
    """Ordered tokens of a batch of texts. A token is a maximal run of one nonzero byte class.

    `starts` and `ends` are token offsets into `data`, the concatenated text bytes. `text_bounds`
    and `bounds` hold each text's byte and token offsets, respectively. `lower` applies to A-Z only.
    """

    def __init__(self, texts: pa.Array, class_table: bytes, lower: bool = False):
        data, self.text_bounds = ragged.strings_to_buffers(texts)
        self.data = data.tobytes().lower() if lower else data.tobytes()
        class_ids = np.frombuffer(self.data.translate(class_table), np.uint8)

        is_run_start = np.ones(len(class_ids) + 1, bool)
        is_run_start[1:-1] = class_ids[1:] != class_ids[:-1]
        is_run_start[self.text_bounds] = True
        offsets = np.flatnonzero(is_run_start)
        token_runs = np.flatnonzero(class_ids[offsets[:-1]] != 0)

        self.starts = offsets[token_runs]
        self.ends = offsets[token_runs + 1]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.strings = ragged.buffers_to_strings(
            self.data, offsets, pa.large_string()
        ).take(token_runs)

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def per_text(self) -> np.ndarray:
        """The token count of each text."""
        return np.diff(self.bounds)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return ragged.offsets_to_segment_ids(self.bounds)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of tokens from each token to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.per_text) - np.arange(len(self))

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the tokens and return the token IDs and the vocabulary."""
        encoded = self.strings.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary
