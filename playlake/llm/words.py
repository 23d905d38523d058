"""Vectorized word splitting and hashing. Texts are split on ASCII whitespace, and only A to Z are lowercased."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull

from playlake.llm.arrays import (
    GOLDEN_GAMMA,
    from_bytes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning zero for null."""
    return zeroifnull(regexp_count(text, lit(r"[^\x20\x09-\x0D]+"))).cast("long")


class Words:
    """The words of a batch of texts, stored as spans of one byte buffer.

    Word `i` is `data[starts[i]:][:lengths[i]]`, and text `t` contains words `offsets[t]:offsets[t + 1]`.
    """

    def __init__(self, texts: pa.Array) -> None:
        # Space padding separates adjacent texts and makes an 8-byte read safe from any position in a word.
        lowercased = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
        self.data, text_starts = from_bytes(
            pc.binary_join_element_wise(" ", lowercased, " " * 8, "")
        )
        is_whitespace = (self.data == 0x20) | (
            self.data - np.uint8(0x09) <= 0x0D - 0x09
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self.starts = boundaries[::2] + 1
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.offsets = np.searchsorted(self.starts, text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes in 8-byte blocks."""
        blocks = np.ndarray(max(0, len(self.data) - 7), "<u8", self.data, strides=(1,))
        heads = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(heads + self.lengths.astype(np.uint64) * GOLDEN_GAMMA)
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            blocks[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            mix64(tails - byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
            lengths_to_offsets(tail_counts),
        )
        return hashes
