"""Texts as bags of hashed character n-grams (Bojanowski et al., "Enriching word vectors with subword information")."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from playlake.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    run_start_mask,
    parent_indices,
    concat_ranges,
    segment_sums,
    column_to_numpy,
)
from playlake.llm.words import Words

SHORTEST, LONGEST = 3, 6
BUCKET_BITS = 23


@dataclass(frozen=True)
class Bags:
    """The dictionary-encoded words of a batch of texts, with the n-gram hash buckets of each distinct word.

    Words are lowercased and wrapped in boundary markers, so prefixes and suffixes get their own n-grams.
    """

    words: np.ndarray
    text_offsets: np.ndarray
    buckets: np.ndarray
    word_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        words = Words(texts)
        encoded = pa.array(words.hashes()).dictionary_encode()
        word_ids = column_to_numpy(encoded.indices)
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        vocab_bytes = words.data[
            concat_ranges(
                words.starts[representatives] - 1, words.lengths[representatives] + 1
            )
        ]
        vocab_bytes[lengths_to_offsets(words.lengths[representatives] + 1)[:-1]] = ord(
            " "
        )
        vocab_text = (
            vocab_bytes.tobytes().decode(errors="replace").lower() + " " * LONGEST
        )
        chars = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4").astype(np.uint64)

        num_chars = len(chars) - LONGEST
        boundaries = np.flatnonzero(chars[: num_chars + 1] == ord(" "))
        max_lengths = (
            np.repeat(boundaries[1:], np.diff(boundaries)) - np.arange(num_chars) + 1
        )
        hashes = np.zeros(num_chars, np.uint64)
        buckets = np.empty((num_chars, LONGEST - SHORTEST + 1), np.int32)
        chars = mix64(chars + GOLDEN_GAMMA)
        for length in range(1, LONGEST + 1):
            hashes += chars[length - 1 :][:num_chars]
            hashes *= GOLDEN_GAMMA
            if length >= SHORTEST:
                buckets[:, length - SHORTEST] = hashes >> 64 - BUCKET_BITS
        counts = np.clip(max_lengths - SHORTEST + 1, 0, buckets.shape[1])
        valid_indices = concat_ranges(np.arange(num_chars) * buckets.shape[1], counts)
        return cls(
            word_ids,
            words.offsets,
            buckets.ravel()[valid_indices],
            lengths_to_offsets(counts)[boundaries],
        )

    def sizes(self) -> np.ndarray:
        """Return the number of n-grams in each text, including duplicates."""
        return segment_sums(np.diff(self.word_offsets)[self.words], self.text_offsets)

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum the per-bucket `weights` over the n-grams of each text."""
        return segment_sums(
            segment_sums(weights[self.buckets], self.word_offsets, float)[self.words],
            self.text_offsets,
        )

    def only(self, bucket_mask: np.ndarray) -> "Bags":
        mask = bucket_mask[self.buckets]
        return Bags(
            self.words,
            self.text_offsets,
            self.buckets[mask],
            lengths_to_offsets(mask)[self.word_offsets],
        )

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct (text, bucket) pairs and their counts, sorted by text and then bucket."""
        pairs, word_counts = np.unique(
            parent_indices(self.text_offsets) << 32 | self.words, return_counts=True
        )
        text_indices = pairs >> 32
        word_ids = pairs & 0xFFFFFFFF
        lengths = np.diff(self.word_offsets)[word_ids]
        # Pack the word count into the low bits so that a plain sort keeps it with its key.
        entries = np.repeat(
            text_indices << BUCKET_BITS + 24 | word_counts.clip(max=0xFFFFFF), lengths
        )
        entries |= (
            self.buckets[concat_ranges(self.word_offsets[word_ids], lengths)].astype(
                np.int64
            )
            << 24
        )
        entries.sort()
        starts = np.flatnonzero(run_start_mask(entries >> 24))
        keys = entries[starts] >> 24
        counts = segment_sums(entries & 0xFFFFFF, np.append(starts, len(entries)))
        return keys >> BUCKET_BITS, keys & (1 << BUCKET_BITS) - 1, counts
