"""Tokenize documents and split them losslessly into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from playlake.llm.arrays import from_bytes, lengths_to_offsets, concat_ranges, to_bytes
from playlake.llm.tasks import Batches, rebatch_by_bytes, release_unused_memory

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PORTION_BYTES = 4 << 20
# A task clears its encoding cache once the cached words reach this size.
_MEMO_BYTES = 24 << 20
_WORDS_PER_CALL = 128
_PUNCTUATION = b".,;:!?"
# The byte-level pre-tokenization regex, and the bytes that map to themselves in the byte-level alphabet.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Rank-based merging is quadratic in word length, so it is only used for texts up to this many bytes.
_RANKED_BYTES = 4_096


def _byte_class(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members))


_IS_PUNCTUATION = _byte_class(_PUNCTUATION)
_IS_LETTER = _byte_class(bytes(code for code in range(128) if chr(code).isalpha()))
# Control characters, space, and the leading bytes of special tokens and other Unicode whitespace.
_MAY_BE_NON_WORD = _byte_class(bytes(range(0x21)) + b"<\xc2\xe1\xe2\xe3")


@dataclass(frozen=True)
class Vocabulary:
    """A serialized `tokenizers` definition to send to the executors, and the end-of-document token id.

    For a plain byte-level tokenizer, `ordinary` and `special` also map each token's bytes to its id.
    """

    definition: str
    end_id: int
    size: int
    ordinary: dict[bytes, int] | None
    special: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None, *, end_id: int) -> "Vocabulary":
        """Load the tokenizer file at `path`, which defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
        tokenizer = Tokenizer.from_file(
            str(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config, size = (
            json.loads(definition := tokenizer.to_str()),
            max(end_id, *tokenizer.get_vocab().values()) + 1,
        )
        special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        return cls(
            definition,
            end_id,
            size,
            (
                _build_merge_ranks(config["model"])
                if _supports_word_splitting(config)
                else None
            ),
            special,
        )


def _supports_word_splitting(config: dict) -> bool:
    """Return whether the tokenizer is a byte-level BPE in which no token can span a `_word_starts` boundary."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            any(map(token.get, ("lstrip", "rstrip", "single_word")))
            or not token["content"].startswith("<")
            or set(token["content"].encode()) & set(b" \n" + _PUNCTUATION)
            for token in config["added_tokens"]
        )
    )


def _build_merge_ranks(model: dict) -> dict[bytes, int] | None:
    """Map each single byte and merged token to its id.

    Returns None if an id is missing or the ids do not increase in merge order.
    """
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {
        **{byte: byte for byte in _PRINTABLE_BYTES},
        **dict(enumerate(non_printable, 256)),
    }
    tokens = [*map(chr, codepoint_to_byte), *map("".join, model["merges"])]
    ids = list(map(model["vocab"].get, tokens))
    if None in ids or (np.diff(ids[256:]) <= 0).any():
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): token_id
        for token, token_id in zip(tokens, ids)
    }


@dataclass(frozen=True)
class Pieces:
    """A batch of tokenized document pieces.

    Piece `i` has index `number[i]` within document `doc_id[i]` and begins at token offset `start[i]`. `ids` holds
    the token ids of all pieces, concatenated in order.
    """

    doc_id: pa.Array
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray
    ids: np.ndarray


def tokenize_and_split(
    batches: Batches, vocabulary: Vocabulary, capacity: int
) -> Iterator[Pieces]:
    """Tokenize (doc_id, text) rows and split each into pieces of `capacity` tokens. Only the first may be shorter."""
    release_unused_memory()
    encoder = _Encoder(vocabulary)
    for batch in rebatch_by_bytes(batches, "text", _PORTION_BYTES):
        ids, lengths = encoder.encode(batch["text"])
        piece_counts = -(-lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        end = (
            lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        start = np.maximum(end - capacity, 0)
        yield Pieces(
            batch["doc_id"].take(doc_indices),
            piece_indices.astype(np.int32),
            start,
            end - start,
            ids,
        )
    del encoder
    release_unused_memory()


class _Encoder:
    """Encodes texts as token ids. For plain byte-level tokenizers, a cache avoids re-encoding repeated words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.tokenizer = vocabulary, None
        if vocabulary.ordinary:
            self.ranked = tiktoken.Encoding(
                "ordinary",
                pat_str=_SPLIT_PATTERN,
                mergeable_ranks=vocabulary.ordinary,
                special_tokens={},
            )
            # Above U+07FF, `tiktoken` and `tokenizers` may follow different Unicode versions.
            self.unusual = re.compile(
                b"|".join([rb"[\xe0-\xff]", *map(re.escape, vocabulary.special)])
            )
            token_to_id = vocabulary.ordinary | vocabulary.special
            self.token_bytes = np.zeros(vocabulary.size, np.int32)
            self.token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))
            self.words = self.ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the token count per text."""
        data, offsets = from_bytes(_replace_invalid_utf8(texts))
        if self.vocabulary.ordinary:
            is_start = _word_starts(data)
            # Don't treat a text's trailing whitespace as preceding the next text's first word.
            is_start[offsets[1:] - 1] = False
            is_start[offsets] = True
            starts = np.flatnonzero(is_start)
            ids, token_offsets = from_bytes(
                self._look_up(to_bytes(data, starts)), "<u4"
            )
            token_offsets = token_offsets[np.searchsorted(starts, offsets)]
        else:
            encoded = [
                self._tokenize(data[start:end].tobytes())
                for start, end in pairwise(offsets)
            ]
            ids = np.concatenate(encoded)
            token_offsets = lengths_to_offsets(list(map(len, encoded)))
        return (
            np.insert(ids, token_offsets[1:], self.vocabulary.end_id),
            np.diff(token_offsets) + 1,
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids from the cache. Misses are encoded together where boundaries are unambiguous."""
        num_cached = len(self.words) if self.words.nbytes < _MEMO_BYTES else 0
        dict_encoded = pa.concat_arrays(
            [self.words[:num_cached], words]
        ).dictionary_encode()
        data, offsets = from_bytes(dict_encoded.dictionary[num_cached:])
        multibyte = np.flatnonzero(np.diff(offsets) > 1)
        is_chunk_start = np.ones(len(offsets), bool)
        is_chunk_start[multibyte] = ~_is_before_word(data, offsets[multibyte]) | (
            multibyte % _WORDS_PER_CALL == 0
        )
        texts = (
            data[start:end].tobytes()
            for start, end in pairwise(offsets[is_chunk_start].tolist())
        )
        ids = np.concatenate([np.zeros(0, "<u4"), *map(self._merge, texts)])
        new_ids = to_bytes(
            ids, np.searchsorted(lengths_to_offsets(self.token_bytes[ids]), offsets)
        )
        self.words, self.ids = dict_encoded.dictionary, pa.concat_arrays(
            [self.ids[:num_cached], new_ids]
        )
        return self.ids.take(dict_encoded.indices[num_cached:])

    def _merge(self, text: bytes) -> np.ndarray:
        """Encode with `tiktoken` where possible, since it applies the same BPE merges three times as fast."""
        if len(text) > _RANKED_BYTES or self.unusual.search(text):
            return self._tokenize(text)
        return self.ranked.encode_to_numpy(text.decode())

    def _tokenize(self, text: bytes) -> np.ndarray:
        self.tokenizer = self.tokenizer or Tokenizer.from_str(
            self.vocabulary.definition
        )
        return np.array(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4"
        )


def _replace_invalid_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 bytes, which Spark allows in strings, with the Unicode replacement character."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                (text or b"").decode(errors="replace")
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask that is true at whitespace before a word and at punctuation after a letter."""
    is_start = np.zeros(len(data) + 1, bool)
    space_positions = np.flatnonzero(data[:-1] <= ord(" "))
    is_start[space_positions] = _is_before_word(data, space_positions)
    punct_candidates = (
        np.flatnonzero((data[1:] > ord(" ")) & (data[1:] <= max(_PUNCTUATION))) + 1
    )
    is_start[punct_candidates] = (
        _IS_PUNCTUATION[data[punct_candidates]] & _IS_LETTER[data[punct_candidates - 1]]
    )
    return is_start


def _is_before_word(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position holds a space or newline followed by a visible character."""
    chars = data.take(positions)
    return ((chars == ord(" ")) | (chars == ord("\n"))) & ~_MAY_BE_NON_WORD.take(
        data[1:].take(positions)
    )
