"""Tokenization with a `tokenizers` file, using a cache to avoid re-tokenizing common words.

A byte-level BPE never merges a word with trailing punctuation, or either with trailing whitespace.
Texts are split at those boundaries into *segments*, and each task caches their token ids. The
result matches tokenizing each text whole, which is the fallback for other tokenizer types.
"""

import json
import os
import string
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lodgeclime.llm.batches import (
    BATCH_BYTES,
    CHUNK_BYTES,
    iter_chunks,
    distinct,
    from_bytes,
    lengths_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)

# Token id columns are binary, holding packed little-endian uint32 values.
TOKEN_ID_DTYPE = np.dtype("<u4")
# Slightly larger than a typical batch, to avoid splitting a batch just for its last few texts.
ENCODE_BYTES = BATCH_BYTES + CHUNK_BYTES
REMEMBERED_BYTES = 16 << 20
SEGMENTS_PER_CALL = 128

# Common two-byte Latin and Cyrillic letters. Words with other letters just yield longer segments.
_WIDE_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0xC0, 0x180), *range(0x400, 0x460)]))
)
_IS_WIDE_LETTER = np.zeros((256, 256), bool)
for _letter in _WIDE_LETTERS:
    _IS_WIDE_LETTER[tuple(_letter.encode())] = True
# Matches a segment that the pre-tokenizer would not split further.
_SINGLE_WORD_PATTERN = f"^ ?[A-Za-z{_WIDE_LETTERS}]+$"
# The separator byte inserted between such words, and its symbol in a byte-level vocabulary.
_DIVIDER, _DIVIDER_SYMBOL = "\0", "Ā"

# Byte classes. Among the first three, a text can be split wherever the class value increases.
_ALPHANUMERIC, _MARK, _SPACE, _OTHER = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[list((string.ascii_letters + string.digits).encode())] = _ALPHANUMERIC
_BYTE_CLASSES[list(string.punctuation.encode())] = _MARK
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer that is serialized with each task, so executors don't need a copy of its file."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._cuttable = _preserves_segment_boundaries(config)
        self._dividable = self._cuttable and _is_divider_isolated(config)
        self._added_tokens = [
            token["content"].encode() for token in config["added_tokens"]
        ]
        self._tokenizer: Tokenizer | None = None
        self._forget()

    def encode(
        self, texts: pa.StringArray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with `end_id` after each text, and per-text offsets."""
        segments, text_offsets = self.segments(texts)
        ids, offsets = self.encode_segments(segments)
        offsets = offsets[text_offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def segments(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """Return independently tokenizable segments and each text's offset into them."""
        data, offsets = get_utf8_buffers(texts.cast(pa.string()))
        is_boundary = self._safe_cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return from_bytes(data, boundaries, pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def encode_segments(
        self, segments: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-segment offsets, using the segment cache."""
        if self._known.nbytes > REMEMBERED_BYTES:
            self._forget()
        unique_segments, inverse = distinct(segments.cast(pa.string()))
        # Look up the large cache in the small batch, not the reverse, to keep the hash table small.
        batch_indices = (
            pc.index_in(self._known, unique_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._known) + np.arange(is_cache_miss.sum())
        self._learn(unique_segments.filter(is_cache_miss))
        starts = self._offsets[cache_indices]
        lengths = (self._offsets[cache_indices + 1] - starts).take(inverse)
        return self._ids.take(
            concat_ranges(starts.take(inverse), lengths)
        ), lengths_to_offsets(lengths)

    def encode_unseen(self, segments: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode like `encode_segments` but bypass the cache, for segments not worth caching."""
        if not self._dividable:
            return self._encode_any(segments)
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        word_ids, word_offsets = self._encode_words(segments.filter(is_word))
        other_ids, other_offsets = self._encode_any(segments.filter(~is_word))
        lengths = np.zeros(len(segments), np.int64)
        lengths[is_word], lengths[~is_word] = np.diff(word_offsets), np.diff(
            other_offsets
        )
        is_word_token = is_word.repeat(lengths)
        ids = np.zeros(len(is_word_token), TOKEN_ID_DTYPE)
        ids[is_word_token], ids[~is_word_token] = word_ids, other_ids
        return ids, lengths_to_offsets(lengths)

    def _encode_words(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with separators to skip regex splitting, a third of tokenization time."""
        data, offsets = get_utf8_buffers(
            pc.binary_join_element_wise(words.cast("string"), "", _DIVIDER)
        )
        batch_offsets = np.append(offsets[:-1:SEGMENTS_PER_CALL], len(data))
        ids, _ = self._tokenize(
            from_bytes(data, batch_offsets, pa.string()), split=False
        )
        separators = np.flatnonzero(ids == self._tokenizer.token_to_id(_DIVIDER_SYMBOL))
        return np.delete(ids, separators), np.append(
            0, separators - np.arange(len(separators))
        )

    def _encode_any(self, segments: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        if not self._cuttable:
            return self._tokenize(segments)
        # Per-call overhead equals the cost of a word, so concatenate segments that cannot merge.
        data, offsets = get_utf8_buffers(segments.cast(pa.string()))
        is_batch_boundary = ~self._safe_cuts(data)[offsets]
        is_batch_boundary[::SEGMENTS_PER_CALL] = True
        ids, _ = self._tokenize(
            from_bytes(data, offsets[is_batch_boundary], pa.string())
        )
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        if token_offsets[-1] != len(data):
            # Tokens of different lengths share an id, so segment boundaries can't be recovered.
            return self._tokenize(segments)
        return ids, np.searchsorted(token_offsets, offsets)

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte offsets, 0 through `len(data)`, that no token can span."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._cuttable:
            return is_boundary
        raw = data.tobytes()
        byte_classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
        prev_class = byte_classes[1:-1]
        next_class = byte_classes[2:]
        is_delimiter = (next_class == _MARK) | (next_class == _SPACE)
        is_boundary[2:-1] = is_delimiter & (prev_class < next_class)
        ambiguous = np.flatnonzero(is_delimiter & (prev_class == _OTHER))
        is_boundary[ambiguous + 2] = _IS_WIDE_LETTER[
            data[ambiguous], data[ambiguous + 1]
        ]
        for token in self._added_tokens:
            start = -1
            while (start := raw.find(token, start + 1)) >= 0:
                is_boundary[start + 1 : start + len(token)] = False
        return is_boundary

    def _learn(self, segments: pa.StringArray) -> None:
        ids, offsets = self.encode_unseen(segments)
        self._known = pa.concat_arrays([self._known, segments])
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._ids = np.concatenate([self._ids, ids])

    def _tokenize(
        self, texts: pa.StringArray, split: bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._tokenizer is None:
            self._load()
        if self._dividable:
            self._tokenizer.pre_tokenizer = ByteLevel(
                add_prefix_space=False, use_regex=split
            )
        ids, lengths = [np.zeros(0, TOKEN_ID_DTYPE)], []
        for rows in iter_chunks(texts, 1 << 16):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids.append(
                np.fromiter(
                    chain.from_iterable(enc.ids for enc in encodings), TOKEN_ID_DTYPE
                )
            )
            lengths.extend(map(len, encodings))
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _load(self) -> None:
        # Each task has one core, so a thread per machine core would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(self._definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # A byte-level vocabulary represents each byte as one character, except in added tokens.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._offsets = np.zeros(0, TOKEN_ID_DTYPE), np.zeros(1, np.int64)


def _is_divider_isolated(config: dict) -> bool:
    model = config["model"]
    return (
        not model.get("ignore_merges")
        and sum(_DIVIDER_SYMBOL in token for token in model["vocab"]) == 1
        and not any(_DIVIDER in token["content"] for token in config["added_tokens"])
    )


def _preserves_segment_boundaries(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    return (
        config.get("normalizer") is None
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
    )
