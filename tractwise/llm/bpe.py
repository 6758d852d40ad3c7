"""Byte-level BPE encoding and decoding, without a shuffle.

Each task processes a megabyte of text at a time and concatenates the bytes of its distinct words
into one array. Each iteration then merges the lowest-ranked pair of every word in one vectorized
step. Ranks are found by binary search over the vocabulary's sorted pair keys.
"""

import json
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tractwise.llm.batches import (
    add_batch_columns,
    lengths_to_offsets,
    concat_ranges,
    to_strings,
    to_utf8_bytes,
)
from tractwise.llm.pretokens import pretokenize

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "byte_bpe_50k.json"

# Limit the vocabulary size because it is broadcast.
MAX_FILE_BYTES = 64 << 20

_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer, stored as arrays.

    Token ``t`` is ``spellings[offsets[t]:offsets[t + 1]]``. The pair ``(a, b)`` has the key
    ``a << 32 | b``. ``pair_ranks`` is aligned with the sorted ``pair_keys``, and ``merged`` is
    indexed by rank.
    """

    spellings: np.ndarray
    offsets: np.ndarray
    byte_tokens: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged: np.ndarray
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | Path | None = None) -> Self:
        """Load a tokenizer JSON file, by default the 50,257-token one in ``$TOKENIZER_DIR``."""
        file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE))
        if file.stat().st_size > MAX_FILE_BYTES:
            raise ValueError(f"{file} is too large to send to every executor")
        config = json.loads(file.read_bytes())
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        bytes_by_id = {
            token_id: bytes(map(alphabet.get, token))
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        # Append a sentinel larger than any pair key to keep binary search results in bounds.
        keys = np.array(
            [*(vocab[a] << 32 | vocab[b] for a, b in pairs), np.iinfo(np.int64).max]
        )
        order = np.argsort(keys, kind="stable")
        return cls(
            spellings=np.frombuffer(b"".join(token_bytes), np.uint8),
            offsets=lengths_to_offsets([len(token) for token in token_bytes]),
            byte_tokens=np.array([vocab[char] for char in alphabet], np.int32),
            pair_keys=keys[order],
            pair_ranks=order.astype(np.int32),
            merged=np.array([vocab[a + b] for a, b in pairs], np.int32),
            specials=special_tokens,
        )

    def encode(self, texts: pa.Array, match_specials: bool = True) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        segments = [self._segments(text, match_specials) for text in to_strings(texts)]
        words, word_offsets = pretokenize(
            [plain for parts in segments for plain in parts[0::2]]
        )
        words = words.dictionary_encode()
        tokens, starts, counts = self._merge(words.dictionary)
        word_ids = words.indices.to_numpy()
        ids = tokens[concat_ranges(starts[word_ids], counts[word_ids])]
        offsets = lengths_to_offsets(counts[word_ids])[word_offsets]

        # Insert a special token before every plain segment except the first of each text.
        segment_offsets = lengths_to_offsets(
            [len(parts) // 2 + 1 for parts in segments]
        )
        special_ids = [
            self.specials[token] for parts in segments for token in parts[1::2]
        ]
        ids = np.insert(ids, np.delete(offsets, segment_offsets), special_ids)
        offsets = (
            offsets[segment_offsets] + segment_offsets - np.arange(len(segment_offsets))
        )
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to a string."""
        tokens = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (tokens >= 0) & (tokens < len(self.offsets) - 1)
        tokens = np.where(in_vocab, tokens, 0).astype(np.intp)
        sizes = np.diff(self.offsets)[tokens] * in_vocab
        data = self.spellings[concat_ranges(self.offsets[tokens], sizes)].tobytes()
        offsets = lengths_to_offsets(sizes)[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        return [
            data[start:end].decode(errors="replace")
            for start, end in zip(offsets, offsets[1:])
        ]

    def _segments(self, text: str, match_specials: bool) -> list[str]:
        """Split into alternating plain text and special tokens, with plain text at both ends."""
        patterns = [
            re.escape(token)
            for token in self.specials
            if match_specials and token in text
        ]
        longest_first = "|".join(sorted(patterns, key=len, reverse=True))
        return re.split(f"({longest_first})", text) if patterns else [text]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair, with one binary search per distinct pair."""
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        keys = pairs.dictionary.to_numpy()
        positions = np.searchsorted(self.pair_keys, keys)
        ranks = np.where(
            self.pair_keys[positions] == keys, self.pair_ranks[positions], _NO_MERGE
        )
        return ranks.take(pairs.indices.to_numpy())

    def _merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply all BPE merges. Return the tokens and each word's start offset and token count."""
        symbols = self.byte_tokens.take(
            np.frombuffer(b"".join(to_utf8_bytes(words)), np.uint8)
        )
        lengths = pc.binary_length(words).to_numpy()
        tokens = np.empty_like(symbols)
        starts = lengths_to_offsets(lengths)[:-1]
        counts = lengths.copy()
        active = np.arange(len(lengths))
        # Rank of the pair starting at each symbol; -1 means it still needs a lookup.
        ranks = np.full(len(symbols), -1, np.int32)
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks(symbols[stale], symbols[stale + 1])

            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            done = min_ranks == _NO_MERGE
            drop_mask = np.repeat(done, lengths)
            tokens[concat_ranges(starts[active[done]], lengths[done])] = symbols[
                drop_mask
            ]
            counts[active[done]] = lengths[done]

            is_min_rank = (ranks == min_ranks.repeat(lengths)) & ~drop_mask
            merge_indices = _drop_overlapping_merges(np.flatnonzero(is_min_rank))
            symbols[merge_indices] = self.merged[ranks[merge_indices]]
            ranks[merge_indices] = ranks[merge_indices - 1] = -1
            drop_mask[merge_indices + 1] = True
            lengths = lengths - np.diff(np.searchsorted(merge_indices, offsets))
            keep_indices = np.flatnonzero(~drop_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            active, lengths = active[~done], lengths[~done]
        return tokens, starts, counts


def encode(
    docs_df: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    match_specials: bool = True,
    round_trip: bool = False,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``token_ids`` to the columns in ``keep``, plus ``decoded`` if ``round_trip`` is set.

    Special token strings are encoded as their token ids unless ``match_specials`` is false. No
    extra tokens are added and no text is truncated. Null and empty strings produce no tokens. Rows
    are encoded independently, so duplicates are preserved.
    """
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> list:
        ids = broadcast_vocab.value.encode(texts, match_specials)
        return [ids, broadcast_vocab.value.decode(ids)] if round_trip else [ids]

    fields = (
        "token_ids array<int>, decoded string" if round_trip else "token_ids array<int>"
    )
    return add_batch_columns(docs_df, text, fields, encode_batch, keep)


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    ids: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode the ``ids`` column, including special tokens, into a ``decoded`` column.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8
    becomes U+FFFD.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    return add_batch_columns(
        encoded_df,
        ids,
        "decoded string",
        lambda ids: [broadcast_vocab.value.decode(ids)],
        keep,
    )


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so "aaa" merges from the left."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_start) & 1 == 0]


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used in vocabulary files, in byte order.

    Visible Latin-1 characters map to their own code point. Other bytes use characters from U+0100.
    """
    placeholder_chars = map(chr, range(256, 512))
    return {
        (
            chr(byte)
            if chr(byte).isprintable() and byte != 32
            else next(placeholder_chars)
        ): byte
        for byte in range(256)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in unsupported_options)
        or any(
            token.get(flag)
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation or affixes is supported"
        )
