"""Executor-side helpers for computing shingle sets and their b-bit MinHash signatures."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

from tractwise.llm.batches import lengths_to_offsets, concat_ranges
from tractwise.llm.words import GOLDEN_RATIO_64, Words, mix64


def shingles(text: bytes, width: int) -> Iterator[tuple[bytes, ...]]:
    """Return the ``width``-word shingles, with A-Z lowercased. Fewer words form one shingle."""
    words = text.lower().split()
    return zip(*(words[offset:] for offset in range(min(width, len(words)))))


@dataclass(frozen=True)
class ShingleHashes:
    """64-bit shingle hashes for a batch of texts. Hashes for text t start at ``offsets[t]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], width: int) -> Self:
        """Hash every shingle of every text."""
        words = Words.of(texts)
        hashes = words.hashes()
        word_counts = np.diff(words.offsets)
        shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        text_ends = np.repeat(words.offsets[1:], shingle_counts)
        values = hashes[starts]
        for positions in (starts + step for step in range(1, width)):
            values = mix64(
                values * GOLDEN_RATIO_64
                + hashes.take(positions, mode="clip") * (positions < text_ends)
            )
        return cls(values, lengths_to_offsets(shingle_counts))

    def sizes_and_fingerprints(self) -> tuple[list[int], list[bytes]]:
        """Return each text's distinct shingle count and a 16-byte fingerprint of its set."""
        sizes, fingerprints = [], []
        for start, stop in zip(self.offsets, self.offsets[1:]):
            ordered = np.sort(self.values[start:stop])
            distinct = np.append(ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]])
            sizes.append(len(distinct))
            fingerprints.append(hashlib.sha256(distinct).digest()[:16])
        return sizes, fingerprints

    def signatures(self, num_slots: int, bits: int) -> np.ndarray:
        """Return a ``bits``-bit MinHash value per text and slot, using one permutation per slot."""
        values = self.values.astype(np.uint32)
        non_empty = np.diff(self.offsets) > 0
        starts = self.offsets[:-1][non_empty]
        permuted = np.empty_like(values)
        seeds = mix64(np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        min_hashes = np.zeros((len(non_empty), num_slots), np.uint64)
        for slot, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            min_hashes[non_empty, slot] = np.minimum.reduceat(permuted, starts)
        return (mix64(min_hashes + seeds) >> (64 - bits)).astype(np.int64)
