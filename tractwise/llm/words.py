"""The words of many texts as one array of hashes, for use inside tasks."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tractwise.llm.batches import lengths_to_offsets, concat_ranges

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LANE_BYTES = 8
_LANE_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LANE_BYTES + 1)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Runs of bytes other than ASCII white space, with A to Z in lower case.

    Word ``w`` is ``data[starts[w]:ends[w]]``, and text ``t`` has the words from ``offsets[t]`` up
    to ``offsets[t + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> Self:
        """Split UTF-8 texts into their words."""
        data = b" ".join([b"", *texts, b" " * _LANE_BYTES]).lower()
        codes = np.frombuffer(data, np.uint8)
        blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        starts = edges[0::2].copy()
        ends = edges[1::2].copy()
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        return cls(data, starts, ends, np.searchsorted(starts, text_starts))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each whole word, which is read eight bytes at a time."""
        lanes = (self.ends - self.starts + _LANE_BYTES - 1) // _LANE_BYTES
        lane = concat_ranges(np.zeros_like(lanes), lanes)
        at = np.repeat(self.starts, lanes) + _LANE_BYTES * lane
        values = self._read(
            at, np.minimum(np.repeat(self.ends, lanes) - at, _LANE_BYTES)
        )
        terms = mix64(values + (lane.view(np.uint64) + 1) * GOLDEN_RATIO_64)
        sums = np.add.reduceat(terms, lengths_to_offsets(lanes)[:-1])
        return mix64(sums + (self.ends - self.starts).view(np.uint64))

    def ending_hashes(self, size: int) -> np.ndarray:
        """A 64-bit hash of each word's last ``size`` bytes, up to eight."""
        at = np.maximum(self.starts, self.ends - size)
        return mix64(self._read(at, self.ends - at))

    def _read(self, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        from_each_byte = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return from_each_byte[at] & _LANE_MASKS[sizes]
