"""Executor-side approximate passage matching with a q-gram index.

By the q-gram lemma, a passage of m characters that occurs with at most k edits shares at least
``m - q + 1 - k * q`` of its q-grams with the matching substring, all within k + 1 adjacent
diagonals. In each such band, a window of m characters slides over the item, and windows with enough
shared q-grams are verified by banded alignment (see Rasmussen et al., "Efficient q-Gram Filters for
Finding All Epsilon-Matches over a Given Length", 2006). There are no false negatives within the
edit budget, regardless of the passage's offset in the item.
"""

import functools
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np

from tractwise.functions.arrays import iter_row_slices
from tractwise.llm.batches import iter_bounded_ranges, lengths_to_offsets, concat_ranges

_GAP, _SPACE = 0, 32
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 1 << 17
_LOW_32_BITS_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class MatchTolerance:
    """Thresholds for approximate matching. Lengths are in normalised characters.

    Every substring of ``passage`` characters in an item is a passage; a shorter item is a single
    passage. An item matches wherever one of its passages does, with an edit distance of at most
    ``error_rate`` times the passage length. At least one q-gram must remain intact, which may lower
    the edit budget of a short passage. Items shorter than ``min_length`` are skipped because they
    would match by chance.
    """

    passage: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_length: int = 24

    def __post_init__(self) -> None:
        if not 0 < self.q <= self.min_length <= self.passage:
            raise ValueError("Choose 0 < q <= min_length <= passage")
        if not 0 <= self.error_rate * self.q < 1:
            raise ValueError("The lemma needs an error rate below 1 / q")

    def budgets(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance for each passage length."""
        edits_by_rate = np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)
        return np.minimum(edits_by_rate, lengths // self.q - 1)


class Occurrence(NamedTuple):
    """A passage match: the ``text`` and ``item`` indices, edit distance and code point span."""

    text: int
    item: int
    edits: int
    start: int
    end: int


@dataclass(frozen=True)
class _NormalisedTexts:
    """Concatenated, lowercased texts with each run of non-alphanumerics collapsed to one space.

    Each text is surrounded by padding that never matches. Text ``t`` starts at ``starts[t]`` in the
    original code points, and ``origins`` maps each position in ``codes`` to its original position.
    """

    codes: np.ndarray
    origins: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], gap: int) -> Self:
        joined = (" " * gap).join(["", *texts, ""])
        codes = _case_folding_table().take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        starts = lengths_to_offsets([len(text) + gap for text in texts]) + gap
        codes[concat_ranges(starts - gap, np.full(len(starts), gap))] = _GAP
        keep_mask = codes != _SPACE
        keep_mask[1:] |= keep_mask[:-1].copy()
        origins = np.flatnonzero(keep_mask)
        return cls(codes[origins], origins, starts)


@dataclass(frozen=True)
class PassageIndex:
    """A hash index with one entry per q-gram of the items concatenated in ``codes``.

    Item ``i`` is ``codes[starts[i]:starts[i + 1]]``, and its passage length is ``lengths[i]``. The
    q-grams in hash bucket ``slot`` are ``entries[firsts[slot]:firsts[slot + 1]]``, and ``offsets``
    holds their positions within their items. Adding a text position to an entry gives a *hit*: the
    item index in the upper 32 bits and the diagonal in the lower 32, offset by the item length so
    that it is never negative.
    """

    tolerance: MatchTolerance
    starts: np.ndarray
    lengths: np.ndarray
    codes: np.ndarray
    occupied: np.ndarray
    firsts: np.ndarray
    entries: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, items: Sequence[str], tolerance: MatchTolerance) -> Self:
        """Index all q-grams of the ``items``."""
        trimmed = list(map(_trimmed_codes, items))
        sizes = np.array(list(map(len, trimmed)), np.int64)
        starts = lengths_to_offsets(sizes)
        codes = np.concatenate([np.empty(0, np.uint32), *trimmed])

        qgram_counts = np.where(
            sizes >= tolerance.min_length, sizes - tolerance.q + 1, 0
        )
        item_ids = np.arange(len(sizes)).repeat(qgram_counts)
        offsets = concat_ranges(np.zeros_like(qgram_counts), qgram_counts)
        bits = min(24, (8 * len(item_ids) + 1).bit_length())
        slots = _hash_qgrams(codes, tolerance.q, bits)[starts[item_ids] + offsets]
        counts = np.bincount(slots, minlength=1 << bits)
        slot_order = np.argsort(slots, kind="stable")
        return cls(
            tolerance,
            starts=starts,
            lengths=np.minimum(sizes, tolerance.passage),
            codes=codes,
            occupied=counts > 0,
            firsts=lengths_to_offsets(counts).astype(np.int32),
            entries=((item_ids << 32) + sizes[item_ids] - offsets)[slot_order],
            offsets=offsets[slot_order].astype(np.int32),
        )

    def search(self, texts: Sequence[str]) -> Iterator[Occurrence]:
        """Yield the match with the fewest edits per text and item, taking the earliest on ties."""
        if not len(self.entries):
            return
        budgets = self.tolerance.budgets(self.lengths)
        max_edits = int(budgets.max())
        corpus = _NormalisedTexts.of(texts, gap=max_edits + 1)
        best_matches: dict[tuple[int, int], list[int]] = {}
        for passages in self._candidates(corpus.codes, budgets):
            item_ids, edits, starts, ends = self._align(
                corpus.codes, passages, 3 * max_edits + 1, budgets
            )
            midpoints = corpus.origins[(starts + ends) // 2]
            text_ids = np.searchsorted(corpus.starts, midpoints, "right") - 1
            spans = (
                corpus.origins.take([starts, ends - 1], mode="clip")
                - corpus.starts[text_ids]
            )
            for text_id, item_id, *match in np.vstack(
                [text_ids, item_ids, edits, spans.clip(0)]
            ).T.tolist():
                best_matches[text_id, item_id] = min(
                    match, best_matches.get((text_id, item_id), match)
                )
        for (text_id, item_id), (min_edits, first, last) in best_matches.items():
            yield Occurrence(
                text_id, item_id, min_edits, first, min(last + 1, len(texts[text_id]))
            )

    def _candidates(
        self, codes: np.ndarray, budgets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the ``_dense_passages`` for all hits in ``codes``, in batches of bounded size."""
        max_span = self.tolerance.passage + int(budgets.max())
        slots = _hash_qgrams(
            codes, self.tolerance.q, len(self.occupied).bit_length() - 1
        )
        positions = np.flatnonzero(self.occupied.take(slots))
        slots = slots[positions]
        slot_starts = self.firsts.take(slots)
        counts = self.firsts[1:].take(slots) - slot_starts

        for start, stop in iter_bounded_ranges(counts, _HITS_AT_ONCE):
            batch = slice(
                start, np.searchsorted(positions, positions[stop - 1] + max_span)
            )
            entry_indices = concat_ranges(slot_starts[batch], counts[batch])
            hits = self.entries.take(entry_indices) + positions[batch].repeat(
                counts[batch]
            )
            order = hits.argsort()
            passages = self._dense_passages(
                hits[order], self.offsets.take(entry_indices[order]), budgets
            )
            for passage_slice in iter_row_slices(
                passages.shape[1], self.tolerance.passage
            ):
                yield passages[:, passage_slice]

    def _dense_passages(
        self, hits: np.ndarray, offsets: np.ndarray, budgets: np.ndarray
    ) -> np.ndarray:
        """Return passages with enough of the sorted ``hits`` in one band to pass the q-gram filter.

        Each column is one passage: its item index, its offset in the item and its earliest possible
        start position in the text.
        """
        q = self.tolerance.q
        max_edits = int(budgets.max())
        sizes = np.diff(self.starts)
        min_extra_hits = self.lengths - q - budgets * q

        item_ids = hits >> 32
        dense_hits = hits[
            _find_dense_windows(hits, min_extra_hits[item_ids], budgets[item_ids])
        ]
        # Merge adjacent bands into a single, correspondingly wider band.
        bands = np.unique(
            dense_hits - (dense_hits & _LOW_32_BITS_MASK) % (max_edits + 1)
        )
        begin, end = np.searchsorted(hits, [bands, bands + 2 * max_edits + 1])
        band_ids = np.arange(len(bands)).repeat(end - begin)
        shared_qgrams = np.unique(
            (band_ids << 32) + offsets[concat_ranges(begin, end - begin)]
        )

        item_ids = bands[shared_qgrams >> 32] >> 32
        window_starts = _find_dense_windows(
            shared_qgrams, min_extra_hits[item_ids], self.lengths[item_ids] - q
        )
        item_ids = item_ids[window_starts]
        band_base = shared_qgrams[window_starts] & ~_LOW_32_BITS_MASK
        # Each dense window of q-grams maps to a range of passages that may overlap the previous one.
        first = np.maximum(
            band_base,
            shared_qgrams[window_starts + min_extra_hits[item_ids]]
            + q
            - self.lengths[item_ids],
        )
        last = np.minimum(
            shared_qgrams[window_starts],
            band_base + sizes[item_ids] - self.lengths[item_ids],
        )
        first[1:] = np.maximum(first[1:], last[:-1] + 1)
        passages = concat_ranges(first, last + 1 - first)

        band = bands[passages >> 32]
        offset = passages & _LOW_32_BITS_MASK
        return np.array(
            [
                band >> 32,
                offset,
                (band & _LOW_32_BITS_MASK) - sizes[band >> 32] + offset - max_edits,
            ]
        )

    def _align(
        self,
        codes: np.ndarray,
        passages: np.ndarray,
        band_width: int,
        budgets: np.ndarray,
    ) -> np.ndarray:
        """Align all passages at once, each on ``band_width`` diagonals from its earliest start.

        Returns the item indices, edit distances, starts and ends of the matches within budget. Each
        dynamic programming cell encodes ``edits * band_width + start_diagonal`` for its best path.
        """
        item_ids, offsets, min_starts = passages
        lengths = self.lengths[item_ids]
        steps = np.arange(self.tolerance.passage + band_width)[:, None]
        patterns = self.codes.take(
            self.starts[item_ids] + offsets + steps[:-band_width], mode="clip"
        )
        text_windows = codes.take(min_starts + steps, mode="clip")
        cells = np.arange(band_width, dtype=np.int32)[:, None].repeat(
            len(item_ids), axis=1
        )
        final_cells = np.empty_like(cells)
        for row in range(lengths.max()):
            mismatches = text_windows[row : row + band_width] != patterns[row]
            prev_cells = cells
            cells = cells + mismatches * np.int32(band_width)
            np.minimum(cells[:-1], prev_cells[1:] + band_width, out=cells[:-1])
            for left, cell in pairwise(cells):
                np.minimum(cell, left + band_width, out=cell)
            finished = np.flatnonzero(lengths == row + 1)
            final_cells[:, finished] = cells[:, finished]

        edits, start_diagonals = np.divmod(final_cells.min(axis=0), band_width)
        alignments = np.array(
            [
                item_ids,
                edits,
                min_starts + start_diagonals,
                min_starts + lengths + final_cells.argmin(axis=0),
            ]
        )
        return alignments[:, edits <= budgets[item_ids]]


def _find_dense_windows(
    values: np.ndarray, min_following: np.ndarray, max_distance: np.ndarray
) -> np.ndarray:
    """Return the start indices of dense windows in the sorted ``values``.

    A window is dense if at least ``min_following`` values follow its first within ``max_distance``.
    """
    last = np.arange(len(values)) + min_following
    distances = values.take(last, mode="clip") - values
    return np.flatnonzero((last < len(values)) & (distances <= max_distance))


@functools.cache
def _case_folding_table() -> np.ndarray:
    """Build a table mapping alphanumeric code points to lowercase and all others to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (ord(char.lower()[0]) if char.isalnum() else _SPACE for char in characters)
    return np.fromiter(folded, np.uint32)


def _trimmed_codes(item: str) -> np.ndarray:
    codes = _NormalisedTexts.of([item], gap=1).codes
    alnum_indices = np.flatnonzero(codes > _SPACE)
    return (
        codes[alnum_indices[0] : alnum_indices[-1] + 1]
        if len(alnum_indices)
        else codes[:0]
    )


def _hash_qgrams(codes: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only add hits, so no matches are lost."""
    count = max(0, len(codes) - q + 1)
    hashes = np.zeros(count, np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + count]
        hashes *= _HASH_MULTIPLIER
    return (hashes >> 32 - bits).astype(np.intp)
