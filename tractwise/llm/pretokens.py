r"""Executor-side pre-tokenization: split texts into the words that bound byte-level BPE merges.

The splits are equivalent to the following regex, but are vectorized over a whole batch by comparing
the classes of adjacent characters::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import functools
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tractwise.llm.batches import lengths_to_offsets

# Suffixes that form a separate word together with a preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = range(0xD800, 0xE000)


def pretokenize(texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the UTF-8 words of all texts in order, and the offset of each text's first word."""
    joined = "".join(texts)
    text_offsets = lengths_to_offsets([len(text) for text in texts])
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    char_classes = _classes().take(codes)
    is_text_boundary = np.zeros(len(codes) + 1, bool)
    is_text_boundary[text_offsets] = True

    # A word is a run of one character class. The last whitespace character before a word is split
    # from its run, and becomes the word's prefix if it is a plain space.
    is_word_start = is_text_boundary.copy()
    non_space = char_classes != _SPACE
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        codes[:-1] != ord(" ")
    )
    is_word_start[:-2] |= ~non_space[:-1] & non_space[1:] & ~is_text_boundary[1:-1]

    apostrophes = np.flatnonzero((codes == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + step]]
            matches = matches[codes[matches + step] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    data = joined.encode()
    word_offsets = np.flatnonzero(is_word_start)
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    buffers = [None, pa.py_buffer(byte_offsets[word_offsets]), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return words, np.searchsorted(word_offsets, text_offsets)


@functools.cache
def _classes() -> np.ndarray:
    """Build a lookup table from code point to character class."""
    codes = np.delete(np.arange(sys.maxunicode + 1, dtype=np.uint32), _SURROGATES)
    characters = pa.array(codes.view("U1"))
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, predicate in predicates.items():
        classes[codes[np.asarray(predicate(characters))]] = char_class
    # Arrow treats the four ASCII separators as whitespace, but Unicode does not.
    classes[0x1C:0x20] = _OTHER
    return classes
