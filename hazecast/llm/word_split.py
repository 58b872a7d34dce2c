"""Vectorized pre-tokenization: split texts into the words that byte-level BPE encodes separately.

The output matches ``SPLIT_PATTERN``, the regex used with the 50k byte-level vocabularies. Running the
regex word by word is several times slower than finding the boundaries between character classes.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hazecast.functions.text import WHITE_SPACE
from hazecast.llm.hashing import (
    ArrowTexts,
    lengths_to_offsets,
    small_slices,
    text_bytes,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_UNKNOWN, _SPACE, _LETTER, _NUMBER, _OTHER = range(5)


def split_words(rows: pa.Table | pa.RecordBatch) -> pa.ListArray:
    """Split each ``text`` into words that concatenate back to the original text."""
    class_cache = np.zeros(0x110000, np.uint8)
    return pa.concat_arrays(
        [_split(chunk["text"], class_cache) for chunk in small_slices(rows)]
    )


def _split(texts: ArrowTexts, class_cache: np.ndarray) -> pa.ListArray:
    data, offsets = text_bytes(texts)
    chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    classes = _classify_chars(chars, class_cache)
    is_text_start = np.zeros(len(chars) + 1, bool)
    is_text_start[lengths_to_offsets(pc.utf8_length(texts).to_numpy())] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    is_leading_space = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:-1]
    )
    is_word_start[:-2] |= is_leading_space
    is_word_start[1:-1] &= ~(is_leading_space & (chars[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((chars == ord("'")) & is_word_start[:-1])
    for suffix in _CONTRACTIONS if len(apostrophes) else ():
        matches = apostrophes
        for distance, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + distance]]
            matches = matches[chars[matches + distance] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    word_offsets = (
        np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        .take(np.flatnonzero(is_word_start))
        .astype(np.int32)
    )
    words = pa.Array.from_buffers(
        pa.binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, offsets), words)


def _classify_chars(chars: np.ndarray, class_cache: np.ndarray) -> np.ndarray:
    classes = class_cache.take(chars)
    if classes.all():
        return classes
    code_points = np.unique(chars[classes == _UNKNOWN])
    uncached_chars = pa.array(map(chr, code_points), pa.string())
    class_masks = (
        pc.is_in(uncached_chars, pa.array(list(WHITE_SPACE))),
        pc.utf8_is_alpha(uncached_chars),
        pc.utf8_is_numeric(uncached_chars),
    )
    class_cache[code_points] = np.select(
        list(map(np.asarray, class_masks)), (_SPACE, _LETTER, _NUMBER), _OTHER
    )
    return class_cache.take(chars)
