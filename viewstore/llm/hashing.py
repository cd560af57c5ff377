"""Hash the words and word shingles of whole batches of texts at once.

Words are runs of characters other than space and ``\\t \\n \\v \\f \\r``; only
A-Z are lower-cased.  All hashes are non-negative 63-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text hashed at a time; each takes about 40 bytes of working memory.
CHUNK_BYTES = 250_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xC2B2AE3D27D4EB4F)
_powers = np.cumprod(np.full(64, _BASE))
_BYTES = np.arange(256)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
# Everything in ASCII but letters and digits; other characters belong to words.
IS_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_IS_LETTER = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
_IS_MARK = np.isin(_BYTES, [ord(mark) for mark in ".,;:!?"])
_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint64) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def pieces(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``CHUNK_BYTES``; a longer text is a run of its own."""
    lengths = pa.compute.binary_length(batch[text]).fill_null(0).to_numpy(zero_copy_only=False)
    start, held = 0, 0
    for row, length in enumerate(lengths):
        if held and held + length > CHUNK_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += int(length)
    if start < batch.num_rows:
        yield batch.slice(start)


def word_hashes(texts: pa.Array, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and for text ``i`` its words as ``[bounds[i], bounds[i + 1])``."""
    hashes, bounds, _, _ = located_words(texts, separators)
    return hashes, bounds


def located_words(
    texts: pa.Array, separators: np.ndarray = IS_SPACE, split_marks: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_hashes``, with where each word starts in the texts' bytes, and the bytes.

    With ``split_marks`` a last ``. , ; : ! ?`` right after an ASCII letter is a word of its own.
    """
    global _powers
    nothing = np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64), np.empty(0, np.int64), np.empty(0, np.uint8)
    texts = pa.array(texts.fill_null(""), pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return nothing
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    space = separators[raw]
    first = np.empty(size, bool)
    first[0] = True
    first[1:] = space[:-1]
    first[offsets[:-1][offsets[:-1] < size]] = True
    first &= ~space
    if split_marks:
        last = np.append(space[1:] | first[1:], True)
        first[1:] |= _IS_MARK[raw[1:]] & _IS_LETTER[raw[:-1]] & last[1:]
    starts = np.flatnonzero(first)
    if not len(starts):
        return nothing
    within = np.arange(size) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    within[space] = 0
    within[: starts[0]] = 0
    if within.max() >= len(_powers):
        _powers = np.cumprod(np.full(int(within.max()) + 1, _BASE))
    terms = _LOWERED[raw] * _powers[within]
    terms[space] = 0
    return mix(np.add.reduceat(terms, starts)), np.searchsorted(starts, offsets), starts, raw


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, with bounds as for words.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    counts = np.diff(bounds)
    number = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    out = np.concatenate(([0], np.cumsum(number)))
    at = np.repeat(bounds[:-1] - out[:-1], number) + np.arange(out[-1])
    end = np.repeat(bounds[1:], number)
    folded = words[at]
    for step in range(1, width):
        there = at + step < end
        following = words[np.minimum(at + step, max(len(words) - 1, 0))]
        folded = np.where(there, mix(folded * _FOLD + following), folded)
    return (folded >> np.uint64(1)).astype(np.int64), out


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, bounds = shingle_hashes(*word_hashes(texts), width)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
