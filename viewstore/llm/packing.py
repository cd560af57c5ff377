"""Pack tokenized examples into training sequences of fixed length.

Vector bin packing: a sequence has room for so many tokens, segments and
loss-bearing tokens at once.  The next example is the one whose needs, as a
vector, have the largest dot product with the room that is left.  What no
example fits is filled with the beginning of one, whose rest is packed later.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .hashing import located_words, pieces

# Examples among which the next one is chosen.
POOL = 1024
# Words whose ids a Python worker remembers, in about 40 bytes each.
REMEMBERED = 1_500_000
SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, loss_tokens long, "
    "sequence_id long, offset long, ids binary"
)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
    end_id: int = 2,
    tokens: int = 4096,
    segments: int = 256,
    loss_tokens: int = 4096,
) -> DataFrame:
    """Return one row per piece of an example, with its place in a sequence.

    An example is the ids of its prompt, if there is a prompt column, of its
    text, and ``end_id``; null texts are empty.  The prompt bears no loss.
    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers,
    ``start`` how many of the example come before it, ``offset`` where it
    stands in its sequence.  Every id lies in exactly one piece.  Each task
    packs its own rows; what it has left at the end goes into sequences whose
    lengths are powers of two, which need no padding.  Repeated and null ids
    are packed row by row.
    """
    prompt = F.col(prompt_column) if prompt_column else F.lit(None).cast("string")
    rows = docs.select(F.col(id_column).cast("long").alias("id"), prompt.alias("prompt"), F.col(text_column).alias("text"))
    limits = np.array([tokens, segments, loss_tokens])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _tokenizer(tokenizer_path)
        packer = _Packer(limits, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for part in pieces(batch, "text"):
                prompts = encode(part["prompt"]) if prompt_column else [np.empty(0, np.uint32)] * part.num_rows
                for doc, before, ids in zip(part["id"].to_pylist(), prompts, encode(part["text"]), strict=True):
                    packer.add(doc, np.concatenate((before, ids, [end_id])).astype("<u4"), len(before))
                yield packer.taken()
        packer.finish()
        yield packer.taken()

    return rows.mapInArrow(run, SCHEMA)


class WordTokenizer:
    """Ids of whole texts, from a tokenizer that never joins words across white space.

    Each distinct word is tokenized once and remembered.  A mark such as a
    comma after an ASCII letter counts as a word of its own, as the tokenizer
    never joins those either.  Words are remembered in lower case, which is too
    coarse for special tokens: texts that hold one, in any case, go to the
    tokenizer whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(os.fspath(path))
        self.special = "|".join(re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values())
        self._forget()

    def _forget(self) -> None:
        # Word hashes in ascending order, and where each word's ids lie.
        self.known, self.begin, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, "<u4")

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        hashes, bounds, starts, raw = located_words(texts, split_marks=True)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            # A word ends before the next one at the latest, and never spans texts.
            ends = np.append(starts[1:], len(raw))
            self._learn(distinct[new], at[new], [
                bytes(raw[a:b]).strip().decode() for a, b in zip(starts[first[new]].tolist(), ends[first[new]].tolist(), strict=True)
            ])
            at = np.searchsorted(self.known, distinct)
        number = self.size[at][which]
        out = np.concatenate(([0], np.cumsum(number)))
        all_ids = self.ids[np.repeat(self.begin[at][which] - out[:-1], number) + np.arange(out[-1])]
        ids = [all_ids[out[a] : out[b]] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        if self.special:
            special = pa.compute.match_substring_regex(texts, self.special, ignore_case=True).fill_null(False)
            for row in np.flatnonzero(special.to_numpy(zero_copy_only=False)).tolist():
                ids[row] = np.array(self.tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, "<u4")
        return ids

    def _learn(self, hashes: np.ndarray, at: np.ndarray, words: list[str]) -> None:
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        size = np.array([len(ids) for ids in found], np.int64)
        begin = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate((self.ids, np.fromiter(itertools.chain.from_iterable(found), "<u4", size.sum())))
        self.known, self.begin, self.size = (
            np.insert(old, at, add) for old, add in ((self.known, hashes), (self.begin, begin), (self.size, size))
        )


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, which keeps its words from task to task."""
    return WordTokenizer(path)


class _Packer:
    def __init__(self, limits: np.ndarray, first_sequence: int) -> None:
        self.limits, self.sequence = limits, first_sequence
        self.pool: list[tuple] = []  # (doc, ids of the whole example, start, prompt length)
        self.needs = np.empty((0, 3), np.int64)
        self.rows: list[tuple] = []

    def add(self, doc: int | None, ids: np.ndarray, prompt: int) -> None:
        self._put([(doc, ids, 0, prompt)])
        while len(self.pool) > POOL or self.needs[:, 0].sum() > POOL * self.limits[0]:
            self._fill(int(self.limits[0]))

    def finish(self) -> None:
        """Full sequences while there are tokens for them, then powers of two."""
        while self.pool:
            left = int(self.needs[:, 0].sum())
            self._fill(min(int(self.limits[0]), 1 << (left.bit_length() - 1)))

    def taken(self) -> pa.RecordBatch:
        types = [pa.int64()] * 7 + [pa.binary()]
        columns = list(zip(*self.rows, strict=True)) or [[]] * len(types)
        names = [field.split()[0] for field in SCHEMA.split(", ")]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def _put(self, items: list[tuple]) -> None:
        self.pool += items
        needs = [[len(ids) - start, 1, len(ids) - max(start, prompt)] for _, ids, start, prompt in items]
        self.needs = np.concatenate((self.needs, np.array(needs, np.int64).reshape(-1, 3)))

    def _fill(self, tokens: int) -> None:
        """Fill one sequence of ``tokens`` tokens from the pool."""
        room, offset = np.array([tokens, *self.limits[1:]]), 0
        while room.min() > 0 and self.pool:
            fits = (self.needs <= room).all(axis=1)
            # The last segment is for what fills the sequence up.
            if room[1] == 1:
                fits &= self.needs[:, 0] == room[0]
            gain = (self.needs / self.limits) @ (room / self.limits)
            if fits.any():
                best = int(np.argmax(np.where(fits, gain, -1)))
                take = int(self.needs[best, 0])
            else:
                best = int(np.argmax(self.needs[:, 0]))
                take = self._beginning(best, room)
            doc, ids, start, prompt = self.pool[best]
            loss = max(0, start + take - max(start, prompt))
            self.rows.append(
                (doc, start, take, len(ids), loss, self.sequence, offset, ids[start : start + take].tobytes())
            )
            room, offset = room - [take, 1, loss], offset + take
            self.pool[best] = self.pool[-1]
            self.needs[best] = self.needs[-1]
            self.pool.pop()
            self.needs = self.needs[:-1]
            if start + take < len(ids):
                self._put([(doc, ids, start + take, prompt)])
        self.sequence += 1

    def _beginning(self, item: int, room: np.ndarray) -> int:
        """How many tokens of an example fit, by tokens and by loss."""
        _, ids, start, prompt = self.pool[item]
        return int(min(len(ids) - start, room[0], max(0, prompt - start) + room[2]))
