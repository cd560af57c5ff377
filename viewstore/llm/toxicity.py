"""Score documents by their toxic passages.

Words get log-odds of appearing in toxic rather than other labelled documents,
smoothed by a Dirichlet prior.  A linear scan finds every passage whose summed
log-odds cannot grow by lengthening or cutting it.  How likely a text without
toxic words is to hold a passage that good by chance follows an extreme-value
law in its length, which makes scores of short and long texts comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .hashing import IS_PUNCTUATION, pieces, word_hashes
from .staging import stage

# Labelled documents that the word statistics are taken from, at most.
TRAINING_DOCUMENTS = 50_000
# Toxic documents a word must appear in, and standard errors its log-odds must lie above zero.
LEAST_DOCUMENTS, LEAST_Z = 3, 3.0
# The prior counts each word so often on either side, and as much again in
# proportion to its share of all words, up to this many in total.
PRIOR_EACH, PRIOR_WORDS = 0.5, 1_000.0
# What each word without evidence takes from a passage's score.
DRIFT = 0.1
# Words within which a repeated word counts once, so that stuttering text isn't toxic.
ECHO = 100


class Lexicon(NamedTuple):
    """Hashes of toxic words, ascending, and their log-odds."""

    words: np.ndarray
    odds: np.ndarray


def learn(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    training_documents: int = TRAINING_DOCUMENTS,
) -> Lexicon:
    """Learn toxic words from documents labelled 0 or 1; others are ignored.

    At most ``training_documents`` labels are used, chosen by a hash of the id,
    which bounds the lexicon too.
    """
    chosen = (
        labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
        .filter("id IS NOT NULL AND toxic IN (0, 1)").dropDuplicates(["id"])
        .orderBy(F.xxhash64("id"), "id").limit(training_documents)
    )
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = (
        texts.join(F.broadcast(chosen), "id").select("toxic", "text")
        .mapInArrow(_count, "word long, toxic long, other long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    )
    counts = stage(counts, "word-counts")
    total = counts.agg(F.sum("toxic"), F.sum("other"), F.count("*")).first()
    toxic_total, other_total, vocabulary = (float(n or 0) for n in total)
    prior = PRIOR_EACH + PRIOR_WORDS * (F.col("toxic") + F.col("other")) / (toxic_total + other_total or 1.0)
    all_prior = PRIOR_EACH * vocabulary + PRIOR_WORDS
    side = lambda name, size: F.log((F.col(name) + prior) / (size + all_prior - F.col(name) - prior))
    found = (
        counts.filter(F.col("toxic") >= LEAST_DOCUMENTS)
        .withColumn("odds", side("toxic", toxic_total) - side("other", other_total))
        .withColumn("error", F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("other") + prior)))
        .filter(F.col("odds") > LEAST_Z * F.col("error")).orderBy("word").select("word", "odds").toPandas()
    )
    return Lexicon(found["word"].to_numpy(np.int64), found["odds"].to_numpy(np.float64))


def score(docs: DataFrame, lexicon: Lexicon, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Return ``(doc_id, score, passages)`` for every row.

    ``score`` runs from 0 to 1; ``passages`` lists ``(start_word, end_word,
    score)`` with the end exclusive.  Texts without toxic words, null and empty
    ones included, score 0.  Repeated and null ids are scored row by row.
    """
    schema = f"doc_id {docs.schema[id_column].dataType.simpleString()}, score double, passages {_PASSAGES}"
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        lambda batches: _score(batches, lexicon), schema
    )


_PASSAGES = "array<struct<start_word:long,end_word:long,score:double>>"
_PASSAGES_ARROW = pa.list_(pa.struct({"start_word": pa.int64(), "end_word": pa.int64(), "score": pa.float64()}))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, bounds = word_hashes(texts, IS_PUNCTUATION)
    return (hashes >> np.uint64(1)).astype(np.int64), bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each word appears, batch by batch."""
    for batch in batches:
        for part in pieces(batch, "text"):
            words, bounds = _words(part["text"])
            own = [np.unique(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            toxic = np.repeat(part["toxic"].to_numpy(zero_copy_only=False), [len(x) for x in own])
            distinct, which = np.unique(np.concatenate(own), return_inverse=True)
            counts = [np.bincount(which, toxic == side, len(distinct)).astype(np.int64) for side in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (distinct, *counts)], ["word", "toxic", "other"])


def _score(batches: Iterator[pa.RecordBatch], lexicon: Lexicon) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            words, bounds = _words(part["text"])
            at = np.searchsorted(lexicon.words, words)
            hit = np.flatnonzero(np.append(lexicon.words, -1)[at] == words)
            ranges = np.searchsorted(hit, bounds)
            scores, passages = np.zeros(part.num_rows), [[] for _ in range(part.num_rows)]
            for row in np.flatnonzero(np.diff(ranges)):
                own = hit[ranges[row] : ranges[row + 1]]
                own = own[_fresh(own.tolist(), words[own].tolist())]
                found = toxic_passages((own - bounds[row]).tolist(), lexicon.odds[at[own]].tolist())
                scores[row] = _chance(found, int(bounds[row + 1] - bounds[row]))
                passages[row] = [dict(zip(("start_word", "end_word", "score"), x, strict=True)) for x in found]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(scores), pa.array(passages, _PASSAGES_ARROW)], ["doc_id", "score", "passages"]
            )


def _fresh(places: list[int], words: list[int]) -> list[bool]:
    """Whether each word counts: not if it already did within the last ``ECHO`` words."""
    last: dict[int, int] = {}
    fresh = []
    for place, word in zip(places, words, strict=True):
        fresh.append(place - last.get(word, place - ECHO - 1) > ECHO)
        if fresh[-1]:
            last[word] = place
    return fresh


def toxic_passages(places: list[int], odds: list[float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments, given where the words with positive scores stand.

    Every word between them scores ``-drift``.  Each open segment remembers the
    running total before and after it, and which one before it was the last to
    begin lower.  A new one is joined with the last that began lower, unless that
    one had already reached as high.  Those in between are never looked at twice,
    so the time grows with the number of words.
    """
    open_: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, gain in zip(places, odds, strict=True):
        before = total - drift * (place - last - 1)
        total, last = before + gain, place
        start, low, below = place, before, len(open_) - 1
        while below >= 0 and open_[below][2] >= low:
            below = open_[below][4]
        while below >= 0 and open_[below][3] < total:
            start, _, low, _, earlier = open_[below]
            del open_[below:]
            below = earlier
        open_.append((start, place + 1, low, total, below))
    return [(start, end, high - low) for start, end, low, high, _ in open_]


def _chance(passages: list[tuple[int, int, float]], words: int) -> float:
    """How surely a text of this length is not free of toxic passages.

    Chance alone makes about ``words * exp(-s)`` passages of log-odds ``s`` or
    more, so the best one stays below ``s`` with the exponential of minus that.
    """
    return float(np.exp(-words * np.exp(-max(x[2] for x in passages))))
