"""Draw documents that resemble a target collection, by importance resampling over hashed word runs.

A feature is a run of one or more consecutive words, a bucket is the CRC-32 of the run modulo a number of buckets. No run is ever
put together as a text. A dictionary automaton holds distinct words between their delimiters, each with its CRC and length as
payload. Scanning a text emits the payloads of its words, and the payloads of neighbours compose to the CRC of their run.

Each worker's dictionary grows with the words that it meets; words beyond its size get their payload directly, so its size
changes no result. Bucket counts are summed in the tasks, so the shuffle carries one row for each task and bucket.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.rolling import TextSlice, text_slices, word_spans
from salescope.llm.rows import stored

#: Words of a worker's dictionary, and the most bytes that one of them may have.
DICTIONARY_WORDS, LONGEST_WORD = 200_000, 40
ALL_BITS = 0xFFFFFFFF
MATCH = np.dtype([("end", np.int64), ("payload", np.int64)])

#: Lower-cases A-Z and turns every other ASCII character that is no letter or digit into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _through(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


@lru_cache(maxsize=1)
def _doublings() -> list[np.ndarray]:
    """For each power of two, what so many further bytes do to the bits of a CRC."""
    one = [[zlib.crc32(b"\0", b << 8 * place ^ ALL_BITS) ^ ALL_BITS for b in range(256)] for place in range(4)]
    tables = [np.array(one, np.uint32)]
    while len(tables) < 32:
        tables.append(_through(tables[-1], tables[-1]))
    return tables


def composed(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of texts followed by others, from the CRCs of both and the ``length`` in bytes of the latter."""
    for k in range(int(length.max(initial=0)).bit_length()):
        first = np.where(length >> k & 1, _through(_doublings()[k], first), first)
    return first ^ second


def payload(word: bytes) -> int:
    return zlib.crc32(word) | len(word) << 32


class WordDictionary:
    """An Aho-Corasick automaton over delimiter-bounded words that emits their payloads."""

    def __init__(self):
        self.automaton, self.fresh = ahocorasick.Automaton(), {}

    def learn(self) -> None:
        """Take the words met since the last time into the automaton, each time it would double."""
        size = len(self.automaton)
        if len(self.fresh) >= max(size, 1000) and size < DICTIONARY_WORDS:
            for word, own in list(self.fresh.items())[: DICTIONARY_WORDS - size]:
                self.automaton.add_word(f" {word.decode('latin-1')} ", own)
            self.automaton.make_automaton()
            self.fresh = {}
        elif len(self.fresh) >= DICTIONARY_WORDS:
            self.fresh = {}

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Start and payload of every word of a text that has spaces for delimiters."""
        starts, ends = word_spans(np.frombuffer(text, np.uint8))
        payloads = np.full(len(starts), -1, np.int64)
        if len(self.automaton):
            found = np.fromiter(self.automaton.iter(f" {text.decode('latin-1')} "), MATCH)
            payloads[np.searchsorted(ends, found["end"] - 1)] = found["payload"]
        for k in np.flatnonzero(payloads < 0).tolist():
            word = text[starts[k] : ends[k]]
            if (own := self.fresh.get(word)) is None:
                own = payload(word)
                if len(word) <= LONGEST_WORD:
                    self.fresh[word] = own
            payloads[k] = own
        self.learn()
        return starts, payloads


@lru_cache(maxsize=1)
def worker_dictionary() -> WordDictionary:
    return WordDictionary()


def features(part: TextSlice, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number and bucket of every feature, and each text's number of words."""
    starts, payloads = worker_dictionary().scan(b" ".join(part.texts).translate(WORD_BYTES))
    n_words = np.diff(np.searchsorted(starts, np.append(part.starts, len(part.data) + 1)))
    text, crc, length = np.repeat(np.arange(len(n_words)), n_words), (payloads & ALL_BITS).astype(np.uint32), payloads >> 32
    space, run, texts, found = np.uint32(zlib.crc32(b" ")), crc, [text], [crc % buckets]
    for more in range(1, longest):
        run = composed(composed(run[:-1], space, np.ones(len(run[:-1]), np.int64)), crc[more:], length[more:])
        inside = text[more:] == text[:-more]
        texts.append(text[more:][inside])
        found.append(run[inside] % buckets)
    return np.concatenate(texts), np.concatenate(found).astype(np.int64), n_words


def bucket_counts(docs: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in text_slices(batches):
            total += np.bincount(features(part, buckets, longest)[1], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": pa.array(held, pa.int64()), "n": pa.array(total[held], pa.int64())})

    partial = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for bucket, n in partial.groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def _gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousandfold log ratio of each bucket's smoothed share in the target and in the corpus."""
    n, all_corpus, all_target = len(corpus), float(corpus.sum()), float(target.sum())
    ratios = ((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """``scored`` with ``rank``. Scores are whole numbers of a range that does not grow with the table, so their counts tell how
    many documents lie above each one, and only documents of one score are put in order together."""
    per_score = sorted(scored.where("drawable").groupBy("score").count().collect(), reverse=True)
    wanted = sum(n for _, n in per_score) * percent // 100
    above = [(score, upto - n) for (score, n), upto in zip(per_score, accumulate(n for _, n in per_score), strict=True) if upto - n < wanted]
    above = scored.sparkSession.createDataFrame(above, "score long, above long").withColumn("drawable", F.lit(True))
    scored = scored.join(F.broadcast(above), ["score", "drawable"], "left")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    high, low = scored.where("above is not null").withColumn("rank", place), scored.where("above is null").withColumn("rank", F.lit(None))
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).cast("long").alias("rank")
    return high.union(low).select("doc_id", "n_features", "weight", "score", rank)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, buckets: int = 10_000, longest: int = 2, least_words: int = 20
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for each row of ``docs``.

    ``weight`` is the mean gain of a document's features: how much more often their buckets occur in the texts of ``target``.
    ``score`` adds seeded Gumbel noise, so that the highest scores are a draw without replacement by weight. Of the documents
    with at least ``least_words`` words, ``percent`` are drawn and ranked from 1 on; ties go to the smaller doc_id.

    A null or empty text has no features and weight 0. Rows that repeat a doc_id are drawn on their own. A row without doc_id
    has no score and is never drawn. Other columns are ignored. An empty target gives every bucket the gain of absence.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    gains = _gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text, bucket, n_words = features(part, buckets, longest)
            n = np.bincount(text, minlength=len(n_words))
            total = np.bincount(text, gains[bucket], len(n_words)).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": part.rows.column("doc_id"), "n_features": pa.array(n, pa.int64()),
                    "weight": pa.array(total // np.maximum(n, 1), pa.int64()), "enough": pa.array(n_words >= least_words),
                }
            )

    weighed = docs.mapInArrow(weigh, "doc_id long, n_features long, weight long, enough boolean")
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = weighed.withColumn("score", F.col("weight") + noise)
    return _ranked(stored(scored.withColumn("drawable", F.col("enough") & F.col("score").isNotNull()), "scores"), percent)
