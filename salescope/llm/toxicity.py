"""A small convolutional text classifier for toxic documents, trained and applied in numpy.

A word's vector is the sum of two hashed embeddings, one for the word and one for its first four bytes, so unseen forms of a
known stem still count. Filters one, two and three words wide run over the whole text; each keeps its strongest answer
(max pooling), and a logistic layer weighs these answers. Spark trains the model in one task on a bounded sample of labelled
rows and applies it to all documents in parallel.

Texts of different languages reach different scores for equal content, so each language has its own threshold. The language
is judged from the function words of the text itself. Scores are shifted so that 0.5 is the threshold of every language.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.rolling import BYTE_VALUES, TextSlice, span_hashes, text_slices

#: Labelled rows of each class that a model is trained on at most; the sample is drawn by a hash of doc_id.
SAMPLE_PER_CLASS = 4000
BUCKETS, SIZE, FILTERS, WIDTHS, STEM = 1 << 16, 8, 8, (1, 2, 3), 4
#: Frequent words that tell the language of a text.
FUNCTION_WORDS = {
    "en": "the and of to is that with for was it",
    "de": "der die und das ist zu den von nicht mit",
    "fr": "le les et des un une est dans pour du",
    "es": "el los y que las por con una del se",
}

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int32)


def _word_buckets(words: str) -> np.ndarray:
    return np.concatenate([_bucket(span_hashes(BYTE_VALUES[np.frombuffer(w.encode(), np.uint8)], np.array([0]), np.array([len(w)]))) for w in words.split()])


_LANGUAGE = np.zeros(BUCKETS + 1, np.int64)
for _code, _words in enumerate(FUNCTION_WORDS.values(), 1):
    _LANGUAGE[_word_buckets(_words)] = _code


class HashedTexts:
    """Word and stem buckets of some texts in a row. After each text come places of padding, so no filter spans two texts."""

    def __init__(self, part: TextSlice):
        data = _LOWER[part.data]
        inside = np.concatenate(([False], _IN_WORD[data], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        values, pad, n = BYTE_VALUES[data], max(WIDTHS), len(part.texts)
        text = np.searchsorted(part.starts, starts, side="right") - 1
        self.starts = np.searchsorted(starts, part.starts) + pad * np.arange(n)
        self.words = np.full(len(starts) + pad * n, BUCKETS, np.int32)
        self.stems = self.words.copy()
        at = np.arange(len(starts)) + pad * text
        self.words[at] = _bucket(span_hashes(values, starts, ends))
        self.stems[at] = _bucket(span_hashes(values, starts, np.minimum(starts + STEM, ends)))
        known = _LANGUAGE[self.words[at]]
        votes = np.bincount(text * 5 + known, minlength=5 * n).reshape(n, 5)[:, 1:]
        self.language = np.where(votes.any(axis=1), votes.argmax(axis=1) + 1, 0)


class Classifier:
    """The model's arrays; ``thresholds`` has a logit for an unknown language and one for each known one."""

    NAMES = ("words", "stems", "filters", "bias", "weights", "offset", "thresholds")

    def __init__(self, **arrays: np.ndarray):
        for name in self.NAMES:
            setattr(self, name, arrays[name])

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, **{name: getattr(self, name) for name in self.NAMES})
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Classifier:
        return cls(**np.load(io.BytesIO(data)))

    def answers(self, texts: HashedTexts) -> np.ndarray:
        """What every filter says at every place, at least 0."""
        vectors = self.words[texts.words] + self.stems[texts.stems]
        padding, out, first = texts.words == BUCKETS, [], 0
        for width in WIDTHS:
            found = np.tile(self.bias[len(out)], (len(vectors), 1))
            for shift in range(width):
                found[: len(vectors) - shift] += vectors[shift:] @ self.filters[first + shift]
            first += width
            out.append(found)
        answers = np.maximum(np.concatenate(out, axis=1), 0)
        answers[padding] = 0
        return answers

    def logits(self, texts: HashedTexts) -> np.ndarray:
        return np.maximum.reduceat(self.answers(texts), texts.starts, axis=0) @ self.weights + self.offset

    def scores(self, texts: HashedTexts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(texts) - self.thresholds[texts.language], -30, 30).astype(np.float64)))


def _first_embeddings(buckets: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """How far above expectation each bucket's share of toxic texts is, from -1 to 1."""
    seen = np.zeros((2, BUCKETS + 1))
    for own, label in zip(buckets, toxic, strict=True):
        seen[int(label), np.unique(own)] += 1
    expected = seen.sum(axis=0) * toxic.mean()
    excess = np.tanh((seen[1] - expected) / np.sqrt(expected + 1) / 6)
    excess[BUCKETS] = 0
    return excess


def _best_threshold(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> float:
    """The middle of the gap that misjudges the least weight."""
    order = np.argsort(logits)
    mistakes = np.concatenate(([0], np.cumsum(np.where(toxic[order], weight[order], -weight[order]))))
    ends = np.concatenate(([logits[order[0]] - 2], logits[order], [logits[order[-1]] + 2]))
    best = np.flatnonzero(mistakes <= mistakes.min() + 1e-9)
    best = best[np.argmax(ends[best + 1] - ends[best])]
    return float(ends[best] + ends[best + 1]) / 2


def train(texts: list[bytes], toxic: np.ndarray, weight: np.ndarray, epochs: int = 4, rate: float = 0.05, seed: int = 7) -> Classifier:
    """Fit a classifier; ``weight`` says how many labelled rows each text stands for when thresholds are set."""
    random = np.random.default_rng(seed)
    batches = []
    for at in range(0, len(texts), 128):
        rows = pa.record_batch({"text": pa.array(texts[at : at + 128], pa.binary())})
        batches.append((HashedTexts(TextSlice(rows, texts[at : at + 128])), slice(at, at + 128)))
    own = [[part for h, _ in batches for part in np.split(getattr(h, kind), h.starts[1:])] for kind in ("words", "stems")]
    tables = []
    for buckets in own:
        table = (random.standard_normal((BUCKETS + 1, SIZE)) * 0.01).astype(np.float32)
        table[:, 0] += _first_embeddings(buckets, toxic)
        table[BUCKETS] = 0
        tables.append(table)
    filters = (random.standard_normal((sum(WIDTHS), SIZE, FILTERS)) * 0.1).astype(np.float32)
    filters[:, 0] += np.float32(0.5)
    model = Classifier(
        words=tables[0], stems=tables[1], filters=filters, bias=np.zeros((len(WIDTHS), FILTERS), np.float32),
        weights=np.full(len(WIDTHS) * FILTERS, 0.2, np.float32), offset=np.float32(-2), thresholds=np.zeros(len(FUNCTION_WORDS) + 1, np.float32),
    )
    for _ in range(epochs):
        for k in random.permutation(len(batches)):
            hashed, rows = batches[k]
            answers = model.answers(hashed)
            pooled = np.maximum.reduceat(answers, hashed.starts, axis=0)
            error = (1 / (1 + np.exp(-(pooled @ model.weights + model.offset))) - toxic[rows]).astype(np.float32) / len(pooled)
            back = np.where(pooled > 0, error[:, None] * model.weights, 0).astype(np.float32)
            ends = [*hashed.starts[1:].tolist(), len(answers)]
            best = np.stack([a + answers[a:b].argmax(axis=0) for a, b in zip(hashed.starts.tolist(), ends, strict=True)])
            first = 0
            steps = []
            for w, width in enumerate(WIDTHS):
                own_filters = slice(w * FILTERS, (w + 1) * FILTERS)
                grad, at = back[:, own_filters], best[:, own_filters]
                for shift in range(width):
                    place = np.minimum(at + shift, len(answers) - 1)
                    words, stems = hashed.words[place], hashed.stems[place]
                    vectors = model.words[words] + model.stems[stems]
                    steps.append((first + shift, np.einsum("nf,nfs->sf", grad, vectors), words, stems, grad[:, :, None] * model.filters[first + shift].T[None]))
                first += width
                model.bias[w] -= rate * grad.sum(axis=0)
            model.weights -= rate * (pooled.T @ error)
            model.offset -= np.float32(rate * error.sum())
            for k_filter, step, words, stems, vectors in steps:
                model.filters[k_filter] -= rate * step
                np.subtract.at(model.words, words, rate * vectors)
                np.subtract.at(model.stems, stems, rate * vectors)
            model.words[BUCKETS] = model.stems[BUCKETS] = 0
    logits = np.concatenate([model.logits(h) for h, _ in batches])
    language = np.concatenate([h.language for h, _ in batches])
    overall = _best_threshold(logits, toxic, weight)
    for code in range(len(model.thresholds)):
        mine = language == code
        enough = min(toxic[mine].sum(), (~toxic[mine]).sum()) >= 20
        model.thresholds[code] = _best_threshold(logits[mine], toxic[mine], weight[mine]) if enough else overall
    return model


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: (r["place"], r["text"]))
    if rows:
        toxic = np.array([r["toxic"] == 1 for r in rows])
        share = np.where(toxic, toxic.sum(), (~toxic).sum())
        weight = np.array([r["labelled"] for r in rows]) / share
        yield pa.record_batch({"model": pa.array([train([r["text"].encode() for r in rows], toxic, weight).to_bytes()], pa.binary())})


def train_classifier(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> bytes | None:
    """A model from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of ``docs``; None if no labelled text is found.

    At most ``per_class`` rows of each class are used. Rows with a null in either column are left out.
    """
    labels = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).dropna()
    place = F.xxhash64("doc_id")
    picked = None
    for toxic in (0, 1):
        own = labels.where(F.col("toxic") == toxic)
        sample = own.withColumn("place", place).orderBy("place", "doc_id").limit(per_class).withColumn("labelled", F.lit(own.count()))
        picked = sample if picked is None else picked.union(sample)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    # The picked rows are at most twice per_class.
    sample = texts.join(F.broadcast(picked), "doc_id").select("place", "text", "toxic", "labelled")
    found = sample.repartition(1).mapInArrow(_fit, "model binary").collect()
    return bytes(found[0].model) if found else None


def _scored(batches: Iterator[pa.RecordBatch], model: bytes | None) -> Iterator[tuple[TextSlice, np.ndarray]]:
    read = Classifier.from_bytes(model) if model else None
    for part in text_slices(batches):
        yield part, read.scores(HashedTexts(part)) if read else np.zeros(len(part.texts))


def score_documents(docs: DataFrame, model: bytes | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, toxic from 0.5) for each row of ``docs``, from the whole text alone.

    A null or empty text is scored as one without words. Without a model every score is 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, shared.value):
            yield pa.record_batch({"doc_id": part.rows.column("doc_id"), "score": pa.array(scores, pa.float64())})

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(score, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: bytes | None) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose ``text`` scores below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def harmless(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, scores in _scored(batches, shared.value):
            yield part.rows.filter(pa.array(scores < 0.5))

    return docs.mapInArrow(harmless, docs.schema)
