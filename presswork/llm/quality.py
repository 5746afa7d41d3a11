"""Quality classifier by co-training: a view of the text and a view of the metadata teach each other."""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.common import read_table
from presswork.session import checkpointed
from presswork.workers import map_arrow

# Documents to learn from at most, on average: labelled ones and as many without a label.
SAMPLE_DOCUMENTS = 10_000
ROUNDS = 3
# A pseudo-label is passed on when a view is this sure of it.
CONFIDENT = 0.98

_SYMBOLS = string.punctuation
_OTHER, _LOWER, _UPPER, _DIGIT, _SPACE, _LINE = (len(_SYMBOLS) + i for i in range(6))
_CLASSES = len(_SYMBOLS) + 6
_BYTE_CLASS = np.full(256, _OTHER, np.int64)
for _bytes, _class in ((string.ascii_lowercase, _LOWER), (string.ascii_uppercase, _UPPER), (string.digits, _DIGIT),
                       (" \t\r\v\f", _SPACE), ("\n", _LINE)):
    _BYTE_CLASS[list(_bytes.encode())] = _class
_BYTE_CLASS[list(_SYMBOLS.encode())] = range(len(_SYMBOLS))
META_BUCKETS = 64
# Words share the lower half of the buckets, runs of four bytes the upper half. One run in eight, by its hash, is
# looked at: neighbouring runs say much the same.
GRAM_BUCKETS = 1 << 16
FOLDS = 5


def text_features(texts: list[str]) -> np.ndarray:
    """One row per text: how often each kind of character occurs in a word, and how varied the words are."""
    raw = [t.encode() for t in texts]
    owner = np.repeat(np.arange(len(raw)), [len(r) for r in raw]) * _CLASSES
    kinds = _BYTE_CLASS[np.frombuffer(b"".join(raw), np.uint8)]
    counts = np.bincount(owner + kinds, minlength=len(raw) * _CLASSES).reshape(len(raw), _CLASSES)
    words = [t.split() for t in texts]
    n = np.array([len(w) for w in words], float)
    distinct = np.array([len(set(w)) for w in words], float)
    per_word = np.minimum(counts / np.maximum(n, 1)[:, None], 20)
    # Long texts repeat words anyway; a power of the length allows for it.
    varied = np.stack([distinct / np.maximum(n, 1), distinct / np.maximum(n, 1) ** 0.8, np.log1p(n)], 1)
    return np.hstack([per_word, np.sqrt(per_word), varied])


@dataclass
class Grams:
    """Words and runs of four bytes, hashed to buckets, of many texts in a row.

    Text ``i`` holds entries ``ends[i - 1]`` to ``ends[i]``; ``bucket`` says what occurs and ``times`` how often.
    """

    ends: np.ndarray
    bucket: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Grams:
        buckets, times, half = [], [], GRAM_BUCKETS // 2
        for text in texts:
            text = text.lower()
            words = Counter(text.split())
            raw = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
            runs = ((raw[:-3] * 31 + raw[1:-2]) * 31 + raw[2:-1]) * 31 + raw[3:] if len(raw) > 3 else raw[:0]
            runs *= np.uint32(2654435761)
            runs, n = np.unique(runs[runs >> np.uint32(14) & np.uint32(7) == 0] >> np.uint32(17), return_counts=True)
            buckets.append(np.concatenate([np.array([crc32(w.encode()) % half for w in words], np.int64), runs + half]))
            times.append(np.concatenate([np.array(list(words.values()), np.int64), n]))
        return cls(np.cumsum([len(b) for b in buckets]), np.concatenate([*buckets, [0]])[:-1].astype(np.uint16),
                   np.concatenate([*times, [0]])[:-1].astype(np.float32))

    def blocks(self, texts: int = 500) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """A block of texts at a time: which, and owner, bucket and times of their entries. Bounds the memory of a step."""
        starts = np.concatenate([[0], self.ends])
        for i in range(0, len(self.ends), texts):
            own = starts[i:i + texts + 1]
            entries = slice(own[0], own[-1])
            yield (slice(i, i + len(own) - 1), np.repeat(np.arange(len(own) - 1), np.diff(own)), self.bucket[entries],
                   self.times[entries])

    def log_ratios(self, labels: np.ndarray) -> np.ndarray:
        """How much more often each bucket occurs in texts labelled 1 than in those labelled 0, as a logarithm."""
        found = np.full((2, GRAM_BUCKETS), 0.5)
        for texts, owner, bucket, _ in self.blocks():
            for y in (0, 1):
                found[y] += np.bincount(bucket[labels[texts][owner] == y], minlength=GRAM_BUCKETS)
        share = np.log(found / np.array([[(labels == y).sum() + 1] for y in (0, 1)]))
        return share[1] - share[0]

    def means(self, ratios: np.ndarray) -> np.ndarray:
        """Mean log-ratio of each text's words and of its runs of bytes."""
        out = np.zeros((len(self.ends), 2))
        for texts, owner, bucket, times in self.blocks():
            column, n = 2 * owner + (bucket >= GRAM_BUCKETS // 2), 2 * (texts.stop - texts.start)
            total = np.bincount(column, ratios[bucket] * times, minlength=n)
            out[texts] = (total / np.maximum(np.bincount(column, times, minlength=n), 1)).reshape(-1, 2)
        return out


def metadata_features(langs: list, sources: list, sizes: list) -> np.ndarray:
    """One row per document: hashed language and source, and its length; NULLs are a value of their own."""
    out = np.zeros((len(langs), META_BUCKETS + 3))
    for i, (lang, source, size) in enumerate(zip(langs, sources, sizes)):
        out[i, crc32(f"lang {lang}".encode()) % META_BUCKETS] = 1
        out[i, crc32(f"source {source}".encode()) % META_BUCKETS] = 1
        length = math.log1p(max(0, size or 0))
        out[i, -3:] = size is None, length, length * length / 10
    return out


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class View:
    """Logistic regression on standardized features, with a calibration of its log-odds."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> View:
        mean, scale = x.mean(0), x.std(0) + 1e-6
        z = np.hstack([np.clip((x - mean) / scale, -8, 8), np.ones((len(x), 1))])
        w = np.zeros(z.shape[1])
        ridge = np.full(z.shape[1], penalty)
        ridge[-1] = 1e-6
        for _ in range(25):
            p = _sigmoid(z @ w)
            step = np.linalg.solve((z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(ridge), z.T @ (y - p) - ridge * w)
            w += step
            if abs(step).max() < 1e-6:
                break
        return cls(mean, scale, w)

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8) @ self.weights[:-1] + self.weights[-1]
        return self.slope * z + self.shift

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """Refit slope and shift on held-out labels."""
        own = View.fit(self.log_odds(x)[:, None], y)
        self.slope = max(0.0, float(own.weights[0] / own.scale[0]))
        self.shift = float(own.weights[1]) - self.slope * float(own.mean[0])


@dataclass
class QualityModel:
    """Two calibrated views. Without any views, all documents count as good."""

    prior: float = 0.0
    text: View | None = None
    metadata: View | None = None
    ratios: np.ndarray | None = None
    passed_on: list[tuple[int, int]] = field(default_factory=list)

    def scores(self, text: np.ndarray, grams: Grams, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by text, by metadata, and by both together."""
        if self.text is None:
            one = np.ones(len(text))
            return one, one, one
        a = self.text.log_odds(np.hstack([text, grams.means(self.ratios)]))
        b = self.metadata.log_odds(metadata)
        return _sigmoid(a), _sigmoid(b), _sigmoid(a + b - self.prior)


def read_words(text: np.ndarray, grams: Grams, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``text`` with what the words of every row say by the labels of the others, and the ratios from all labels.

    A labelled row is judged by ratios from the other folds, or its own rare words would give its label away.
    """
    ratios = grams.log_ratios(labels)
    means, fold = grams.means(ratios), np.arange(len(labels)) * 7919 % FOLDS
    for f in range(FOLDS):
        own = (fold == f) & (labels >= 0)
        means[own] = grams.means(grams.log_ratios(np.where(fold == f, -1, labels)))[own]
    return np.hstack([text, means]), ratios


def co_train(text: np.ndarray, grams: Grams, metadata: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS,
             confident: float = CONFIDENT) -> QualityModel:
    """Train both views on rows labelled 1 or 0, with help from the rows labelled -1.

    In every round each view labels the rows that it is sure of, for the other
    view to learn from. A fifth of the labelled rows is kept aside to calibrate.
    The text view reads words by how often they occur in good and bad texts.
    """
    known = np.random.default_rng(0).permutation(np.flatnonzero(labels >= 0))
    aside, own = known[::5], np.setdiff1d(known, known[::5])
    if min((labels[part] == c).sum() for part in (aside, own) for c in (0, 1)) == 0:
        return QualityModel()
    pool = np.flatnonzero(labels < 0)
    given = {"text": np.full(len(labels), -1), "metadata": np.full(len(labels), -1)}
    views, x, model = {}, {"text": text, "metadata": metadata}, QualityModel()
    for r in range(rounds + 1):
        taught = np.where(np.isin(np.arange(len(labels)), own), labels, given["text"])
        x["text"], model.ratios = read_words(text, grams, taught)
        for name in x:
            taught = pool[given[name][pool] >= 0]
            views[name] = View.fit(x[name][np.concatenate([own, taught])],
                                   np.concatenate([labels[own], given[name][taught]]).astype(float))
        if r == rounds or not len(pool):
            break
        for name, other in (("text", "metadata"), ("metadata", "text")):
            p = _sigmoid(views[name].log_odds(x[name][pool]))
            given[other][pool] = np.where(p >= confident, 1, np.where(p <= 1 - confident, 0, -1))
        model.passed_on.append((int((given["metadata"] >= 0).sum()), int((given["text"] >= 0).sum())))
    good = labels[aside].mean()
    model.prior = float(np.log(good / (1 - good)))
    for name, view in views.items():
        view.calibrate(x[name][aside], labels[aside].astype(float))
    model.text, model.metadata = views["text"], views["metadata"]
    return model


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                       F.col("lang").cast("string"), F.col("source").cast("string"), F.col("n_chars").cast("long"))


def _features(batch: pa.RecordBatch, rows: slice) -> tuple[np.ndarray, Grams, np.ndarray]:
    own = batch.slice(rows.start, rows.stop - rows.start)
    texts = own.column(1).to_pylist()
    return text_features(texts), Grams.of(texts), metadata_features(*(own.column(i).to_pylist() for i in (2, 3, 4)))


def _runs(batch: pa.RecordBatch, rows: int = 500) -> Iterator[slice]:
    for i in range(0, batch.num_rows, rows):
        yield slice(i, min(i + rows, batch.num_rows))


def train_quality(docs: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from about ``sample_documents`` labelled documents and as many unlabelled ones, chosen by a hash.

    ``labels`` needs ``doc_id`` and ``quality`` (1 good, 0 bad; anything else
    counts as unlabelled). Only the features of the sample reach the driver.
    """
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000))
    known = (labels.where(F.col("quality").isin(0, 1)).groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg(F.min("quality").cast("int").alias("quality")))
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    marked = checkpointed(ids.join(known, "doc_id", "left").withColumn("quality", F.coalesce("quality", F.lit(-1))))
    # Labels may be of other documents too, so only those met here are counted.
    n_known, n_other = marked.agg(F.count_if(F.col("quality") >= 0), F.count_if(F.col("quality") < 0)).first()

    def part(n: int) -> int:
        return min(1_000_000, int(1_000_000 * sample_documents / max(1, n)) + 1)

    wanted = marked.where(draw < F.when(F.col("quality") >= 0, part(n_known)).otherwise(part(n_other)))
    # The first condition repeats the draw before the join, so that most texts are never moved.
    sample = (_columns(docs).where(draw < max(part(n_known), part(n_other))).join(wanted, "doc_id"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _runs(batch):
                text, grams, metadata = _features(batch, rows)
                starts = np.concatenate([[0], grams.ends])
                parts = [[a[i:j].tobytes() for i, j in zip(starts, starts[1:])]
                         for a in (grams.bucket, np.minimum(grams.times, 65535).astype(np.uint16))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows.start:rows.stop], batch.column(5)[rows.start:rows.stop],
                     *(pa.array([r.tobytes() for r in x.astype("<f4")]) for x in (text, metadata)), *map(pa.array, parts)],
                    ["doc_id", "quality", "text", "metadata", "bucket", "times"])

    rows = map_arrow(sample, work, "doc_id long, quality int, text binary, metadata binary, bucket binary, times binary").toPandas()
    if not len(rows):
        return QualityModel()
    rows = rows.sort_values("doc_id", kind="stable")
    text, metadata = (np.stack([np.frombuffer(r, "<f4") for r in rows[c]]).astype(float) for c in ("text", "metadata"))
    bucket, times = (np.frombuffer(b"".join(rows[c]), np.uint16) for c in ("bucket", "times"))
    grams = Grams(np.cumsum([len(r) // 2 for r in rows["bucket"]]), bucket, times.astype(np.float32))
    return co_train(text, grams, metadata, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The quality of every document by its whole text and its metadata.

    ``docs`` needs ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``;
    other columns are ignored. NULL counts as an empty text and as a value of
    its own elsewhere. A text without any word tells nothing and is kept. Rows
    stay as they come, repeated ones and ones without a doc_id too.

    Returns doc_id, text_score, metadata_score, score, kept (score >= threshold).
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _runs(batch):
                scores = model.scores(*_features(batch, rows))
                blank = np.array([not t.strip() for t in batch.column(1)[rows.start:rows.stop].to_pylist()], bool)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows.start:rows.stop], *map(pa.array, scores),
                     pa.array((scores[2] >= threshold) | blank)],
                    ["doc_id", "text_score", "metadata_score", "score", "kept"])

    return map_arrow(_columns(docs), work,
                     "doc_id long, text_score double, metadata_score double, score double, kept boolean")


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those that the classifier rejects; columns unchanged."""
    rejected = score_quality(docs, train_quality(docs, labels), threshold).where(~F.col("kept")).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality(docs, read_table(spark, data_dir, "labels")))
