"""Text quality by supervised subword embeddings.

A document is a bag of hashed features: its words, its runs of four bytes, and the difference
of each word's hash to that of the word before it, which is the same feature wherever a word
repeats itself.  Each feature has a learned vector; a document's vectors are averaged and a
softmax layer turns the average into class probabilities.  Vectors and layer are trained
together by stochastic gradient descent on a bounded sample of labelled documents.

As the layer is linear, a score needs only each feature's product with it, so the model that
scores the corpus is one number for each feature.

A null or empty text has no features and gets the share of good documents in the sample;
without any labelled documents every score is 1.  Equal texts get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.common import flat_bytes, text_slices
from bourse.llm.labelled import fit_once, labelled_sample
from bourse.llm.words import word_hashes, word_spans

BUCKET_BITS = 18
DIMENSIONS = 12


def _bucket(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features of all texts: their buckets, and where those of each text start (with the end)."""
    b, starts = flat_bytes(texts)
    begin, end, first = word_spans(b, starts)
    h = word_hashes(b, begin, end)
    yield _bucket(h), first
    step = h.copy()
    step[1:] -= h[:-1]
    at = first[:-1][first[:-1] < len(h)]
    step[at] = h[at] ^ np.uint64(0x5555555555555555)
    yield _bucket(step * np.uint64(0x9E3779B97F4A7C15) + np.uint64(0x632BE59BD9B4E019)), first
    if len(b) >= 4:
        x = b.astype(np.uint32)
        x = x[:-3] << 24 | x[1:-2] << 16 | x[2:-1] << 8 | x[3:]
        yield ((x * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.int32), np.minimum(starts, len(x))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[first[1:]] - total[first[:-1]]


def bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text's distinct buckets and their shares of its features."""
    out = []
    for some in text_slices(texts):
        kinds = list(features(some))
        for i in range(len(some)):
            ids, counts = np.unique(np.concatenate([x[f[i] : f[i + 1]] for x, f in kinds]), return_counts=True)
            out.append((ids, (counts / max(1, counts.sum())).astype(np.float32)))
    return out


def fit(texts: pa.Array, labels: pa.Array, epochs: int = 6, rate: float = 20.0) -> bytes:
    """Train on the sample; returns the intercept and then each feature's weight towards class 1."""
    y = labels.to_numpy(zero_copy_only=False)
    rng, size = np.random.default_rng(0), 1 << BUCKET_BITS
    vectors = rng.uniform(-0.1, 0.1, (size, DIMENSIONS)).astype(np.float32)
    layer, intercept = np.zeros((2, DIMENSIONS), np.float32), np.zeros(2, np.float32)
    rows, steps = bags(texts), 0
    for _ in range(epochs if len(set(y.tolist())) == 2 else 0):
        for i in rng.permutation(len(rows)):
            ids, share = rows[i]
            now = rate * (1 - steps / (epochs * len(rows)))
            steps += 1
            mean = share @ vectors[ids]
            z = layer @ mean + intercept
            p = np.exp(z - z.max())
            error = p / p.sum()
            error[y[i]] -= 1
            back = error @ layer
            layer -= 0.1 * now * np.outer(error, mean)
            intercept -= 0.001 * now * error
            vectors[ids] -= now * np.outer(share, back)
    towards = vectors @ (layer[1] - layer[0])
    prior = (y.sum() + 1e-6) / (len(y) + 1e-6)
    start = intercept[1] - intercept[0] if steps else np.log(prior / (1 - prior + 1e-9))
    return np.append(np.float32(start), towards).astype(np.float32).tobytes()


def score(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """The probability of class 1 for each text."""
    out = [np.zeros(0)]
    for some in text_slices(texts):
        total, n = np.zeros(len(some)), np.zeros(len(some))
        for ids, first in features(some):
            total, n = total + _sums(model[1:][ids], first), n + np.diff(first)
        out.append(1 / (1 + np.exp(-np.clip(model[0] + total / np.maximum(n, 1), -50, 50))))
    return np.concatenate(out)


def quality_function(docs: DataFrame, labels: DataFrame, label: str = "quality", most: int = 3000):
    """A function from a text column to the probability that the text is labelled 1, learned from at
    most ``most`` of the labelled documents in ``labels`` (doc_id and the column ``label``)."""
    model = docs.sparkSession.sparkContext.broadcast(fit_once(labelled_sample(docs, labels, label, most), fit))

    @F.arrow_udf("double")
    def of_text(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.frombuffer(model.value, np.float32)
        for x in texts:
            yield pa.array(score(x, weights))

    return lambda text: of_text(F.coalesce(text.cast("string"), F.lit("")))
