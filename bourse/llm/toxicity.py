"""Toxic documents by a support vector machine over a subsequence string kernel.

Two words are alike under the kernel when they share subsequences of three letters, gaps
included; wider gaps count less.  An insult therefore stays recognisable with letters put
between its own.  Signs and invisible characters are dropped before, however many there are, and
single letters written apart count as one word.

Labels belong to whole documents, but an insult is one word among many.  Training starts from
the words of each toxic document that speak most against it by their frequency in both classes,
then alternates between fitting the machine and adding the clean documents' words that it
gets most wrong.  The Nyström method keeps the machine small: words are described by their
kernel values with a set of landmark words.  Its decision is linear in the words'
subsequences, so that the trained machine is one weight for each subsequence of three letters.
A document scores as its worst word, turned into a probability by a logistic curve.

A null or empty text has no words and the lowest score; without labelled documents of both
classes every score is 0.  Equal texts get equal scores.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.common import flat_bytes, ranges, text_slices
from bourse.llm.labelled import fit_once, labelled_sample
from bourse.llm.words import word_hashes, word_spans

#: Letters of the kernel: a to z, and five for the bytes of other letters; 0 is no letter.
LETTERS = 32
#: Distances from the first letter of a subsequence to the second, and on to the third.
STEPS = [(i, j) for i in (1, 2, 3) for j in (1, 2, 3)]
DECAY = 0.6
LANDMARKS = 256


def _letters() -> np.ndarray:
    of = np.zeros(256, np.int32)
    for i in range(26):
        of[[ord("a") + i, ord("A") + i]] = i + 1
    for sign, letter in zip("013457@$!", "oieastasi"):  # digits and signs that stand in for letters
        of[ord(sign)] = of[ord(letter)]
    of[128:192] = 27 + np.arange(64) % 32 % 5
    return of


LETTER = _letters()


def _signs() -> np.ndarray:
    """Which characters of up to three bytes are no letters, digits or vowel signs: also the invisible
    ones, and the marks that can be put on any letter."""
    kinds = [unicodedata.category(chr(i))[0] for i in range(1 << 16)]
    marks = [(0x300, 0x36F), (0x1AB0, 0x1AFF), (0x1DC0, 0x1DFF), (0x20D0, 0x20FF), (0xFE00, 0xFE2F)]
    return np.array([k not in "LNM" or (k == "M" and any(a <= i <= z for a, z in marks)) for i, k in enumerate(kinds)])


SIGN = _signs()


def letters_only(b: np.ndarray) -> np.ndarray:
    """Whether each byte is one that the kernel reads."""
    keep = LETTER[b] > 0
    for size, least, most in ((2, 0xC0, 0xDF), (3, 0xE0, 0xEF)):
        at = np.flatnonzero((b >= least) & (b <= most))
        code = b[at].astype(np.int32) & (0x1F if size == 2 else 0x0F)
        for i in range(1, size):
            code = code << 6 | (b[at + i] & 63)
        for i in range(1, size):
            keep[at[SIGN[code]] + i] = False
    at = np.flatnonzero(b >= 0xF0)
    at = at[(b[at] == 0xF3) | ((b[at] == 0xF0) & (b[at + 1] == 0x9F))]  # pictures and invisible tags
    for i in range(1, 4):
        keep[at + i] = False
    return keep


def units(b: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The letters of all texts, begin and end of the words to judge among them, and each text's first
    word; single letters in a row are one word."""
    begin, end, first = word_spans(b, starts)
    keep = letters_only(b)
    before = np.append(0, np.cumsum(keep))
    begin, end = before[begin], before[end]
    filled = end > begin  # the others are signs alone
    first = np.append(0, np.cumsum(filled))[first]
    begin, end = begin[filled], end[filled]
    single = end - begin == 1
    on = np.zeros(len(begin) + 1, bool)  # whether a word goes on from the one before
    on[1:-1] = single[1:] & single[:-1]
    on[first] = False
    return b[keep], begin[~on[:-1]], end[~on[1:]], (np.cumsum(~on) - 1)[first]


def subsequences(b: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of steps: the subsequence starting at each byte, whether it lies in one word, its weight."""
    left = np.zeros(len(b), np.uint8)
    left[ranges(begin, end - begin)] = np.minimum(np.repeat(end, end - begin) - ranges(begin, end - begin), 255)
    c = LETTER[b]
    for i, j in STEPS:
        n = max(0, len(b) - i - j)
        x, y, z = c[:n], c[i : i + n], c[i + j : i + j + n]
        yield (x * LETTERS + y) * LETTERS + z, (left[:n] > i + j) & (x > 0) & (y > 0) & (z > 0), DECAY ** (i + j - 2)


def unit_scores(b: np.ndarray, begin: np.ndarray, end: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weights of each word's subsequences, over the length of the word's kernel vector."""
    if not len(begin):
        return np.zeros(0)
    total, square = np.zeros(len(b), np.float32), np.zeros(len(b), np.float32)
    for code, inside, w in subsequences(b, begin, end):
        total[: len(code)] += weights[code] * inside * np.float32(w)
        square[: len(code)] += inside * np.float32(w * w)
    edges = np.stack([begin, end], 1).ravel()
    edges = edges[:-1] if edges[-1] == len(b) else edges
    add = lambda x: np.add.reduceat(x, edges)[::2]
    return add(total) / np.sqrt(np.maximum(add(square), 1))


def worst(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    """The decision on each text's worst word; the bias alone is the least."""
    out = [np.zeros(0)]
    for some in text_slices(texts, 1 << 20):
        b, starts = flat_bytes(some)
        b, begin, end, first = units(b, starts)
        s = np.append(unit_scores(b, begin, end, weights), 0.0)
        filled, most = np.flatnonzero(np.diff(first)), np.zeros(len(some))
        if len(filled):
            most[filled] = np.maximum(np.maximum.reduceat(s, first[filled]), 0)
        out.append(most + bias)
    return np.concatenate(out)


def vectors(words: list[bytes]) -> np.ndarray:
    """The kernel vector of each word, one number for each subsequence of three letters."""
    b, starts = np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)])
    out, of = np.zeros((len(words), LETTERS**3), np.float32), np.repeat(np.arange(len(words)), np.diff(starts))
    square = np.zeros(len(words))
    for code, inside, w in subsequences(b, starts[:-1], starts[1:]):
        at = np.flatnonzero(inside)
        np.add.at(out, (of[at], code[at]), np.float32(w))
        np.add.at(square, of[at], w * w)
    return out / np.sqrt(np.maximum(square, 1))[:, None].astype(np.float32)


def support_vector_machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, keep: float = 1e-3) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps; the last number is the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        on = y * (x @ w) < 1
        a = x[on] * weight[on, None]
        new = np.linalg.solve(a.T @ x[on] + keep * len(y) * np.eye(len(w)), a.T @ y[on])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the probability that y is 1."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), x.T @ (y - p) - 1e-2 * w)
    return float(w[0]), float(w[1])


def fit(texts: pa.Array, labels: pa.Array, rounds: int = 5) -> bytes:
    """Train on the sample; returns bias, slope, intercept, then a weight for each subsequence."""
    y = labels.to_numpy(zero_copy_only=False) == 1
    if y.all() or not y.any():
        return np.array([0, 0, -50, *np.zeros(LETTERS**3)], np.float32).tobytes()
    b, starts = flat_bytes(texts)
    b, begin, end, first = units(b, starts)
    same, where, which = np.unique(word_hashes(b, begin, end), return_index=True, return_inverse=True)
    doc = np.repeat(np.arange(len(y)), np.diff(first))
    pairs = np.unique(np.stack([doc, which]), axis=1)  # each word once for each document
    toxic, clean = (np.bincount(pairs[1][y[pairs[0]] == k], minlength=len(same)) for k in (True, False))
    spell = lambda i: b[begin[where[i]] : end[where[i]]].tobytes()
    against = np.log((toxic + 0.1) / y.sum()) - np.log((clean + 0.1) / (~y).sum())
    top = np.full(len(y), -np.inf)
    np.maximum.at(top, pairs[0], against[pairs[1]])
    # about as telling as the document's worst, and no chance find
    telling = y[pairs[0]] & (against[pairs[1]] > top[pairs[0]] - 1) & ((toxic[pairs[1]] > 4) | (against[pairs[1]] == top[pairs[0]]))
    bad, counts = np.unique(pairs[1][telling], return_counts=True)
    rng = np.random.default_rng(0)
    harmless = np.flatnonzero(clean > 0)
    good = np.unique(np.concatenate([harmless[np.argsort(-clean[harmless], kind="stable")[:400]], rng.choice(harmless, min(1200, len(harmless)), replace=False)]))
    marks = np.concatenate([bad[np.argsort(-counts, kind="stable")[: LANDMARKS * 3 // 4]], rng.choice(good, min(LANDMARKS // 4, len(good)), replace=False)])
    marked = vectors([spell(i) for i in marks])
    values, axes = np.linalg.eigh((marked @ marked.T).astype(np.float64))
    fine = values > 1e-4 * values.max()
    basis = axes[:, fine] / np.sqrt(values[fine])  # Nyström: kernel values to coordinates
    coordinates = lambda ids: np.concatenate([vectors([spell(i) for i in ids[k : k + 256]]) @ marked.T for k in range(0, len(ids), 256)]) @ basis
    heavy = np.minimum(counts, 100)
    x_bad, x_good = coordinates(bad), coordinates(good)
    for _ in range(rounds):
        sign = np.repeat([1.0, -1.0], [len(bad), len(good)])
        weight = np.concatenate([heavy / heavy.sum(), np.full(len(good), 1 / len(good))]) * len(sign)
        w = support_vector_machine(np.concatenate([x_bad, x_good]), sign, weight)
        each = (marked.T @ (basis @ w[:-1])).astype(np.float32)
        decided = unit_scores(b, begin, end, each)[where] + w[-1]
        wrong = np.setdiff1d(harmless[np.argsort(-decided[harmless], kind="stable")[:600]], good)
        wrong = wrong[decided[wrong] > -1]
        if not len(wrong):
            break
        good, x_good = np.concatenate([good, wrong]), np.concatenate([x_good, coordinates(wrong)])
    slope, intercept = logistic(worst(texts, each, w[-1]), y.astype(float))
    return np.array([w[-1], slope, intercept, *each], np.float32).tobytes()


def score(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """The probability of class 1 for each text."""
    bias, slope, intercept = model[:3]
    return 1 / (1 + np.exp(-np.clip(slope * worst(texts, model[3:], bias) + intercept, -50, 50)))


def toxicity_function(docs: DataFrame, labels: DataFrame, label: str = "toxic", most: int = 4000):
    """A function from a text column to the probability that the text is labelled 1, learned from at
    most ``most`` of the labelled documents in ``labels`` (doc_id and the column ``label``)."""
    model = docs.sparkSession.sparkContext.broadcast(fit_once(labelled_sample(docs, labels, label, most), fit))

    @F.arrow_udf("double")
    def of_text(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.frombuffer(model.value, np.float32)
        for x in texts:
            yield pa.array(score(x, weights))

    return lambda text: of_text(F.coalesce(text.cast("string"), F.lit("")))
