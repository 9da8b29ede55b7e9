"""Toxic spans by a linear-chain conditional random field over words.

Labels are given for documents, so the words to learn from are labelled first: in toxic documents, those with a
feature (the word or one of its beginnings) that is far more frequent there than in clean ones. The field is
trained on windows of these words. Forward-backward marginals then give each word of a text its probability of
being toxic; a logistic curve over their sum and the text's length gives the document's score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import sampled, scored

WORD = re.compile(r"[^\W\d_]+")
WINDOW = 32
#: Words whose scores a Python worker remembers.
REMEMBERED = 150_000


def features(word: str) -> list[str]:
    """The word itself, and its beginnings of 4 to 8 letters."""
    return ["=" + word, *(word[:k] for k in range(4, min(len(word), 8) + 1))]


def messages(odds: np.ndarray, lengths: np.ndarray, step: np.ndarray, width: int = 64) -> np.ndarray:
    """For each word, the odds of being toxic that the words before it in its text imply.

    ``odds`` holds each word's own odds, text after text; ``step[a, b]`` the weight of state b after state a.
    All texts are cut into blocks of ``width`` words that advance together: first each block's effect on any
    odds that enter it, then the odds that enter each, then those within.
    """
    blocks = -(-lengths // width)
    first = np.cumsum(blocks) - blocks
    place = np.arange(len(odds)) + np.repeat(first * width - (np.cumsum(lengths) - lengths), lengths)
    own = np.ones(blocks.sum() * width)
    own[place] = odds
    own = own.reshape(-1, width)
    effect = np.tile(np.eye(2), (len(own), 1, 1))  # [block, state within, state at its begin]
    for t in range(width):
        clean, toxic = effect[:, 0], effect[:, 1] * own[:, t, None]
        effect = np.stack([step[0, 0] * clean + step[1, 0] * toxic, step[0, 1] * clean + step[1, 1] * toxic], axis=1)
        effect /= effect.sum(axis=(1, 2), keepdims=True)
    entering = np.ones(len(own))
    for k in range(1, int(blocks.max(initial=0))):
        now = first[blocks > k] + k
        before = np.stack([np.ones(len(now)), entering[now - 1]], axis=1)
        after = (effect[now - 1] * before[:, None]).sum(axis=2)
        entering[now] = after[:, 1] / after[:, 0]
    within = np.empty_like(own)
    for t in range(width):
        within[:, t] = entering
        toxic = entering * own[:, t]
        entering = (step[0, 1] + step[1, 1] * toxic) / (step[0, 0] + step[1, 0] * toxic)
    return within.ravel()[place]


def marginals(scores: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Forward-backward: each word's probability of being toxic, given the whole text."""
    if not len(scores):
        return np.zeros(0)
    odds, step = np.exp(np.clip(scores, -30, 30)), np.exp(steps)
    ahead = messages(odds, lengths, step)
    behind = messages(odds[::-1], lengths[::-1], step.T)[::-1]
    total = odds * ahead * behind
    return total / (1 + total)


@dataclass
class SpanModel:
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: np.ndarray = field(default_factory=lambda: np.array([-4.0, 1.0, 0.0]))
    known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        score = self.known.get(word)
        if score is None:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            get = self.weights.get
            score = self.known[word] = self.bias + sum(get(f, 0.0) for f in features(word))
        return score

    def mark(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of all words of all texts, and the texts' numbers of words."""
        found = [WORD.findall(t.lower()) for t in texts]
        lengths = np.array([len(f) for f in found], dtype=np.int64)
        scores = np.fromiter((self.word_score(w) for words in found for w in words), np.float64)
        return marginals(scores, lengths, self.steps), lengths

    def evidence(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Inputs of the logistic curve per text (one, log of the expected toxic words, log of all words)."""
        toxic, lengths = self.mark(texts)
        sums = np.diff(np.append(0.0, np.cumsum(toxic))[np.append(0, np.cumsum(lengths))])
        inputs = np.stack([np.ones(len(texts)), np.log(np.maximum(sums, 0) + 0.01), np.log1p(lengths)], axis=1)
        return inputs, toxic, lengths

    def judge(self, texts: list[str | None]) -> pd.DataFrame:
        """score, and spans [start, end) of characters of the words more likely toxic than not, adjacent ones joined."""
        texts = [t or "" for t in texts]
        inputs, toxic, lengths = self.evidence(texts)
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        ends = np.cumsum(lengths)
        for i in np.unique(np.searchsorted(ends, np.flatnonzero(toxic > 0.5), side="right")):
            marks = toxic[ends[i] - lengths[i]:ends[i]] > 0.5
            joined = False
            # lower-casing can lengthen a letter, so places are taken from the text as it is
            for place, is_toxic in zip(WORD.finditer(texts[i]), marks):
                if is_toxic and joined:
                    spans[i][-1] = (spans[i][-1][0], place.end())
                elif is_toxic:
                    spans[i].append(place.span())
                joined = is_toxic
        return pd.DataFrame({"score": 1 / (1 + np.exp(-inputs @ self.curve)),
                             "spans": [[{"start": a, "end": b} for a, b in s] for s in spans]})


def telling_features(texts: list[str], toxic: np.ndarray) -> set[str]:
    """Features at least five times as frequent in toxic texts as in clean ones, beyond chance (G-test)."""
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic):
        seen[int(label)].update({f for w in set(WORD.findall(text.lower())) for f in features(w)})
    share, found = toxic.mean(), set()
    for name, k in seen[1].items():
        other = seen[0][name]
        if k >= 3 and k * (1 - share) >= 5 * (other + 0.5) * share:
            together = k + other
            g = 2 * (k * np.log(k / (together * share)) + (other * np.log(other / (together * (1 - share))) if other else 0))
            if g > 18:
                found.add(name)
    return found


def fit(texts: list[str], toxic: list[int], epochs: int = 12, rate: float = 0.5, seed: int = 1) -> SpanModel:
    """A model of the given documents and their labels."""
    model, labels = SpanModel(), np.array(toxic, dtype=float)
    if not 0 < labels.sum() < len(labels):
        model.curve = np.array([-4.0 if not labels.sum() else 4.0, 0.0, 0.0])
        return model
    telling = telling_features(texts, labels)
    # labelled windows: around toxic words, and from the begin of every text; a shorter text is one window
    rng, words, tags = np.random.default_rng(seed), [], []
    for text, label in zip(texts, labels):
        found = WORD.findall(text.lower())
        tagged = [bool(label) and not telling.isdisjoint(features(w)) for w in found]
        hits = [i for i, tag in enumerate(tagged) if tag][:20]
        starts = {0, *(max(i - int(rng.integers(WINDOW)), 0) for i in hits), int(rng.integers(len(found) + 1))}
        # a window that would run past the end is moved back, so it still holds its toxic word
        for start in sorted({min(start, max(len(found) - WINDOW, 0)) for start in starts}) if found else []:
            words.append(found[start:start + WINDOW])
            tags.append(tagged[start:start + WINDOW])
    if words:
        counts = Counter(f for window in words for w in window for f in features(w))
        names = {f: i for i, f in enumerate(f for f, n in counts.items() if n > 2)}
        pairs = [(t, names[f]) for t, w in enumerate(w for window in words for w in window) for f in features(w) if f in names]
        token, feature = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        truth = np.array([tag for window in tags for tag in window], dtype=float)
        weights, squares = np.zeros(len(names)), np.full(len(names), 1e-6)
        lengths, n = np.array([len(window) for window in words]), truth.size
        follows = np.ones(n, bool)  # words with another before them in their window
        follows[np.cumsum(lengths) - lengths] = False
        follows = np.flatnonzero(follows)
        for _ in range(epochs * 5):
            scores = model.bias + np.bincount(token, weights[feature], minlength=n)
            guess = marginals(scores, lengths, model.steps)
            error = truth - guess
            slope = np.bincount(feature, error[token], minlength=len(names)) - 0.02 * weights
            squares += slope ** 2
            weights += rate * slope / np.sqrt(squares)
            model.bias += rate * 0.2 * np.clip(error.mean() / max(truth.mean(), 1e-6), -1, 1)
            # two toxic words in a row, against what the words alone explain
            both = (truth[follows] * truth[follows - 1] - guess[follows] * guess[follows - 1]).sum() / max(len(follows), 1)
            model.steps[1, 1] = np.clip(model.steps[1, 1] + rate * both / max(truth.mean(), 1e-6), -3, 3)
        model.weights = {f: float(weights[i]) for f, i in names.items() if abs(weights[i]) > 1e-3}
    inputs = model.evidence(texts)[0]
    curve = np.zeros(3)
    for _ in range(30):  # Newton steps of the logistic curve
        p = 1 / (1 + np.exp(-inputs @ curve))
        slope = inputs.T @ (labels - p) - 0.01 * curve
        curve += np.linalg.solve((inputs.T * (p * (1 - p))) @ inputs + 0.01 * np.eye(3), slope)
    model.curve, model.known = curve, {}
    return model


def train(documents: DataFrame, labels: DataFrame, max_rows: int = 4000) -> SpanModel:
    """Fits a model on a sample of about ``max_rows`` labelled documents.

    ``labels`` (doc_id, toxic) is sampled by a hash of doc_id, and only these ids and texts reach the driver.
    Rows without a label or text are left out. Of copies that share most words only one is learned from, lest
    a much-copied text pass for evidence.
    """
    rows = labels.select("doc_id", "toxic").where("doc_id is not null and toxic is not null").distinct()
    chosen = sampled(rows, max_rows, rows.count(), "doc_id")
    texts = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    kept: dict[tuple, tuple[str, int]] = {}
    for _, text, toxic in sorted((r.doc_id, r.text, r.toxic) for r in texts.toLocalIterator()):
        words = WORD.findall(text.lower())
        kept.setdefault((toxic, min((hash_of(w) for w in zip(words, words[1:], words[2:])), default=text)), (text, toxic))
    return fit([t for t, _ in kept.values()], [int(x > 0) for _, x in kept.values()])


def hash_of(words: tuple[str, ...]) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(" ".join(words))


def judged(model: SpanModel, text: Column) -> Column:
    """struct(score, spans) of a text column; null and wordless texts are scored as empty."""
    span = pa.struct({"start": pa.int32(), "end": pa.int32()})
    kind = pa.schema({"score": pa.float64(), "spans": pa.list_(span)})

    def judge(texts: list[str | None]) -> pa.Array:
        return pa.RecordBatch.from_pandas(model.judge(texts), kind, preserve_index=False).to_struct_array()

    return scored(judge, "score double, spans array<struct<start: int, end: int>>", text)
