"""Language identification by averaged hashed subword embeddings and a linear softmax.

Every 3- and 4-byte sequence of the lower-cased text is hashed to one of ``BUCKETS`` embeddings. A text is
the mean of its embeddings, and a softmax over a linear map of that mean gives the languages. Embeddings and
map are trained together by stochastic gradient descent. Held-back rows calibrate the probabilities by one
temperature and set the score under which a prediction is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame

from .tables import portions, sampled, scored

BUCKETS, DIMENSIONS = 1 << 16, 16
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters become blanks: they say nothing of the language.
BLANK = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def subwords(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all subwords of all texts, and where each text's begin. Bucket 0 holds blanks only."""
    packed = [b" " + t.lower().encode().translate(BLANK) + b"   " for t in texts]
    data = np.frombuffer(b"".join(packed) + b"   ", np.uint8).astype(np.uint32)
    lengths = np.array([len(p) for p in packed])
    three = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16
    grams = np.stack([three, three | data[3:] << 24], axis=1)
    buckets = (grams * np.uint32(2654435761) >> np.uint32(16)).astype(np.int32)
    buckets[(grams == 0x202020) | (grams == 0x20202020)] = 0
    return buckets.ravel(), 2 * (np.cumsum(lengths) - lengths)


@dataclass
class LanguageModel:
    """``evidence``: per bucket, its share in each language's logit, then 1 if it counts in the mean."""

    languages: list[str]
    evidence: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    reject_below: float = 0.0

    def logits(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.empty((0, len(self.languages)))
        total = np.concatenate([np.add.reduceat(self.evidence[buckets], starts, axis=0, dtype=np.float64)
                                for buckets, starts in map(subwords, portions(texts))])
        return total[:, :-1] / np.maximum(total[:, -1:], 1) + self.bias

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """lang and score (its calibrated probability) per text; ``und`` and 0 for null or letterless texts."""
        known = np.array([bool(t and LETTER.search(t)) for t in texts], dtype=bool)
        lang, score = np.full(len(texts), UNKNOWN, dtype=object), np.zeros(len(texts))
        if known.any() and self.languages:
            p = softmax(self.logits([t for t, k in zip(texts, known) if k]) / self.temperature)
            lang[known], score[known] = np.array(self.languages, dtype=object)[p.argmax(axis=1)], p.max(axis=1)
        return pd.DataFrame({"lang": lang, "score": score})


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 0.5, seed: int = 1) -> LanguageModel:
    """A model of the given texts; each fifth text is held back for temperature and rejection."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 1), np.float32), np.zeros(0))
    target = np.array([languages.index(label) for label in labels])
    bags = []
    for text in texts:
        found, counts = np.unique(subwords([text])[0], return_counts=True)
        found, counts = found[found > 0], counts[found > 0]
        bags.append((found, counts / max(counts.sum(), 1)))
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(texts))
    held, used = order[::5], np.setdiff1d(order, order[::5]) if len(texts) > 5 else order
    steps = epochs * len(used)
    for step, i in enumerate(i for _ in range(epochs) for i in rng.permutation(used)):
        found, share = bags[i]
        mean = share @ embedding[found]
        error = softmax((mean @ weights + bias)[None])[0]
        error[target[i]] -= 1
        now = rate * (1 - step / steps)
        back = weights @ error
        weights -= now * np.outer(mean, error)
        bias -= now * 0.1 * error
        # a text's few subwords share its gradient; scaled so that rare ones learn as fast as frequent ones
        embedding[found] -= now * 20 * np.outer(np.sqrt(share) / np.sqrt(max(len(found), 1)), back)
    embedding[0] = 0
    counted = (np.arange(BUCKETS) > 0)[:, None]
    model = LanguageModel(languages, np.hstack([embedding @ weights, counted]).astype(np.float32), bias)
    logits = model.logits([texts[i] for i in held])

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(len(held)), target[held]] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.05, 5, 40), key=loss))
    p = softmax(logits / model.temperature)
    score, right = p.max(axis=1), p.argmax(axis=1) == target[held]
    # the lowest score from which on at most one accepted prediction in a hundred is wrong
    for limit in [0.0, *np.linspace(1 / len(languages), 0.95, 60)]:
        if (~right[score >= limit]).sum() <= 0.01 * max((score >= limit).sum(), 1):
            break
    model.reject_below = float(limit)
    return model


def train(labelled: DataFrame, max_rows: int = 3000) -> LanguageModel:
    """Fits a model on a sample of about ``max_rows`` rows of ``labelled`` (doc_id, text, lang).

    Rows without text or lang are left out. The sample is chosen by a hash of doc_id and text, so it is the same
    in every run, and it is the only data that reaches the driver.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    chosen = sampled(rows, max_rows, rows.count(), "doc_id", "text")
    sample = sorted((r.doc_id is not None, r.doc_id or 0, r.text, r.lang) for r in chosen.toLocalIterator())
    return fit([r[2] for r in sample], [r[3] for r in sample])


def predicted(model: LanguageModel, text: Column) -> Column:
    """struct(lang, score) of a text column; whole texts are read."""
    kind = pa.schema({"lang": pa.string(), "score": pa.float64()})

    def predict(texts: list[str | None]) -> pa.Array:
        return pa.RecordBatch.from_pandas(model.predict(texts), kind, preserve_index=False).to_struct_array()

    return scored(predict, "lang string, score double", text)
