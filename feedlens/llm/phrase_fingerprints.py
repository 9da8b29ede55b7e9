"""Fingerprints of texts by the phrases of a Lempel-Ziv parse.

The parse cuts a text into the shortest phrases not met before in it, as a dictionary compressor does. Texts
that would compress each other well share many phrases. The fingerprint keeps the smallest hashes of the
phrase set, from which the share of common phrases is estimated.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Hashes kept of each text; the estimate's standard error is at most 0.5 / sqrt(KEPT).
KEPT = 64


def phrases(text: str) -> set[str]:
    """The dictionary that an LZ78 parse of the text builds; an unfinished last phrase is already in it."""
    found: set[str] = set()
    add, phrase = found.add, ""
    for character in text:
        phrase += character
        if phrase not in found:
            add(phrase)
            phrase = ""
    return found


def signature(text: str | None) -> str:
    """The smallest phrase hashes in ascending order, eight hex digits each. Null and empty texts have none."""
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, phrases(text or "")), dtype=np.uint32)
    if len(hashes) > 2 * KEPT:
        hashes = np.partition(hashes, 2 * KEPT)[:2 * KEPT]
    return np.unique(hashes)[:KEPT].astype(">u4").tobytes().hex()


def shared_phrases(one: str, other: str) -> float:
    """Estimated share of common phrases, from 0 to 1; 1 for equal fingerprints."""
    if one == other:
        return 1.0
    a, b = ({s[i:i + 8] for i in range(0, len(s), 8)} for s in (one, other))
    lowest = sorted(a | b)[:KEPT]
    return sum(h in a and h in b for h in lowest) / len(lowest)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text column."""
    return F.pandas_udf(lambda texts: pd.Series(map(signature, texts), dtype=object), "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """The likeness of two fingerprint columns; null if either is null."""
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([None if x is None or y is None else shared_phrases(x, y) for x, y in zip(a, b)], dtype="float64")

    return F.pandas_udf(compare, "double")(one, other)
