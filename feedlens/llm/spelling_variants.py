"""Spelling variants: words one letter apart, grouped under the most frequent spelling.

One edit changes the letter counts of a word by two at most. The words of each length are therefore kept in a k-d
tree over their letter counts, whose boxes are searched for near counts; only what lies within reach is compared
letter by letter. The upper part of each tree deals the words to tasks, the lower part is built where it is searched.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import sampled, stored

#: A word is a run of these characters, after A-Z is lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
#: Letters are counted in so many classes: a to z, and the others by their code.
CLASSES = 32
#: Words of one length that a task searches together, about, and words that at most are looked at to divide them.
CELL, SAMPLE = 50_000, 200_000
#: A form is at least so many times as frequent as its variant.
TIMES = 10


def word_counts(texts: DataFrame, shortest: int, fewest: int) -> DataFrame:
    """(word, n) for the words of ``texts`` (text) with at least ``shortest`` letters and ``fewest`` occurrences."""
    word = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"]:
                if text.is_valid:
                    # bytes are lower-cased in ASCII only
                    seen.update(word.findall(text.as_py().encode().lower().decode()))
                if len(seen) > 400_000:
                    yield pa.RecordBatch.from_pydict({"word": [*seen], "n": [*seen.values()]})
                    seen.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(seen, pa.string()), "n": pa.array(seen.values(), pa.int64())})

    counts = texts.select("text").mapInArrow(count, "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def letters_of(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letters of words of one length, a row for each, and their letter counts up to two: a bit says that a class
    of letters is there, another that it is there more than once. An edit changes two bits at most."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)
    once, twice = np.zeros((2, len(words)), np.uint64)
    for column in letters.T:
        # a to z are 97 to 122; letters beyond ASCII share the other classes
        bit = np.uint64(1) << np.where(column < 128, column - 97, 26 + column % (CLASSES - 26)).astype(np.uint64)
        twice |= once & bit
        once |= bit
    return letters, once | twice << np.uint64(CLASSES)


def division(counts: np.ndarray) -> np.uint64 | None:
    """The bit that divides letter counts most evenly; None if all are alike."""
    shares = np.unpackbits(np.ascontiguousarray(counts).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").mean(axis=0)
    bit = np.abs(shares - 0.5).argmin()
    return np.uint64(1 << int(bit)) if 0 < shares[bit] < 1 else None


def cells(counts: np.ndarray, depth: int) -> list:
    """The upper part of a tree as nested lists [bit, without it, with it], at most ``depth`` deep; a leaf is []."""
    bit = division(counts) if depth and len(counts) > 1 else None
    if bit is None:
        return []
    has = counts & bit > 0
    return [bit, cells(counts[~has], depth - 1), cells(counts[has], depth - 1)]


def reached(tree: list, counts: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each leaf of ``tree``, its number and the rows of ``counts`` whose distance from its box is at most ``reach``."""
    waiting, number = [(tree, np.arange(len(counts)), np.full(len(counts), reach))], 0
    while waiting:
        node, rows, left = waiting.pop()
        if not node:
            yield number, rows
            number += 1
            continue
        has = counts[rows] & node[0] > 0
        for side, away in ((node[1], has), (node[2], ~has)):
            near = left >= away
            waiting.append((side, rows[near], (left - away)[near]))


def searched(points: np.ndarray, queries: np.ndarray, reach: int, leaf: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of a query and a point whose letter counts are within ``reach``: the boxes of a k-d tree over the points
    are followed down only with the queries near them."""
    waiting = [(np.arange(len(points)), np.arange(len(queries)))]
    while waiting:
        at, near = waiting.pop()
        inside, asked = points[at], queries[near]
        every, some = np.bitwise_and.reduce(inside), np.bitwise_or.reduce(inside)
        near = near[np.bitwise_count(every & ~asked | asked & ~some) <= reach]
        if not len(near):
            continue
        bit = division(inside) if len(at) > leaf else None
        if bit is not None:
            has = inside & bit > 0
            waiting += [(at[~has], near), (at[has], near)]
            continue
        for part in np.array_split(near, len(near) * len(at) // 4_000_000 + 1):
            pairs = np.flatnonzero(np.bitwise_count(queries[part, None] ^ points[at]) <= reach)
            yield part[pairs // len(at)], at[pairs % len(at)]


def one_edit(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter, or by one that only ``other`` has."""
    size = one.shape[1]
    if size == other.shape[1]:
        return (one != other).sum(axis=1) == 1
    same = np.ones((len(one), size + 1), bool)
    same[:, :-1] = one == other[:, :-1]
    before = np.where(same.all(axis=1), size, same.argmin(axis=1))
    same[:, :-1] = (one == other[:, 1:])[:, ::-1]
    return before + np.where(same.all(axis=1), size, same.argmin(axis=1)) >= size


def near_words(cell: pd.DataFrame) -> pd.DataFrame:
    """(word, n_near, form, form_n) from the rows of one cell (word, n, shift): those with shift null live in it, the
    others visit it from another cell of their length (0) or as words shorter by one letter (1)."""
    words, n, shifts = cell.word.to_numpy(), cell.n.to_numpy(), cell["shift"].fillna(-1).to_numpy()
    home, pairs = np.flatnonzero(shifts == -1), [np.zeros((2, 0), np.int64)]
    for shift in (-1, 0, 1) if len(home) else ():
        guests = np.flatnonzero(shifts == shift)
        letters, counts = letters_of(words[home].tolist())
        theirs, their_counts = letters_of(words[guests].tolist()) if len(guests) else (letters[:0], counts[:0])
        found = [np.zeros((2, 0), np.int64)]
        for pair in searched(counts, their_counts, 1 if shift == 1 else 2):
            pair = np.stack(pair)
            if shift == -1:
                pair = pair[:, pair[0] < pair[1]]
            for some in np.array_split(pair, pair.shape[1] * letters.shape[1] // 50_000_000 + 1, axis=1):
                found.append(some[:, one_edit(theirs[some[0]], letters[some[1]])])
        query, point = np.concatenate(found, axis=1)
        pairs.append(np.stack([guests[query], home[point]]))
    one, other = np.concatenate(pairs, axis=1)
    one, other = np.r_[one, other], np.r_[other, one]
    place = np.argsort(np.argsort(words))
    order = np.lexsort([place[other], -n[other], one])
    word, first, n_near = np.unique(one[order], return_index=True, return_counts=True)
    form = other[order][first]
    return pd.DataFrame({"word": words[word], "n_near": n_near, "form": words[form], "form_n": n[form]})


def dealt(words: DataFrame) -> DataFrame:
    """``words`` (word, n) once for each cell that they live in or visit: (size, cell, word, n, shift).

    A word visits a cell of its own length only if that comes after its own, so each pair meets once.
    """
    size = F.char_length("word")
    large = {r.size: r.n for r in words.groupBy(size.alias("size")).agg(F.count("*").alias("n")).where(F.col("n") > CELL).collect()}
    some = sampled(words.where(size.isin([*large])), SAMPLE, sum(large.values()), "word").select("word").toPandas().word
    trees = {}
    for length, n in large.items():
        ours = some[some.str.len() == length].tolist()
        trees[length] = cells(letters_of(ours)[1], int(np.ceil(np.log2(n / CELL)))) if ours else []

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, ours in batch.groupby(batch.word.str.len()):
                counts = letters_of(ours.word.tolist())[1]
                own = np.zeros(len(ours), int)
                for cell, rows in reached(trees.get(length, []), counts, 0):
                    own[rows] = cell
                yield ours.assign(size=length, cell=own, shift=None)
                for shift in (0, 1):
                    for cell, rows in reached(trees.get(length + shift, []), counts, 2 - shift):
                        rows = rows if shift else rows[own[rows] < cell]
                        yield ours.iloc[rows].assign(size=length + shift, cell=cell, shift=shift)

    return words.mapInPandas(deal, "size int, cell int, word string, n bigint, shift int")


def spelling_variants(texts: DataFrame, shortest: int = 7, fewest: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``texts`` (text) with at least ``shortest`` letters and
    ``fewest`` occurrences.

    Words are near if one inserted, deleted or replaced letter leads from one to the other; n_near is their number.
    The form of a word is its most frequent near word, the first in code-point order of equals, if that occurs at
    least ten times as often. The root is where the forms lead. Null and empty texts have no words; repeated
    rows count each time; other columns are not read. The words, each once, are dealt over all tasks by their length
    and letters. Only words with exactly the same letter counts can't be parted.
    """
    words = stored(word_counts(texts, shortest, fewest), "word-counts")
    near = (dealt(words).groupBy("size", "cell").applyInPandas(near_words, "word string, n_near bigint, form string, form_n bigint")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")))
    is_form = -F.col("best.less") >= TIMES * F.col("n")

    def if_form(column: Column, name: str) -> Column:
        return F.when(is_form, column).alias(name)

    found = stored(words.join(near, "word", "left").select(
        "word", if_form(F.col("best.form"), "form"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"),
        if_form(-F.col("best.less"), "form_n")), "near-words")
    # each form is ten times as frequent as its variant, so the paths are short, and each pass doubles the steps taken
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    most, steps = found.agg(F.max("n")).first()[0] or 1, 1
    while TIMES ** steps < most:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
        steps *= 2
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
