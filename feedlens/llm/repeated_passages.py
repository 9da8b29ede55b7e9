"""Removes passages that repeat earlier text, by a prefix-free parse of the corpus.

A rolling hash chooses trigger places that depend only on the bytes around them, so equal text is cut into equal
phrases wherever it stands. Every string of the wanted length belongs to one phrase: the one with its first trigger.
The dictionary of phrases, each with the bytes that follow it, is put in order together with the parse (document and
place). Copies of a phrase stand next to each other, and all but the first are repeated as a whole. Only where equal
triggers are followed or preceded by different bytes, at the ends of repeated passages, are the strings of a phrase
ordered one by one.

Order is by two 64-bit hashes instead of the alphabet, as only equal strings need to be neighbours. A task first
orders what it has read; what is left is dealt out by hash in packed columns, about 20 bytes a phrase.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import small, stored

#: A trigger is the least hash of ``TRIGGER`` bytes among so many neighbours, a power of two.
NEIGHBOURS, TRIGGER = 64, 12
#: Bytes that a task parses together, entries that it orders before it sends them, and most bytes of the corpus whose
#: phrases meet in one task.
PORTION, WAITING, SHARE = 2_000_000, 500_000, 128_000_000
#: A trigger with more different phrases in a task is known to need a closer look; two of them tell the other tasks.
MANY = 8
LATER, OPEN = 1, 2
#: Entries as columns: two hashes, document, its text's hash, first place, number of places.
COLUMNS = {"k1": np.uint64, "k2": np.uint64, "doc": np.int64, "part": np.int64, "at": np.int32, "n": np.int32}
Entries = dict[str, np.ndarray]


def picked(entries: Entries, which: np.ndarray) -> Entries:
    return {name: column[which] for name, column in entries.items()}


def merged(several: list[Entries]) -> Entries:
    return {name: np.concatenate([np.empty(0, kind), *(e[name] for e in several)]) for name, kind in COLUMNS.items()}


@lru_cache(maxsize=2)
def powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number for each byte, and the powers of a random odd base and of its inverse."""
    rng = np.random.default_rng(seed)
    letters, base = rng.integers(1 << 63, size=256, dtype=np.uint64), int(rng.integers(1 << 62)) * 2 + 1
    up, down = (np.append(np.uint64(1), np.cumprod(np.full(size, x, np.uint64))) for x in (base, pow(base, -1, 1 << 64)))
    return letters, up, down


class Hashes:
    """Hashes of any strings of a text, from sums over its prefixes."""

    def __init__(self, text: np.ndarray, seed: int):
        letters, up, self.down = powers(seed, max(2 * PORTION, 1 << len(text).bit_length()))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(letters[text] * up[:len(text)], out=self.sums[1:])

    def of(self, start: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        h = (self.sums[start + size] - self.sums[start]) * self.down[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)

    def rolled(self, size: int) -> np.ndarray:
        """32 bits of hash for the string of ``size`` bytes at every place."""
        h = (self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size]
        return (h ^ h >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(32)


def phrases(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(k1, k2, at, n): the phrases of texts that stand one after another up to ``ends``.

    The strings of ``length`` bytes that begin at the ``n`` places from ``at`` have the same first trigger. k1 is the
    hash of what they all share after it, k2 of all their bytes.
    """
    if len(text) < length:
        return (np.empty(0, np.int64),) * 4
    first, second = Hashes(text, 1), Hashes(text, 2)
    # the place stands behind the hash, so the first of equals is the least
    least = first.rolled(TRIGGER) << np.uint64(32)
    least |= np.arange(len(least), dtype=np.uint64)
    width = 1
    while width < NEIGHBOURS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    new = np.zeros(len(text) + 1, bool)
    new[1:len(least)] = least[1:] != least[:-1]
    new[ends] = new[0] = True
    at = np.flatnonzero(new[:len(least)])
    piece = np.searchsorted(ends, at, "right")
    n = np.minimum(np.append(at[1:], len(text)), np.append(ends, 0)[piece] - length + 1) - at
    at, n = at[n > 0], n[n > 0]
    trigger = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return first.of(trigger, length - NEIGHBOURS + 1), second.of(at, n + length - 1), at, n


def strings(text: np.ndarray, at: np.ndarray, n: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(k1, k2, at, n): every string of ``length`` bytes that begins at one of the ``n`` places from each ``at``."""
    places = np.repeat(at - np.cumsum(n) + n, n) + np.arange(n.sum())
    return Hashes(text, 1).of(places, length), Hashes(text, 2).of(places, length), places, np.ones(len(places), np.int64)


def ordered(entries: Entries) -> tuple[Entries, np.ndarray, np.ndarray]:
    """The entries in order, which of them repeat an earlier one, and how many different k2 their k1 has.

    Copies of one place, from documents given several times, don't count as repeats of each other.
    """
    e = picked(entries, np.lexsort([entries[c] for c in ("at", "part", "doc", "k2", "k1")]))
    size = len(e["at"])

    def begins(*names: str) -> np.ndarray:
        return np.logical_or.reduce([np.r_[True, e[c][1:] != e[c][:-1]][:size] for c in names])

    string, trigger = begins("k1", "k2"), begins("k1")
    first = np.flatnonzero(string)[np.cumsum(string) - 1] if size else np.empty(0, int)
    later = np.logical_or.reduce([e[c] != e[c][first] for c in ("doc", "part", "at")])
    group = np.cumsum(trigger) - 1
    return e, later, np.bincount(group, string)[group] if size else first


def covered(at: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the runs that the ``n`` bytes from each ``at`` cover together."""
    order = np.argsort(at)
    start, end = at[order].astype(int), np.maximum.accumulate((at + n)[order].astype(int))
    apart = np.r_[True, start[1:] > end[:-1]][:len(at)]
    return start[apart], end[np.r_[apart[1:], True][:len(at)]]


def runs(entries: Entries) -> Entries:
    """The places of the entries as runs without gaps, document by document, and without hashes."""
    e = picked(entries, np.lexsort([entries[c] for c in ("at", "part", "doc")]))
    # every document gets a range of numbers of its own
    own = np.cumsum(np.r_[False, (e["doc"][1:] != e["doc"][:-1]) | (e["part"][1:] != e["part"][:-1])][:len(e["at"])]) << 32
    start, end = covered(own + e["at"], e["n"])
    first = np.searchsorted(own + e["at"], start)
    return picked(e, first) | {"n": (end - start).astype(np.int32), "k1": np.zeros(len(first), np.uint64), "k2": np.zeros(len(first), np.uint64)}


def packed(entries: Entries, kind: int, bucket: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The entries as one row of packed columns for each bucket."""
    order = np.argsort(bucket, kind="stable")
    for some in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else ():
        numbers = {name: pa.array([value], pa.int32()) for name, value in (("bucket", bucket[some[0]]), ("kind", kind))}
        yield pa.RecordBatch.from_pydict(numbers | {c: [column[some].tobytes()] for c, column in entries.items()})


def unpacked(batches: Iterator[pa.RecordBatch]) -> dict[int, Entries]:
    """All entries of a task by their kind."""
    found: dict[int, list[Entries]] = {0: [], LATER: [], OPEN: []}
    for batch in batches:
        for kind, *columns in zip(batch["kind"], *(batch[c] for c in COLUMNS)):
            found[kind.as_py()].append({c: np.frombuffer(x.as_py(), k) for (c, k), x in zip(COLUMNS.items(), columns)})
    return {kind: merged(entries) for kind, entries in found.items()}


def resolved(texts: DataFrame, parse: Callable, buckets: int) -> DataFrame:
    """(doc, part, kind, at, n): where ``texts`` repeat earlier text (kind LATER), and where strings must be compared one
    by one (OPEN), as lists of places for each document. ``parse`` makes (k1, k2, at, n) of joined texts; see ``phrases``.

    Entries are dealt out by k1, and what is found about them once more by document.
    """
    def parsed(pieces: list[tuple]) -> Entries:
        docs, parts, bases, texts, *_ = zip(*pieces)
        ends = np.cumsum([*map(len, texts)])
        k1, k2, at, n = parse(np.frombuffer(b"".join(texts), np.uint8), ends, pieces)
        piece = np.searchsorted(ends, at, "right")
        found = k1, k2, np.array(docs)[piece], np.array(parts)[piece], at - np.append(0, ends)[piece] + np.array(bases)[piece], n
        return {c: column.astype(kind) for (c, kind), column in zip(COLUMNS.items(), found)}

    def asked(several: list[Entries]) -> Iterator[pa.RecordBatch]:
        e, later, different = ordered(merged(several))
        many, size = different > MANY, len(later)
        starts = np.flatnonzero(np.r_[True, e["k1"][1:] != e["k1"][:-1]][:size])
        # the first and the last entry of a trigger differ in k2 if any do
        tells = np.zeros(size, bool)
        tells[starts] = tells[np.append(starts[1:], size)[:len(starts)] - 1] = True
        for kind, which in ((LATER, later), (OPEN, many & ~later)):
            known = runs(picked(e, which))
            yield from packed(known, kind, np.full(len(known["at"]), e["k1"][0] % buckets if size else 0, int))
        e = picked(e, np.where(many, tells, ~later))
        e = picked(e, np.lexsort([e[c] for c in ("at", "part", "doc")]))
        yield from packed(e, 0, (e["k1"] % buckets).astype(int))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, size, waiting = [], 0, []
        for batch in batches:
            for doc, part, text, *spans in zip(*batch.columns):
                text, spans = text.as_py(), [span.values.to_numpy() for span in spans]
                for base in range(0, len(text), PORTION):
                    pieces.append((doc.as_py(), part.as_py(), base, text[base:base + PORTION + parse.length - 1], *spans))
                    size += len(pieces[-1][3])
                    if size >= PORTION:
                        waiting.append(parsed(pieces))
                        pieces, size = [], 0
                    if sum(len(e["at"]) for e in waiting) >= WAITING:
                        yield from asked(waiting)
                        waiting = []
        yield from asked(waiting + [parsed(pieces)] if pieces else waiting)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = unpacked(batches)
        e, later, different = ordered(found.pop(0))
        for kind, which in ((LATER, later), (OPEN, ~later & (different > 1))):
            known = runs(merged([found[kind], picked(e, which)]))
            yield from packed(known, kind, ((known["doc"] ^ known["part"]) % buckets).astype(int))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kind, entries in unpacked(batches).items():
            e = runs(entries)
            new = np.flatnonzero(np.r_[True, (e["doc"][1:] != e["doc"][:-1]) | (e["part"][1:] != e["part"][:-1])][:len(e["at"])])
            offsets = pa.array(np.append(new, len(e["at"])).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(e["doc"][new]), pa.array(e["part"][new]), pa.array(np.full(len(new), kind, np.int32)),
                 *(pa.ListArray.from_arrays(offsets, pa.array(e[c])) for c in ("at", "n"))], ["doc", "part", "kind", "at", "n"])

    message = "bucket int, kind int, " + ", ".join(f"{c} binary" for c in COLUMNS)
    return (texts.mapInArrow(ask, message).repartitionById(buckets, F.col("bucket"))
            .mapInArrow(answer, message).repartitionById(buckets, F.col("bucket"))
            .mapInArrow(gather, "doc bigint, part bigint, kind int, at array<int>, n array<int>"))


class WholeTexts:
    """Parses whole texts into phrases."""

    def __init__(self, length: int):
        self.length = length

    def __call__(self, text: np.ndarray, ends: np.ndarray, pieces: list[tuple]) -> tuple:
        return phrases(text, ends, self.length)


class OpenPlaces(WholeTexts):
    """Lists the strings at the open places of texts, which come with the texts."""

    def __call__(self, text: np.ndarray, ends: np.ndarray, pieces: list[tuple]) -> tuple:
        at, n = [np.empty(0, int)], [np.empty(0, int)]
        for begin, (_, _, base, piece, places, sizes) in zip(np.append(0, ends), pieces):
            first, last = np.maximum(places - base, 0), np.minimum(places + sizes - base, min(PORTION, len(piece) - self.length + 1))
            at.append(begin + first[first < last])
            n.append((last - first)[first < last])
        return strings(text, np.concatenate(at), np.concatenate(n), self.length)


def without_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for every row of ``documents`` (doc_id bigint, text).

    A byte is removed if it lies in a string of ``length`` bytes that also begins earlier: in a document with a
    smaller doc_id, or earlier in the same one. ``spans`` (start, end) are the removed runs, ``kept`` the other bytes
    joined. Strings never reach from one document into the next, and are judged on the texts as given. Null texts
    count as empty, and a null doc_id as the smallest. Different texts with one doc_id are ordered by a hash; equal
    ones are one document, given several times, and get equal results. Other columns are not read.

    The texts are read three times. Only places are shuffled, and where those of all documents exceed the limit of a
    broadcast, the texts are dealt out once for each of the two joins with them.
    """
    text = F.coalesce("text", F.lit(""))
    texts = documents.select("doc_id", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.xxhash64(text).alias("part"),
                             text.cast("binary").alias("text"))
    buckets = max((texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARE + 1,
                  int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = ["doc", "part"]

    def places(found: DataFrame, kind: int) -> DataFrame:
        return (found.where(F.col("kind") == kind).groupBy(*key)
                .agg(*(F.flatten(F.collect_list(c)).alias(c) for c in ("at", "n"))))

    whole = stored(resolved(texts.select(*key, "text"), WholeTexts(length), buckets), "repeated-phrases")
    opened = small(stored(places(whole, OPEN), "open-places"))
    single = stored(resolved(texts.join(opened, key).select(*key, "text", "at", "n"), OpenPlaces(length), buckets), "repeated-strings")
    later = small(stored(places(whole.union(single), LATER), "repeated-places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done, size, starts, stops, counts, kept = 0, 0, [], [], [], []
            for row, (text, at, n) in enumerate(zip(*batch.columns[1:]), 1):
                text, start, end = text.as_buffer(), np.empty(0, int), np.empty(0, int)
                if at.is_valid:
                    start, end = covered(at.values.to_numpy(), n.values.to_numpy() + length - 1)
                whole = memoryview(text)
                kept.append(b"".join(whole[i:j] for i, j in zip([0, *end.tolist()], [*start.tolist(), len(text)])))
                starts.append(start)
                stops.append(end)
                counts.append((len(text), len(start)))
                size += len(text)
                if size >= PORTION or row == batch.num_rows:
                    sizes, runs = np.array(counts).T
                    spans = pa.StructArray.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in (starts, stops)], ["start", "end"])
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].slice(done, row - done), pa.array(sizes.astype(np.int64)),
                         pa.ListArray.from_arrays(np.append(0, np.cumsum(runs)).astype(np.int32), spans), pa.array(kept, pa.binary())],
                        ["doc_id", "n_bytes", "spans", "kept"])
                    done, size, starts, stops, counts, kept = row, 0, [], [], [], []

    return (texts.join(later, key, "left").select("doc_id", "text", "at", "n")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"))
