"""Aligns the tokens of two tokenizers, and counts which tokens stand for each other across a corpus.

Tokens of the same text end at many of the same bytes, mostly one by one. Both lists of ends are read at a common
shift: stretches in which they agree are jumped over by comparing slices of doubling length. Where they differ, the
list that is behind moves on until both end together; that makes one group, and the shift changes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .piece_encoding import SPACE, joined
from .tables import portions, small, stored

#: A single space between two words, where tokens of both kinds begin.
GAP = re.compile(r"(?=(?<=\S) \S)")
#: A word that meets others only at gaps.
APART = re.compile(r"(?s) \S(.*\S)?")
#: Groups with more links than this are counted by their distinct tokens.
LARGE = 4096
#: Ids are packed into so many bits.
BITS = 21
#: Most pairs that are broadcast; any other is in less than this share of all documents' pairs.
FREQUENT = 1_000_000
SCHEMA = ("doc_id {}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
          "links array<struct<a:int,b:int,times:int>>")


def groups(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """How many tokens of each kind lie before the end of each group, from the byte offsets where the tokens end.

    Both lists must rise to the same last offset.
    """
    upto_a: list[int] = []
    upto_b: list[int] = []
    i, j, size = 0, 0, len(a)
    while i < size:
        start, step, growing = i, 1, True
        while step:
            growing &= i + step <= size and a[i:i + step] == b[j:j + step]
            if growing:
                i, j, step = i + step, j + step, 2 * step
                continue
            # the stretch ends within this slice: halves of it tell where
            step //= 2
            if step and i + step <= size and a[i:i + step] == b[j:j + step]:
                i, j = i + step, j + step
        upto_a += range(start + 1, i + 1)
        upto_b += range(j - i + start + 1, j + 1)
        if i == size:
            break
        one, other = a[i], b[j]
        while one != other:
            if one < other:
                i += 1
                one = a[i]
            else:
                j += 1
                other = b[j]
        i, j = i + 1, j + 1
        upto_a.append(i)
        upto_b.append(j)
    return upto_a, upto_b


def byte_level() -> dict[str, int]:
    """The byte for each character by which byte-level tokenizers write it: printable ones stand for themselves,
    the others are numbered from 256."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenPairs:
    """Both tokenizers, and how their tokens line up in words met before."""

    def __init__(self, byte_file: str, piece_file: str, remembered: int = 400_000):
        import sentencepiece
        import tokenizers

        self.bytes = tokenizers.Tokenizer.from_file(byte_file)
        self.bytes.no_truncation()
        self.bytes.no_padding()
        self.bytes.encode_special_tokens = True
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        byte_of, tokens = byte_level(), {i: token for token, i in self.bytes.get_vocab().items()}
        pieces = [self.pieces.id_to_piece(i) for i in range(self.pieces.vocab_size())]
        spelled = ([bytes(byte_of.get(c, 0) for c in tokens.get(i, "")) for i in range(max(tokens) + 1)],
                   [bytes([int(p[1:-1], 16)]) if self.pieces.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)])
        self.spelling = [np.frombuffer(b"".join(names), np.uint8) for names in spelled]
        self.lengths = [np.array([*map(len, names)]) for names in spelled]
        # a piece with a space after another character could reach over a gap
        self.whole = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.remembered = remembered
        # for each word its place, and there its groups, links and numbers of both, and how often it was met
        self.words: dict[str, int] = {}
        self.met = np.empty(0, np.int32)
        self.numbers, self.distinct, self.length = np.empty((4, 0), np.int32), np.empty(0, np.int32), np.empty(0, np.int32)
        self.pairs, self.times, self.written = np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.uint8)

    def forget(self) -> None:
        """Forgets the words that were met only once, or all if many were met again."""
        again = np.flatnonzero(self.met > 1)
        again = again[:0] if len(again) > self.remembered // 2 else again
        names, (starts, begins) = [*self.words], (np.cumsum(sizes, dtype=np.int64) - sizes for sizes in (self.distinct, self.length))
        self.words = {names[k]: i for i, k in enumerate(again.tolist())}
        self.pairs, self.times = (joined(pool, starts[again], self.distinct[again]) for pool in (self.pairs, self.times))
        self.written = joined(self.written, begins[again], self.length[again])
        self.numbers, self.distinct, self.length = self.numbers[:, again], self.distinct[again], self.length[again]
        self.met = np.zeros(len(again), np.int32)

    def learn(self, words: list[str]) -> None:
        """Aligns the tokens of words, read as one text. Those that their tokens don't give back have none."""
        text = "".join(words)
        spelled = text.encode()
        ids = [np.array(found, np.int64) for found in (self.bytes.encode(text, add_special_tokens=False).ids, self.pieces.encode(text[1:]))]
        sizes = [lengths[found] for lengths, found in zip(self.lengths, ids)]
        same = all(joined(spelling, np.cumsum(lengths)[found] - size, size).tobytes() == spelled
                   for spelling, lengths, found, size in zip(self.spelling, self.lengths, ids, sizes))
        if not same and len(words) > 1:
            self.learn(words[:len(words) // 2])
            self.learn(words[len(words) // 2:])
            return
        if not same:
            ids = sizes = [np.empty(0, np.int64)] * 2
        a, b = ids
        ends = np.cumsum(sizes[0])
        upto_a, upto_b = map(np.array, groups(ends.tolist(), np.cumsum(sizes[1]).tolist()))
        one, other = ([*map(str, found.tolist())] for found in ids)
        parts = [f"{one[i - 1]}|{other[j - 1]}" if i - h == 1 == j - k else f"{','.join(one[h:i])}|{','.join(other[k:j])}"
                 for h, i, k, j in zip([0, *upto_a.tolist()], upto_a.tolist(), [0, *upto_b.tolist()], upto_b.tolist())]
        # every word ends with a group
        last = np.searchsorted(ends[upto_a.astype(int) - 1], np.cumsum([len(word.encode()) for word in words])) + 1 if same else np.zeros(1, int)
        texts = [";".join(parts[i:j]) + ";" for i, j in zip([0, *last.tolist()], last.tolist())]
        x, y, group, times = linked(a, b, upto_a.astype(int), upto_b.astype(int))
        of_word = np.searchsorted(last, group, "right")
        key, where = np.unique(of_word << 2 * BITS | x << BITS | y, return_inverse=True)
        per_word = [np.diff(np.append(0, upto)[last], prepend=0) for upto in (upto_a, upto_b)]
        numbers = np.array([*per_word, np.diff(last, prepend=0), np.bincount(of_word, times, len(words))])
        for name, new in (("numbers", numbers), ("distinct", np.bincount(key >> 2 * BITS, minlength=len(words))),
                          ("pairs", key & (1 << 2 * BITS) - 1), ("times", np.bincount(where, times, len(key))),
                          ("length", np.array([*map(len, texts)])), ("written", np.frombuffer("".join(texts).encode(), np.uint8))):
            known = getattr(self, name)
            setattr(self, name, np.concatenate([known, new.astype(known.dtype)], axis=-1))
        self.met = np.append(self.met, np.zeros(len(words), np.int32))
        self.words.update(zip(words, range(len(self.words), len(self.words) + len(words))))

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """For each text how many tokens of both kinds, groups and links it has, its groups, and its packed links with
        their numbers."""
        if len(self.words) > self.remembered:
            self.forget()
        found = [[" " + text] if text and self.whole else GAP.split(" " + text) if text else [] for text in texts]
        new = [*set(chain.from_iterable(found)).difference(self.words)]
        apart = [word for word in new if APART.fullmatch(word)] if not self.whole else []
        for words in [apart[i:i + 10_000] for i in range(0, len(apart), 10_000)] + [[word] for word in set(new).difference(apart)]:
            self.learn(words)
        starts, begins = (np.cumsum(sizes, dtype=np.int64) - sizes for sizes in (self.distinct, self.length))
        for words in found:
            at = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
            np.add.at(self.met, at, 1)
            if not self.numbers[0, at].all():
                at = at[:0]
            keys, times = (joined(pool, starts[at], self.distinct[at]) for pool in (self.pairs, self.times))
            key, where = np.unique(keys, return_inverse=True)
            yield (self.numbers[:, at].sum(axis=1, dtype=np.int64), joined(self.written, begins[at], self.length[at]).tobytes()[:-1].decode(),
                   key, np.bincount(where, times, len(key)).astype(np.int32))


def linked(a: np.ndarray, b: np.ndarray, upto_a: np.ndarray, upto_b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Every pair of tokens in a common group, the group, and how many times it is meant; a pair can come several times."""
    many_a, many_b = np.diff(upto_a, prepend=0), np.diff(upto_b, prepend=0)
    large = np.flatnonzero(many_a * many_b > LARGE)
    found = []
    for g in large:
        one, times = np.unique(a[upto_a[g] - many_a[g]:upto_a[g]], return_counts=True)
        other, more = np.unique(b[upto_b[g] - many_b[g]:upto_b[g]], return_counts=True)
        found.append((np.repeat(one, len(other)), np.tile(other, len(one)), np.full(len(one) * len(other), g), np.outer(times, more).ravel()))
    of_a = many_b.copy()
    of_a[large] = 0
    sizes, group = np.repeat(of_a, many_a), np.repeat(np.arange(len(upto_a)), many_a)
    found.append((np.repeat(a, sizes), joined(b, np.repeat(upto_b - many_b, many_a), sizes), np.repeat(group, sizes), np.ones(sizes.sum(), np.int64)))
    return tuple(map(np.concatenate, zip(*found)))


@lru_cache(maxsize=1)
def token_pairs(byte_file: str, piece_file: str) -> TokenPairs:
    """Both tokenizers, kept as long as the Python worker."""
    return TokenPairs(byte_file, piece_file)


def alignments(documents: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, links) for every row of ``documents`` (doc_id, text).

    a are the ids of ``byte_file`` (byte-level BPE, .json) for the text with a space before it, b those of
    ``piece_file`` (SentencePiece, .model). ``groups`` lists the ids of both in each group, as ``a1,a2|b1;a3|b2``;
    ``links`` the pairs that share a group and how often. Texts that are null or empty, or that their tokens don't
    give back byte by byte, have none. Repeated rows are all kept; other columns are not read.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = token_pairs(byte_file, piece_file)
        for batch in batches:
            done = 0
            for portion in portions((text.as_py() for text in batch["text"]), 400_000):
                numbers, written, keys, times = zip(*pairs.align(portion))
                key = np.concatenate(keys)
                pair = pa.StructArray.from_arrays([pa.array((key >> BITS).astype(np.int32)),
                                                   pa.array((key & (1 << BITS) - 1).astype(np.int32)),
                                                   pa.array(np.concatenate(times))], ["a", "b", "times"])
                sizes = np.cumsum([0, *map(len, keys)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(done, len(portion)), *map(pa.array, np.array(numbers).T.copy()),
                     pa.array(written, pa.string()), pa.ListArray.from_arrays(sizes, pair)],
                    ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])
                done += len(portion)

    return documents.select("doc_id", "text").mapInArrow(align, SCHEMA.format(dict(documents.dtypes)["doc_id"]))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, is_best) for each pair of linked ids: how many rows of ``aligned`` (links) have it, and
    whether no other partner of a is in more."""
    counts = stored(aligned.select(F.explode("links").alias("link")).groupBy("link.a", "link.b")
                    .agg(F.count("*").alias("documents")), "pair-counts")
    # one row for each id of the first tokenizer
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(F.broadcast(best), "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("is_best"))


def link_support(aligned: DataFrame, key: str) -> DataFrame:
    """``aligned`` with n_best and count_sum in place of links: how many of a row's links are to the best partner of
    their first id, and in how many documents its links are, added up.

    ``key`` is a column that is different in every row. Frequent pairs meet their counts in a broadcast join; only the
    rare ones are shuffled. ``aligned`` is read several times, so pass a stored table.
    """
    pairs = stored(pair_counts(aligned), "pairs")
    number, total = pairs.agg(F.count("*"), F.sum("documents")).first()
    rare = F.col("documents") <= (total / FREQUENT if number > FREQUENT else 0)
    links, frequent = aligned.select(key, F.inline("links")), F.broadcast(pairs.where(~rare))

    def summed(met: DataFrame) -> DataFrame:
        return met.groupBy(key).agg(F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
                                    F.sum(F.col("times") * F.col("documents")).alias("count_sum"))

    sums = summed(links.join(frequent, ["a", "b"]))
    if number > FREQUENT:
        others = summed(links.join(frequent, ["a", "b"], "left_anti").join(pairs.where(rare), ["a", "b"]))
        sums = sums.union(others).groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links").join(small(stored(sums, "link-sums")), key, "left").fillna(0, ["n_best", "count_sum"])
