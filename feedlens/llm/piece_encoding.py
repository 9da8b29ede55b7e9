"""SentencePiece BPE encoding by a streaming Viterbi search, and decoding.

Byte-pair merging gives every prefix of a text exactly one last piece: the piece before it and that piece
must be what merging makes of the two together. So the best path can be extended character by character,
looking back no further than the longest piece. As soon as the paths to all those positions share a boundary,
the pieces before it are final and are given out; only the rest stays in memory. Where no piece crosses from one
word to the next, every path has a boundary between them: the short words of many texts are then searched in step,
as arrays with one column a word, and only longer ones on their own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .tables import portions

SPACE = "▁"
#: An odd number whose multiples spread over 64 bits.
SPREAD = 0x9E3779B97F4A7C15


def joined(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices of ``pool`` that begin at ``starts``, one after another."""
    ends = np.cumsum(sizes)
    return pool[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class PieceCodec:
    """Ids of texts under a SentencePiece BPE model file, equal to those of the library."""

    def __init__(self, path: str, remembered: int = 300_000):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        every = range(self.model.vocab_size())
        special = [i for i in every if self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)]
        self.texts = [self.model.id_to_piece(i) for i in every]
        self.ids = {self.texts[i]: i for i in set(every) - set(special)}
        self.scores = {piece: self.model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(self.texts[i][1:-1], 16): i for i in special if self.model.is_byte(i)}
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.longest = max(map(len, self.ids))
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.edges: tuple[dict, dict] = {}, {}
        self.adjacent: dict[int, bool] = {}
        self.recent = np.full(1 << 21, -1)
        self.remembered = remembered
        self.forget()
        # pieces by a hash of their characters, the last one first
        self.powers = np.array([pow(SPREAD, k + 1, 1 << 64) for k in range(self.longest)], np.uint64)
        hashes = np.array([sum(ord(c) * int(p) for c, p in zip(reversed(piece), self.powers)) % (1 << 64) for piece in self.ids],
                          np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.hashed = np.append(hashes[order], hashes.max()), np.append(np.array([*self.ids.values()])[order], 0)
        self.likely = np.zeros(1 << 20, bool)
        self.likely[hashes >> np.uint64(44)] = True
        spelled = [bytes([self.byte_of[i]]) if i in self.byte_of else self.texts[i].replace(SPACE, " ").encode() for i in every]
        self.spelling = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled = np.array([*map(len, spelled)])
        self.spelled_from = np.cumsum(self.spelled) - self.spelled
        # if no piece holds a space after another character, every path has a boundary before each word,
        # and so it has around characters of no piece, such as line ends
        inner = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        apart = re.escape("".join(sorted(set(map(chr, range(32))).difference(*self.ids)))) or SPACE
        self.word = re.compile(r"(?s).+" if inner else f"{SPACE}*[^{SPACE}{apart}]+|{SPACE}+|[{apart}]+")

    def forget(self) -> None:
        """Starts the memory of encoded words anew: for each its place, and there where its ids are in the pool."""
        self.words: dict[str, int] = {}
        self.pool, self.starts, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def halves(self, piece: str) -> tuple[str, str]:
        """The two pieces that byte-pair merging joins last: the best-scored pair first, the leftmost of equals."""
        parts = list(piece)
        while len(parts) > 2:
            at = max(range(len(parts) - 1), key=lambda i: self.scores.get(parts[i] + parts[i + 1], -np.inf))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts[0], parts[1]

    def edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """What stands at one end of a piece as it grows, from its outer character on, each part with the
        score of the merge that ends it. ``side`` 1 is the right end, 0 the left."""
        known = self.edges[side].get(piece)
        if known is None:
            if len(piece) == 1:
                known = [(piece, -np.inf)]
            else:
                inner = self.edge(self.halves(piece)[side], side)
                known = [*inner[:-1], (inner[-1][0], self.scores[piece]), (piece, -np.inf)]
            self.edges[side][piece] = known
        return known

    def stands_after(self, before: str, piece: str) -> bool:
        """Whether merging leaves the two as they are: nothing joins across their boundary while they grow."""
        left, right, i, j = self.edge(before, 1), self.edge(piece, 0), 0, 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.scores.get(a + b, -np.inf)
            if across > a_ends and across >= b_ends:
                return False
            if i == len(left) - 1 and j == len(right) - 1:
                return True
            if a_ends >= b_ends and i < len(left) - 1:
                i += 1
            else:
                j += 1

    def fits(self, pair: int) -> bool:
        """``stands_after`` for two ids packed into one number, remembered. Anything may follow id 0."""
        known = self.adjacent.get(pair)
        if known is None:
            before, piece = pair >> 24, pair & 0xFFFFFF
            known = self.adjacent[pair] = not before or self.stands_after(self.texts[before], self.texts[piece])
        return known

    def all_fit(self, pairs: np.ndarray) -> np.ndarray:
        """``fits`` for many pairs. The last pair of each slot is kept with its answer in the lowest bit."""
        slots = pairs.astype(np.uint64) * np.uint64(SPREAD) >> np.uint64(43)
        known = self.recent[slots]
        new = np.flatnonzero(known >> 1 != pairs)
        if len(new):
            distinct, where = np.unique(pairs[new], return_inverse=True)
            known[new] = (distinct << 1 | np.array([*map(self.fits, distinct.tolist())]))[where]
            self.recent[slots[new]] = known[new]
        return (known & 1).astype(bool)

    def search(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, the longest word first, and how many each has: 0 if a character has no piece."""
        lengths = np.array([*map(len, words)], np.int64)
        longest, columns = lengths.max(initial=0), np.arange(len(words))
        letters = np.zeros((longest, len(words)), np.uint64)
        row = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        letters[row, np.repeat(columns, lengths)] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        # for each prefix: id and size of its last piece
        last, sizes = np.zeros((longest + 1, len(words)), np.int64), np.ones((longest + 1, len(words)), np.int64)
        for end in range(1, longest + 1):
            hashes = np.zeros(np.searchsorted(-lengths, -end, "right"), np.uint64)
            for size in range(1, min(end, self.longest) + 1):
                hashes += letters[end - size, :len(hashes)] * self.powers[size - 1]
                at = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
                place = np.searchsorted(self.hashes[:-1], hashes[at])
                found = self.hashes[place] == hashes[at]
                at, piece = at[found], self.hashed[place[found]]
                fits = self.all_fit(last[end - size, at] << 24 | piece)
                last[end, at[fits]], sizes[end, at[fits]] = piece[fits], size
        path, left, unknown = np.zeros((len(words), longest), np.int32), lengths.copy(), np.zeros(len(words), bool)
        for step in range(longest):
            columns = columns[left[columns] > 0]
            path[columns, longest - 1 - step] = piece = last[left[columns], columns]
            unknown[columns[piece == 0]] = True
            left[columns] -= sizes[left[columns], columns]
        path[unknown] = 0
        return path[path > 0], (path > 0).sum(axis=1)

    def learn(self, words: list[str]) -> None:
        """Encodes words and remembers their ids."""
        words = sorted(words, key=len, reverse=True)
        long = sum(len(word) > 2 * self.longest for word in words)
        ids, sizes = self.search(words[long:])
        alone = words[:long] + [words[long + i] for i in np.flatnonzero(sizes == 0)]
        streamed = [np.fromiter(self.stream(word), np.int32) for word in alone]
        names = [word for word, size in zip(words[long:], sizes) if size] + alone
        self.words.update(zip(names, range(len(self.words), len(self.words) + len(names))))
        self.pool = np.concatenate([self.pool, ids, *streamed])
        self.sizes = np.concatenate([self.sizes, sizes[sizes > 0], np.array([*map(len, streamed)], np.int64)])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def stream(self, text: str) -> Iterator[int]:
        """The ids of a normalised text, each given out once it is final."""
        # for each prefix since the last shared boundary: id and size of its last piece; 0 for a character without one
        last, sizes, base = [0], [0], 0
        for end, (size, piece) in self.automaton.iter(text):
            end += 1 - base
            while len(last) < end:
                last.append(0)
                sizes.append(1)
            if len(last) > end:
                continue
            if not self.fits(last[end - size] << 24 | piece):
                continue
            last.append(piece)
            sizes.append(size)
            if end >= 8 * self.longest:
                alive = set(range(end - self.longest + 1, end + 1))
                while len(alive) > 1:
                    latest = max(alive)
                    alive.remove(latest)
                    alive.add(latest - sizes[latest])
                shared = alive.pop()
                yield from self._path(last, sizes, shared, text, base)
                last, sizes, base = last[shared:], [0, *sizes[shared + 1:]], base + shared
        missing = len(text) - base + 1 - len(last)
        yield from self._path(last + [0] * missing, sizes + [1] * missing, len(text) - base, text, base)

    def _path(self, last: list[int], sizes: list[int], end: int, text: str, base: int) -> list[int]:
        found: list[int] = []
        while end:
            if last[end]:
                found.append(last[end])
            elif self.bytes:
                found += [self.bytes[b] for b in reversed(text[base + end - 1].encode())]
            else:
                found.append(self.model.unk_id())
            end -= sizes[end]
        return found[::-1]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many each has. Words met before are looked up."""
        if len(self.words) > self.remembered:
            self.forget()
        if len(self.adjacent) > 2 * self.remembered:
            self.adjacent.clear()
        found = [self.word.findall(self.model.normalize(text)) for text in texts]
        words = [*chain.from_iterable(found)]
        self.learn([*set(words).difference(self.words)])
        places = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[places]
        ends = np.append(0, np.cumsum(sizes))[np.cumsum([*map(len, found)], dtype=np.int64)]
        return joined(self.pool, self.starts[places], sizes), np.diff(ends, prepend=0)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids: pieces joined, runs of byte pieces read as UTF-8, the leading space dropped."""
        return joined(self.spelling, self.spelled_from[ids], self.spelled[ids]).tobytes().decode(errors="replace")[1:]


@lru_cache(maxsize=2)
def codec(path: str) -> PieceCodec:
    """The codec of a model file, kept as long as the Python worker."""
    return PieceCodec(path)


def encoded(text: Column, model: str) -> Column:
    """Piece ids of a text column; null texts have none. ``model`` is a file that every executor has."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for portion in portions(text.as_py() or "" for text in texts):
            for parts, part in zip((ids, sizes), codec(model).encode(portion)):
                parts.append(part)
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(ids))

    return encode(text)


def decoded(ids: Column, model: str) -> Column:
    """Texts of a column of piece ids; null where the ids are null."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        return pa.array((codec(model).decode(row.values.to_numpy()) if row.is_valid else None for row in rows), pa.string())

    return decode(ids)
