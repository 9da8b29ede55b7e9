import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedlens.llm import token_alignment as ta

from .made_up import ODD, documents, sentence


def plain_groups(a, b):
    """Cuts both lists at every offset that both have."""
    common = sorted(set(a) & set(b))
    return [a.index(c) + 1 for c in common], [b.index(c) + 1 for c in common]


def test_groups_are_cut_at_common_ends():
    rng = random.Random(5)
    for _ in range(500):
        size, share = rng.randint(1, 80), rng.choice([0.2, 0.6, 0.95])
        a, b = ([*(x for x in range(1, size) if rng.random() < share), size] for _ in range(2))
        assert ta.groups(a, b) == plain_groups(a, b)
        assert ta.groups(a, a) == plain_groups(a, a)
    assert ta.groups([], []) == ([], [])


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_alignments(texts, files):
    """Encodes whole texts with both libraries and lists every pair of tokens that share a group."""
    import sentencepiece
    import tokenizers

    one, other = tokenizers.Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    one.encode_special_tokens = True
    byte_of, rows, links, holders = ta.byte_level(), [], [], Counter()
    for text in texts:
        a, b = one.encode(" " + (text or ""), add_special_tokens=False), other.encode(text or "", out_type=str)
        spelled = ([bytes(byte_of[c] for c in t) for t in a.tokens],
                   [bytes([int(p[3:5], 16)]) if other.is_byte(other.piece_to_id(p)) else p.replace("▁", " ").encode() for p in b])
        ids = a.ids, [other.piece_to_id(p) for p in b]
        if not text or any(b"".join(s) != f" {text}".encode() for s in spelled):
            ids, spelled = ([], []), ([], [])
        ends = [[sum(map(len, s[:i + 1])) for i in range(len(s))] for s in spelled]
        upto = plain_groups(*ends)
        parts = [(ids[0][h:i], ids[1][k:j]) for h, i, k, j in zip([0, *upto[0]], upto[0], [0, *upto[1]], upto[1])]
        links.append([(x, y) for xs, ys in parts for x in xs for y in ys])
        holders.update(set(links[-1]))
        rows.append((*map(len, ids), len(parts), len(links[-1]), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in parts)))
    best = defaultdict(int)
    for (x, _), n in holders.items():
        best[x] = max(best[x], n)
    return [(*row, sum(holders[p] == best[p[0]] for p in pairs), sum(holders[p] for p in pairs)) for row, pairs in zip(rows, links)]


@pytest.mark.parametrize("frequent", [20, 1_000_000])
def test_alignments_equal_those_of_the_libraries(spark, files, monkeypatch, frequent):
    monkeypatch.setattr(ta, "FREQUENT", frequent)
    rng = random.Random(7)
    texts = [*ODD, "  two  spaces ", " <|endoftext|> <s> <0x41>", "a▁b", "漢字かな 😀😀 \u0000 x", "tab\t\n\n  end ", "=" * 500, "的" * 300, " " * 99,
             "  nbsp　wide é", "-=" * 400, *(sentence(rng, rng.choice(["en", "de"]), 60) for _ in range(8)), "ONE two", "ONE two"]
    rows = ta.alignments(documents(spark, texts), *files).withColumn("row", F.monotonically_increasing_id())
    rows.write.parquet(path := f"{spark.sparkContext.getCheckpointDir()}/aligned-{frequent}")
    found = ta.link_support(spark.read.parquet(path), "row").orderBy("doc_id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found]
    for mine, plain, text in zip(got, plain_alignments(texts, files), texts, strict=True):
        assert mine == plain, text


def test_large_groups_are_counted_by_distinct_tokens(monkeypatch):
    import numpy as np

    a, b, upto = np.array([1, 2, 1, 5]), np.array([7, 7, 8]), (np.array([3, 4]), np.array([2, 3]))

    def counted():
        found = Counter()
        for x, y, _, n in zip(*ta.linked(a, b, *upto)):
            found[int(x), int(y)] += int(n)
        return found

    all_links = counted()
    monkeypatch.setattr(ta, "LARGE", 1)
    assert counted() == all_links == {(1, 7): 4, (2, 7): 2, (5, 8): 1}


def test_empty_table(spark, files):
    rows = ta.alignments(documents(spark, ["a"]).limit(0), *files).withColumn("row", F.monotonically_increasing_id())
    assert ta.link_support(rows, "row").count() == 0


def test_forgotten_words_are_learned_again(files):
    rng = random.Random(8)
    texts = [sentence(rng, n=30) for _ in range(40)]
    few, many = (ta.TokenPairs(*files, remembered=n) for n in (60, 10_000))
    for i in range(0, 40, 4):
        for one, other in zip(few.align(texts[i:i + 4]), many.align(texts[i:i + 4]), strict=True):
            assert one[1] == other[1] and all((x == y).all() for x, y in zip((one[0], *one[2:]), (other[0], *other[2:])))
    assert len(few.words) < len(many.words)
