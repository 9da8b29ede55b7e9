import random

import pytest

from feedlens.llm import repeated_passages as rp

from .made_up import ODD, sentence


def plain_repeats(documents, length):
    """Looks up every string of the wanted length, in the order of the documents."""
    seen, result = set(), {}
    for doc_id, text in sorted(documents, key=lambda d: (d[0] is not None, d[0])):
        data, hit = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                hit.update(range(i, i + length))
            seen.add(data[i:i + length])
        spans = [(i, next(j for j in range(i, len(data) + 1) if j not in hit)) for i in sorted(hit) if i - 1 not in hit]
        result[doc_id] = len(data), spans, bytes(b for i, b in enumerate(data) if i not in hit)
    return result


def found(spark, documents):
    rows = rp.without_repeats(spark.createDataFrame(documents, "doc_id bigint, text string")).collect()
    assert len(rows) == len(documents)
    return {r.doc_id: (r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept)) for r in rows}


def corpus(rng):
    """Made-up texts with shared passages, cut at random places and a little changed."""
    passages = [sentence(rng, rng.choice(["en", "de"]), rng.randint(10, 60)) for _ in range(6)]
    texts = [*ODD, "a" * 450, "b" + "a" * 300, "ab" * 200, "x" * 99, "x" * 100, "x" * 101]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(1, 4)):
            p = rng.choice(passages)
            i, j = sorted(rng.randrange(len(p) + 1) for _ in range(2))
            parts += [rng.choice([p, p[i:j], p[:i] + "#" + p[i:], p[i:i + rng.randint(90, 240)]]), sentence(rng, n=rng.randint(0, 12))]
        texts.append(" ".join(parts))
    ids = rng.sample(range(1000), len(texts))
    return [*zip(ids, texts), (None, texts[-1])]


@pytest.mark.parametrize("portion, share, many", [(2_000_000, 32_000_000, 8), (700, 3000, 1), (5000, 2000, 100)])
def test_repeats_equal_looking_up_every_string(spark, monkeypatch, portion, share, many):
    for name, value in (("PORTION", portion), ("SHARE", share), ("MANY", many), ("WAITING", share // 64)):
        monkeypatch.setattr(rp, name, value)
    documents = corpus(random.Random(portion))
    assert found(spark, documents) == plain_repeats(documents, 100)


def test_documents_given_several_times(spark):
    long = sentence(random.Random(1), n=50)
    documents = [(1, long), (1, long), (2, long), (None, None)]
    size = len(long.encode())
    assert found(spark, documents) == {1: (size, [], long.encode()), 2: (size, [(0, size)], b""), None: (0, [], b"")}
    assert found(spark, []) == {}
