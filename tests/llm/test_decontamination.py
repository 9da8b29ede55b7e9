import random
import re

from feedlens.llm.decontamination import benchmark_hits

from .made_up import ODD, documents, sentence


def plain_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items, length=10):
    """Slides every window over the text."""
    words, hit, ids = plain_words(text), set(), set()
    for item_id, item in items:
        tokens = plain_words(item)
        size = min(length, len(tokens))
        for s in range(len(tokens) - size + 1 if size else 0):
            for p in range(len(words) - size + 1):
                if words[p:p + size] == tokens[s:s + size]:
                    hit.update(range(p, p + size))
                    ids.add(item_id)
    return len(words), len(hit), sorted(str(i) for i in ids if i is not None)


def test_hits_equal_sliding_windows(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, n=rng.randint(8, 30))) for i in range(12)]
    items += [(3, items[0][1]), (20, "Élan vital"), (21, None), (22, "..."), (None, "no id here at all"), (23, "the the the the"),
              (24, "very " * 12), (24, "very " * 12)]
    texts = list(ODD) + [f"{sentence(rng, n=5)} {items[i % 12][1].upper()} {sentence(rng, n=5)}" for i in range(15)]
    texts += [items[1][1][20:90], "élan vital, Élan VITAL!", "the " * 9, "very " * 25, "x no id here at all", sentence(rng, n=200)]
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in benchmark_hits(documents(spark, texts), bench).collect()}
    assert got == {i: plain_hits(t, items) for i, t in enumerate(texts)}


def test_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "x y"), (None, "a b c"), (None, None)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(5, "a b")], "item_id bigint, text string")
    found = benchmark_hits(docs, bench).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in found) == [(0, 0, 0), (0, 3, 2), (1, 2, 0), (1, 3, 2)]
    assert benchmark_hits(docs.limit(0), bench).count() == 0
    assert {r.n_hit for r in benchmark_hits(docs, bench.limit(0)).collect()} == {0}
