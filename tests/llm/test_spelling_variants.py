import random
import re
from collections import Counter

from feedlens.llm import spelling_variants as sv

from .made_up import ODD, documents


def plain_variants(texts, shortest, fewest):
    """Compares every word with every other."""
    runs = (w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    lowered = ("".join(c.lower() if "A" <= c <= "Z" else c for c in w) for w in runs)
    counts = {w: n for w, n in Counter(w for w in lowered if len(w) >= shortest).items() if n >= fewest}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    found, forms = {}, {}
    for w, n in counts.items():
        others = sorted((-counts[o], o) for o in counts if near(w, o))
        forms[w] = others[0][1] if others and -others[0][0] >= 10 * n else None
        found[w] = n, len(others)
    rows = {}
    for w, (n, n_near) in found.items():
        root = w
        while forms[root]:
            root = forms[root]
        rows[w] = forms[w], root, n, n_near, counts.get(forms[w])
    return rows


def made_up_texts(rng):
    """Words over few letters, so that many are near each other or have the same letters; all are made up."""
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(3, 7))) for _ in range(600)}
    words = [w for word in words for w in [word] * rng.choice([1, 2, 3, 30, 400])]
    rng.shuffle(words)
    return [" ".join(words[i::40]) for i in range(40)] + ["X" * 3000, "x" * 3000, "x" * 3001, "x" * 3001, "Éa×Bc éa×bc", *ODD]


def check(spark, texts):
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in sv.spelling_variants(documents(spark, texts), 4, 2).collect()}
    assert got == plain_variants(texts, 4, 2)
    return got


def test_variants_equal_comparing_all_words(spark):
    got = check(spark, made_up_texts(random.Random(3)))
    assert any(form and root != form for form, root, *_ in got.values())


def test_variants_of_words_dealt_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(sv, "CELL", 10)
    check(spark, made_up_texts(random.Random(4)))


def test_no_words(spark):
    assert sv.spelling_variants(documents(spark, [None, "", "a b"])).count() == 0
    assert sv.spelling_variants(documents(spark, ["a"]).limit(0)).count() == 0
