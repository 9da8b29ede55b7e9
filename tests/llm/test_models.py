import random

import numpy as np
from pyspark.sql import functions as F

from feedlens.llm import language_id, quality_model, toxic_spans

from .made_up import ODD, documents, sentence


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, lang), lang) for i in range(300) for lang in ("en", "de")] + [(-1, None, "en"), (-2, "x", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    held = [(sentence(rng, lang, 12), lang) for _ in range(100) for lang in ("en", "de")]
    assert np.mean(model.predict([t for t, _ in held]).lang == [lang for _, lang in held]) > 0.95
    odd = documents(spark, ODD).select("doc_id", language_id.predicted(model, F.col("text")).alias("p")).orderBy("doc_id").collect()
    assert [r.p.lang == "und" for r in odd] == [t is None or not any(map(str.isalpha, t)) for t in ODD]
    assert all(0 <= r.p.score <= 1 for r in odd)


def test_language_model_without_rows(spark):
    model = language_id.train(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert model.predict(["text", None]).lang.tolist() == ["und", "und"]


def test_marginals_equal_plain_forward_backward():
    rng = np.random.default_rng(0)
    lengths, steps = np.array([3, 0, 200, 65, 64, 1]), np.array([[0.0, -0.5], [0.3, 1.2]])
    scores, done = rng.normal(-1, 2, lengths.sum()), 0
    got = toxic_spans.marginals(scores, lengths, steps)
    for n in lengths:
        own = np.stack([np.ones(n), np.exp(scores[done:done + n])], axis=1)
        ahead, behind = np.ones((n, 2)), np.ones((n, 2))
        for t in range(1, n):
            ahead[t] = (ahead[t - 1] * own[t - 1]) @ np.exp(steps)
            ahead[t] /= ahead[t].sum()
        for t in range(n - 2, -1, -1):
            behind[t] = np.exp(steps) @ (behind[t + 1] * own[t + 1])
            behind[t] /= behind[t].sum()
        both = own * ahead * behind
        np.testing.assert_allclose(got[done:done + n], both[:, 1] / both.sum(axis=1))
        done += n


def test_toxic_spans_of_held_out_texts(spark):
    """The insults are invented."""
    rng = random.Random(2)

    def text(toxic):
        words = sentence(rng, n=50).split()
        for _ in range(rng.randint(2, 5) * toxic):
            words[rng.randrange(50)] = rng.choice(["Grumbleton", "snotwort", "blatherskite"])
        return " ".join(words)

    texts = [text(i % 4 == 0) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(7000, None), (None, 1)], "doc_id bigint, toxic int")
    model = toxic_spans.train(documents(spark, texts), labels)
    held = [text(i % 4 == 0) for i in range(200)]
    found = model.judge(held)
    assert np.mean((found.score >= 0.5) == [i % 4 == 0 for i in range(200)]) > 0.97
    example = "A fine day, snotwort! É"
    span = model.judge([example]).spans[0]
    assert [example[s["start"]:s["end"]] for s in span] == ["snotwort"]
    odd = documents(spark, ODD).select(toxic_spans.judged(model, F.col("text")).alias("p")).collect()
    assert len(odd) == len(ODD) and all(0 <= r.p.score < 0.5 for r in odd)


def test_toxic_words_of_short_texts_and_at_the_end():
    """The insults are invented."""
    rng = random.Random(5)
    for n in (8, 40):
        texts = [sentence(rng, n=n) + (" snotwort" if i % 4 == 0 else " today") for i in range(400)]
        model = toxic_spans.fit(texts, [int(i % 4 == 0) for i in range(400)])
        found = model.judge(["what a snotwort", "what a day", sentence(rng, n=n) + " snotwort"])
        assert [len(s) for s in found.spans] == [1, 0, 1]
        assert [s >= 0.5 for s in found.score] == [True, False, True]


def test_toxicity_with_one_class_or_none(spark):
    none = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxic_spans.train(documents(spark, ["a b"]), none).judge(["x", None]).score.max() < 0.5


def test_run_probabilities_add_up_and_prefer_what_was_seen(spark):
    rng = random.Random(3)
    docs = documents(spark, [sentence(rng) for _ in range(60)] + [None, ""] + [sentence(rng), "*$% " * 50])
    counts = quality_model.run_counts(docs.select("text", (F.col("doc_id") < 62).alias("trusted"))).where("n > 0").select("run", "n").cache()
    contexts = counts.orderBy("run").limit(20).select(F.shiftrightunsigned("run", 16).alias("context")).distinct()
    wanted = contexts.crossJoin(spark.range(1 << 16)).select((F.shiftleft("context", 16) + F.col("id")).alias("run"))
    sums = quality_model.probabilities(wanted, counts).groupBy(F.shiftrightunsigned("run", 16)).agg(F.sum("p").alias("p")).collect()
    np.testing.assert_allclose([r.p for r in sums], 1, rtol=1e-4)
    found = {r.doc_id: r.perplexity for r in quality_model.perplexities(docs, spark.range(62).toDF("doc_id")).collect()}
    assert found[62] * 2 < found[63]


def test_quality_keeps_trusted_texts(spark):
    rng = random.Random(4)
    docs = documents(spark, [sentence(rng, n=150) for _ in range(400)] + ["#### !! $$$ " * 20] * 3 + ODD)
    trusted = spark.createDataFrame([(i,) for i in range(300)] + [(None,), (3,)], "doc_id bigint")
    found = {r.doc_id: r.keep for r in quality_model.judged_quality(docs, trusted).collect()}
    assert len(found) == 403 + len(ODD) and sum(found[i] for i in range(400)) >= 370
    assert not any(found[i] for i in (400, 401, 402))
    assert {r.keep for r in quality_model.judged_quality(docs, trusted.limit(0)).collect()} == {True}
