import random

import numpy as np
import pytest

from feedlens.llm import quality_model as qm


@pytest.mark.parametrize("frequent", [50, 1_000_000])
def test_gibberish_is_told_from_text_beyond_ascii(spark, monkeypatch, frequent):
    monkeypatch.setattr(qm, "FREQUENT", frequent)
    rng = random.Random(1)
    words = "доброе утро город читает новости сегодня вечером будет дождь".split()
    letters = sorted(set("".join(words)))

    def text(scrambled):
        # made up for the test: scrambled texts keep the lengths of words, but not their letters
        chosen = [rng.choice(words) for _ in range(60)]
        return " ".join("".join(rng.choice(letters) for _ in w) if scrambled else w for w in chosen)

    rows = [(i, text(i >= 80), "ru") for i in range(100)] + [(None, text(False), None), (None, text(True), None), (7, None, "ru")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = qm.judged_quality(docs, spark.range(60).toDF("doc_id"), 1.0).collect()
    assert len(found) == len(rows)
    worst = max(r.perplexity for r in found if r.doc_id is not None and r.doc_id < 80 and r.doc_id != 7)
    assert all(r.perplexity > 3 * worst and not r.keep for r in found if r.doc_id is not None and r.doc_id >= 80)
    assert sorted(r.keep for r in found if r.doc_id is None) == [False, True]


def test_probabilities_after_a_context_add_up_to_one(spark):
    units = [ord(c) for c in "abж漢"]
    counts = spark.createDataFrame([(units[0] << 16 | units[1], 3), (units[0] << 16 | units[2], 1)], "run bigint, n bigint")
    wanted = spark.range(1 << 16).selectExpr(f"{units[0] << 16} + id as run")
    assert sum(r.p for r in qm.probabilities(wanted, counts, 2).collect()) == pytest.approx(1)


def test_good_texts_that_the_model_has_not_seen_are_kept(spark, sf001):
    documents, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    trusted = labels.where("quality = 1 and doc_id % 2 = 0")
    found = qm.judged_quality(documents, trusted).join(labels, "doc_id").where("quality = 0 or doc_id % 2 = 1")
    kept = dict(found.selectExpr("quality", "cast(keep as int) as kept").groupBy("quality").avg("kept").collect())
    assert kept[1] > 0.96 and kept[0] < 0.2


def test_only_rare_runs_leave_their_document(spark):
    run, row = qm.runs(["abab", None])
    known = [ord(a) << 48 | ord(b) << 32 | ord(c) << 16 | ord(d) for a, b, c, d in ("  a" + "b", "baba", "    ")]
    logs = qm.RunLogs(np.array(known), np.array([-1.0, -2.0, -4.0]))
    docs = spark.createDataFrame([(1, "abab", "x"), (None, None, None)], "doc_id bigint, text string, lang string")
    found = qm.document_sums(docs, logs).collect()
    sums = {r.doc_id: (r.log_p, r.n) for r in found if r.run is None}
    assert sums == {1: (-1.0, 1), None: (-4.0, 1)}
    others = sorted(r.run for r in found if r.run is not None)
    assert others == sorted(set(run[row == 0].tolist()) - set(known)) and all(r.n == 1 for r in found)


def test_perplexity_does_not_depend_on_how_many_runs_each_task_knows(spark, monkeypatch):
    rows = [(i, " ".join(str(i * k) for k in range(40)), None) for i in range(30)]
    docs, trusted = spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), spark.range(20).toDF("doc_id")
    found = []
    for frequent in (1_000_000, 20):
        monkeypatch.setattr(qm, "FREQUENT", frequent)
        found.append({r.doc_id: r.perplexity for r in qm.perplexities(docs, trusted).collect()})
    assert found[0] == pytest.approx(found[1]) and len(found[0]) == 30
