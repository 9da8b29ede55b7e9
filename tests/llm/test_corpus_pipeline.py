import random

import corpus_pipeline

from .made_up import sentence


def test_documents_with_missing_or_shared_ids_are_judged_one_by_one(spark, tmp_path):
    rng = random.Random(6)
    a, b, c, d, e, leak = (sentence(rng, n=60) for _ in range(6))
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def kept(stage, rows):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    # b has copies under an id that also belongs to another text, and without an id
    rows = [(None, a), (None, c), (1, b), (2, b), (2, d), (2, e), (None, b), (None, a)]
    assert kept(corpus_pipeline.without_copies, rows) == sorted([(None, a), (None, c), (1, b), (2, d), (2, e)], key=str)
    rows = [(None, a), (None, "so " + leak), (3, leak), (3, b), (4, c), (4, c)]
    assert kept(corpus_pipeline.without_benchmarks, rows) == sorted([(None, a), (3, b), (4, c), (4, c)], key=str)
