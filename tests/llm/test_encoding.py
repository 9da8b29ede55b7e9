import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import piece_encoding as pe
from feedlens.llm import token_counts as tc

from .made_up import ODD, documents, sentence

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR has no tokenizer files")


def odd_texts(n=400):
    rng = random.Random(4)
    bits = ["the", "ing", " ", "  ", "\n", "é", "日", "1", "<s>", "\U0001F600", "́", "\t", "q", "er", "<|endoftext|>", "\x85", "'s"]
    return [t or "" for t in ODD] + ["".join(rng.choice(bits) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_ids_equal_the_library():
    codec, rng = pe.PieceCodec(MODEL), random.Random(6)
    texts = odd_texts() + ["".join(rng.choice("abcdeinrst") for _ in range(3000)), "x" + " " * 200 + "y", sentence(rng, "de", 300)]
    ids, sizes = codec.encode(texts)
    split = np.split(ids, np.cumsum(sizes)[:-1])
    assert [list(own) for own in split] == codec.model.encode(texts)
    assert [codec.decode(own) for own in split] == texts


def test_a_stream_without_word_boundaries_equals_the_library():
    codec, rng = pe.PieceCodec(MODEL), random.Random(8)
    texts = ["".join(rng.choice(["the", "ing", " ", "日", "q", "\U0001F600", "er", "1"]) for _ in range(2000)) for _ in range(5)]
    assert [list(codec.stream(codec.model.normalize(t))) for t in texts] == codec.model.encode(texts)


def test_encoding_columns_round_trip(spark):
    ids = documents(spark, ODD).withColumn("ids", pe.encoded(F.col("text"), MODEL))
    back = ids.select("doc_id", pe.decoded(F.col("ids"), MODEL).alias("back")).orderBy("doc_id").collect()
    assert [r.back for r in back] == [t or "" for t in ODD]


def test_counts_equal_the_library_and_are_kept(spark, tmp_path, monkeypatch):
    import tokenizers

    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    texts = [*odd_texts(), None, "same", "same"]
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    docs, cache = documents(spark, texts), str(tmp_path / "counts")
    assert [r.n_tokens for r in tc.cached_counts(docs, TOKENIZER, cache).orderBy("doc_id").collect()] == want
    stored = spark.read.parquet(cache)
    assert stored.count() == len({t or "" for t in texts})
    again = tc.cached_counts(docs.union(documents(spark, ["new text"])), TOKENIZER, cache)
    assert again.count() == len(texts) + 1
    assert spark.read.parquet(cache).count() == stored.count() + 1
    assert tc.cached_counts(docs.limit(0), TOKENIZER, str(tmp_path / "none")).count() == 0


def test_other_tokenizers_count_whole_texts():
    import tokenizers

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    texts = odd_texts(50)
    assert tc.counter(path)(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert tc.counter(MODEL)(["two words", ""]) == [2, 0]
