from feedlens.llm import language_id
from feedlens.llm.tables import sampled


def test_samples_of_tables_of_any_size(spark):
    rows = spark.range(20_000_000)
    # these rows stand for a part of a table of ten billion: about 3000 * 20 million / 10 billion are chosen
    assert 1 <= sampled(rows, 3000, 10_000_000_000, "id").count() <= 20
    assert 2700 <= sampled(rows, 3000, 20_000_000, "id").count() <= 3300
    assert sampled(spark.range(10), 10, 10, "id").count() == 10


def test_languages_of_rows_without_ids(spark):
    rows = spark.range(400).selectExpr("cast(null as bigint) as doc_id", "concat('text ', id) as text", "'en' as lang")
    assert language_id.train(rows, 100).languages == ["en"]
