"""The whole pipeline on made-up documents, odd rows among them."""

import corpus_pipeline
from tests.llm.samples import SCHEMA, prose, rows


def test_stages_take_effect_and_clean_documents_stay(spark, scratch):
    leak, passage = prose(600, 40), prose(601, 70)
    made = list(rows())
    made += [(100 + i, f"{prose(700 + i, 90)}\n{prose(800 + i, 90)}", "en", "h", 0) for i in range(20)]
    made += [(200, f"{prose(900)} {leak} {prose(901)}", "en", "h", 0)]
    made += [(210 + i, f"{prose(910 + i, 90)} {passage} {prose(920 + i, 90)}", "en", "h", 0) for i in range(3)]
    spark.createDataFrame(made, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    benchmark = spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")

    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).schema.simpleString() == docs.schema.simpleString()

    texts = {row.doc_id: row.text for row in corpus_pipeline.run(spark, scratch).collect()}
    original = {doc_id: text for doc_id, text, *_ in made}
    for clean in [*range(11, 31), *range(100, 120), 210]:
        assert texts[clean] == original[clean]
    assert not {0, 1, 2, 3, 10, 31, 32, 200} & set(texts)
    assert all(passage not in texts[i] and len(texts[i]) > 900 for i in (211, 212))


def test_empty_table(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
