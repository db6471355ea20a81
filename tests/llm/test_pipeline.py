"""The stages keep clean documents and hand the columns of documents on."""

import corpus_pipeline


def test_stages_on_a_small_dataset(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tiny)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] == counts[3] > 0.5 * counts[0]


def test_run_packs_what_is_left(spark, tiny):
    pieces = corpus_pipeline.run(spark, tiny)
    totals = pieces.groupBy("sequence_id").agg({"ids": "count"}).count()
    tokens = pieces.selectExpr("sum(length(ids)) div 4 as n").first().n
    assert totals == -(-tokens // 1024)
