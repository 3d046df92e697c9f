"""All stages on odd documents: each takes what the one before kept."""

import corpus_pipeline

from tests.llm.conftest import SCHEMA


def test_stages_on_odd_and_on_no_documents(spark, odd_docs, tmp_path):
    for name, docs in (("odd", odd_docs), ("none", odd_docs.limit(0))):
        folder = str(tmp_path / name)
        docs.write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(1, 1, 0), (7, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        rows = spark.read.schema(SCHEMA).parquet(f"{folder}/documents.parquet")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, rows, folder)
            assert kept.columns == docs.columns
            assert kept.count() <= rows.count()
            rows = kept
        packed = corpus_pipeline.run(spark, folder)
        assert {"doc_id", "sequence_id", "offset"} <= set(packed.columns)
        assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in rows.collect()}
