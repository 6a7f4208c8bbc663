import zlib

import numpy as np

import corpus_pipeline
from tests.llm.test_packing import check_packing


def test_each_stage_keeps_the_columns_and_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = first = spark.read.parquet(f"{tables}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, tables), f"test-{name}")
        assert docs.columns == first.columns
        left.append(docs.count())
    assert first.count() >= left[0] >= left[1] >= left[2] == left[3] > 0.5 * first.count()
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    _, stage = corpus_pipeline.STAGES[-1]
    rows = stage(spark, docs, tables).collect()
    check_packing(rows, texts)
    assert all(r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in rows)


def test_repeated_rows_are_kept_once(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    kept = corpus_pipeline.one_of_each_group(spark, docs, data_root).collect()
    again = corpus_pipeline.one_of_each_group(spark, docs.union(docs.limit(20)), data_root).collect()
    assert sorted(map(str, again)) == sorted(map(str, kept))


def test_secrets_go_from_any_table(spark, data_root):
    # Made-up credentials; the second is the value of a name that looks like a value itself.
    texts = {1: "password = hunter2hunter2 é", 2: "so token=token:abcdefgh1234 it is", 3: "nothing to hide", 4: None}
    docs = spark.createDataFrame([(i, t, -1) for i, t in texts.items()], "doc_id long, text string, n_chars long")
    docs = docs.selectExpr("*", "'kept' AS leaks", "'too' AS leaking", "1 AS found")
    rows = corpus_pipeline.secrets_removed(spark, docs, data_root)
    assert rows.columns == docs.columns
    texts |= {1: "password = [secret] é", 2: "so token=token:[secret] it is"}
    assert sorted(map(tuple, rows.collect())) == [
        (i, t, len(t) if "[" in (t or "") else -1, "kept", "too", 1) for i, t in texts.items()]


def test_empty_documents(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    spark.read.parquet(f"{tables}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{tables}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
