import os

import corpus_pipeline
from mercalake.llm.documents import read_documents

FOLDER = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages_keep_the_columns_and_narrow_the_rows(spark):
    docs = read_documents(spark, FOLDER)
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_once(stage(spark, docs, FOLDER), name)
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == columns and left <= ids and len(left) > len(ids) * 0.7, name
        ids = left
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, FOLDER).collect()
    assert {r.doc_id for r in encoded} == ids and all(r.restored for r in encoded)


def test_an_empty_table_passes_through(spark):
    docs = read_documents(spark, FOLDER).where("doc_id < 0")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.write_once(stage(spark, docs, FOLDER), name)
    assert docs.count() == 0


def test_nulls_and_extra_columns_pass_through(spark):
    # Made-up rows with nulls, copies and names that the stages use themselves.
    rows = [(None, None, None, None, None, "a", 1), (7, "", "en", "s", 0, None, 2), (8, "plain text " * 9, None, None, 99, "c", None)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, blob string, text_id int")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.write_once(stage(spark, docs, FOLDER), name)
        assert docs.columns == columns, name
    assert corpus_pipeline.encode(spark, docs, FOLDER).columns[0] == "doc_id"
