"""The whole corpus pipeline over small tables and odd ones."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_each_stage_keeps_its_promise(spark, data_root, tables):
    tables = f"{data_root}/{tables}"
    docs = corpus_pipeline.documents(spark, tables)
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = corpus_pipeline.materialize(stage(spark, docs, tables))
        assert after.dtypes == docs.dtypes, name
        assert after.join(docs, "doc_id", "left_anti").count() == 0
        docs = after
        sizes.append(docs.count())
    assert sizes[0] >= sizes[1] > 0.9 * sizes[0] and sizes[1] > sizes[2] > sizes[3] == sizes[4] > 0.6 * sizes[0]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    assert packed.select("doc_id").distinct().count() == sizes[-1]


def test_stages_take_empty_and_repeated_rows(spark, data_root):
    rows = [(1, "the cat and the dog", "en", None, 1), (1, "the cat and the dog", "en", None, 1), (None, None, None, None, None), (2, "le chat et le chien", "fr", "s", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, f"{data_root}/sf0.001"))
        assert docs.select("doc_id").distinct().count() == 2, name
        if "text" in docs.columns:
            assert stage(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0


def test_different_texts_under_one_id_are_kept(spark, data_root):
    rows = [(1, "a cat sat on the mat"), (2, "a cat sat on the mat"), (2, "rain fell all day in the hills"), (2, "rain fell all day in the hills")]
    kept = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), data_root)
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_language_network_runs_once_a_document(spark, sf001, capsys):
    corpus_pipeline.keep_known_language(spark, corpus_pipeline.documents(spark, sf001), sf001).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
