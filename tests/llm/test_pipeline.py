import os

import corpus_pipeline


def test_stages_keep_the_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes, name
        assert 0 < after.count() <= docs.count()
    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*docs.columns, "replica"] and mixed.count() > 0


def _with_rows(docs, texts):
    """``docs`` and made-up documents with the ids 1,000,000 and up."""
    made = [(1_000_000 + i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    return docs.unionByName(docs.sparkSession.createDataFrame(made, docs.schema))


def _removed(docs, after):
    return {r.doc_id for r in docs.select("doc_id").collect()} - {r.doc_id for r in after.select("doc_id").collect()}


def test_near_duplicates_stage_takes_out_later_copies(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("n_chars > 0")
    texts = [r.text for r in docs.orderBy("doc_id").limit(20).collect()]
    before = _removed(docs, corpus_pipeline.remove_near_duplicates(spark, docs, folder))
    more = _with_rows(docs, [" \n".join(t.split()) for t in texts])
    assert _removed(more, corpus_pipeline.remove_near_duplicates(spark, more, folder)) == before | {1_000_000 + i for i in range(20)}


def test_benchmark_stage_takes_out_leaks_only(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    items = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect() if r.text and len(r.text.split()) >= 13]
    before = _removed(docs, corpus_pipeline.remove_benchmark_leaks(spark, docs, folder))
    clean = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(5)]
    more = _with_rows(docs, [f"{clean[0]} {t} {clean[1]}" for t in items] + clean)
    assert _removed(more, corpus_pipeline.remove_benchmark_leaks(spark, more, folder)) == before | {1_000_000 + i for i in range(len(items))}


def test_toxicity_stage_follows_the_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    removed = _removed(docs, corpus_pipeline.remove_toxic(spark, docs, folder))
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    toxic, clean = ({i for i, y in labels.items() if y == want} for want in (1, 0))
    # Few labels to learn from, and some mark texts without any telling word.
    assert len(toxic & removed) > len(toxic) / 2
    assert len(clean & removed) <= 0.01 * len(clean)
