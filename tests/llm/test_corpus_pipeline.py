"""The whole pipeline: what each stage drops, and that clean documents come through."""

from __future__ import annotations

import corpus_pipeline
from feedkit.session import cut_lineage


def test_stages_keep_the_columns_and_clean_documents(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    everything = {r.doc_id for r in docs.select("doc_id").collect()}
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, tables))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.select("doc_id").collect()})
    good = {i for i, quality in labels.items() if quality == 1}
    assert len(good & kept[0]) > 0.97 * len(good)
    assert len((labels.keys() - good) & kept[0]) < 0.1 * len(labels.keys() - good)
    assert everything > kept[0] > kept[1] == kept[2] > kept[3]
    assert len(kept[3]) > 0.5 * len(everything)


def test_run_encodes_what_is_left(spark, data_root):
    rows = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert rows.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert 0 < rows.count() < spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").count()
