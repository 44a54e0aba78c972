"""Every stage keeps the documents' columns, and only the last adds to them."""

import corpus_pipeline


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "piece_ids"]
    rows = out.collect()
    assert 0 < len(rows) < len(texts) and all(r["n_chars"] <= len(texts[r["doc_id"]]) for r in rows)
