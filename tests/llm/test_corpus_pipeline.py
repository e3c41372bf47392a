"""The corpus pipeline on small made-up documents: every stage's decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from test_text_operators import BASE, prose


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    item = prose(50, 40)
    rows = [(1, BASE), (2, BASE + " end"), (3, "you stupid pathetic loser " + prose(51, 40)), (4, prose(52, 30) + " " + item),
            (5, prose(53, 40) + " write to a.b@c.de"), (6, None), (7, ""), (8, prose(54, 60)), (8, prose(54, 60)), (8, prose(56, 60)), (None, prose(55, 60))]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    folder = str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0), (3, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    for name, function in corpus_pipeline.STAGES[:-1]:
        found = function(spark, docs, folder)
        assert found.columns == docs.columns, name
        docs = corpus_pipeline.stage(found, name)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert sorted(texts, key=str) == [1, 5, 6, 7, 8, None] and docs.count() == 7
    assert texts[5].endswith("write to <email>") and texts[6] is None
    encoded = corpus_pipeline.run(spark, folder)
    assert encoded.count() == 7 and encoded.where("NOT restored").count() == 0
