import os

import corpus_pipeline
from feedkeeper.sources.tables import read_table


def test_stages_keep_the_columns_and_end_in_shards(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "shard"]
    rows = result.collect()
    assert rows and {r["shard"] for r in rows} <= set(range(40))
    assert {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert len({r["text"] for r in rows}) == len({r["doc_id"] for r in rows})  # of equal texts, one document stays
