import os

import corpus_pipeline
from clinicalflow.llm.tables import stored


def test_stages_filter_mix_and_write(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name)
        assert docs.columns == columns
        left.append(docs.count())
    assert left[0] * 0.95 < left[1] <= left[0] and left[2] < left[1] and left[4] == left[3] <= left[2]
    rows = corpus_pipeline.STAGES[-1][1](spark, docs, root).orderBy("start").collect()
    # The token files follow the order of the mixed documents.
    assert [r.doc_id for r in rows] == [r.doc_id for r in docs.collect()]
    assert [r.start for r in rows][1:] == [r.start + r.n_tokens for r in rows][:-1]
