import os

import numpy as np
from pyspark.sql import functions as F

from clinicalflow.llm.quality import learn, score_documents


def area_under_curve(good, bad):
    return (np.subtract.outer(good, bad) > 0).mean()


def test_ranks_held_out_documents(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    test = F.xxhash64("doc_id", F.lit(7)) % 4 == 0
    labels = labels.select("doc_id", "quality", (1 - F.col("toxic")).alias("harmless"))
    scores = score_documents(docs, learn(docs, labels.where(~test))).withColumnsRenamed({"quality": "q", "harmless": "h"})
    got = scores.join(labels.where(test), "doc_id").collect()
    for target, score, least in (("quality", "q", 0.9), ("harmless", "h", 0.8)):
        area = area_under_curve(*([r[score] for r in got if r[target] == g] for g in (1, 0)))
        print("area", area)
        assert area > least


def test_odd_rows(spark):
    # Made-up texts: good ones use other words than bad ones.
    rows = [(i, ("fine plain words " if i % 2 else "BUY $$$ now ") * (i % 5 + 1), "s", "en") for i in range(80)]
    rows += [(100, None, None, None), (101, "", "s", None), (102, "fine " * 30_000, "s", "en"), (102, "x", "s", "en"), (None, "fine", "s", "en")]
    docs = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, source string, lang string, words int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (70, None)], "doc_id long, good int")
    got = score_documents(docs, {"score": learn(docs, labels)["good"]}).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    assert min(r.score for r in got if r.doc_id in (71, 73)) > max(r.score for r in got if r.doc_id in (72, 74))
    assert learn(docs, labels.limit(0)) == {"good": None}
    assert score_documents(docs.limit(0), {"score": None}).count() == 0
