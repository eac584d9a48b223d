import os

from pyspark.sql import functions as F

from clinicalflow.llm.language_id import document_languages, identify, in_known_languages, learn


def test_held_out_accuracy_and_rejection(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    got = document_languages(spark, root).join(docs, "doc_id").where("held_out").collect()
    assert len(got) > 250 and sum(r.lang == r.lang_pred for r in got) / len(got) > 0.97
    assert sum(r.rejected for r in got) / len(got) < 0.02 and all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    # Made-up sentences in two invented spellings.
    rows = [(i, " ".join(["kala", "mento", "kalamen"][j % 3] for j in range(i % 9 + 3)), "aa") for i in range(60)]
    rows += [(100 + i, " ".join(["zrug", "wyxx", "pzrug"][j % 3] for j in range(i % 9 + 3)), "bb") for i in range(60)]
    rows += [(300, None, "aa"), (301, "", "aa"), (302, "12 !?", None), (303, "zrug" * 5000, None), (303, "zrug" * 5000, None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, lang string, score double")
    model = learn(docs)
    got = {r.doc_id: (r.lang_pred, r.rejected) for r in identify(docs, model).collect()}
    assert all(got[i] == ("und", True) for i in (300, 301, 302)) and got[303][0] == "bb"
    assert got[5] == ("aa", False) and got[105] == ("bb", False)
    # Columns named like those that ``identify`` adds keep their values.
    docs = docs.withColumns({"lang_pred": F.lit("own"), "rejected": F.lit(7), "document": F.lit(1)})
    kept = in_known_languages(docs)
    assert kept.columns == docs.columns and kept.count() >= 120
    assert {tuple(r) for r in kept.select("score", "lang_pred", "rejected", "document").collect()} == {(0.5, "own", 7, 1)}
    assert learn(docs.where(F.col("lang").isNull())) is None
    assert in_known_languages(docs.limit(0)).count() == 0
