"""Changed bundles, table history and counts kept current, on made-up bundles with every expected row."""

import datetime as dt

from pyspark.sql import functions as F

from bundles import condition, doc, medication, patient
from clinicalflow import schemas
from clinicalflow.plans import history, repair
from clinicalflow.plans.corrections import apply_changed_bundles
from clinicalflow.plans.ingest import run_ingest
from clinicalflow.sources.landing import landings_of
from clinicalflow.sources.store import TableStore

T0, T1, T2, T3 = (dt.datetime(2025, 1, day) for day in (1, 2, 3, 4))

FIRST = {
    "a.json": doc(patient("p1", "male"), condition("Flu"), condition("Flu"), condition("Gout"), medication("Drug")),
    "b.json": doc(patient("p1", "male"), condition("Flu")),
    "c.json": doc(patient("p3", "male"), condition("Flu"), medication("Salve")),
    "d.json": doc(patient("p4", "male"), condition("Gout")),
    "e.json": doc(patient("p5", "male"), condition("Gout")),
}
LATER = [
    ("a.json", T1, doc(patient("p1", "male"), condition("Gout"))),
    ("a.json", T2, doc(patient("p1", "male"), condition("Flu"), condition("Asthma"), condition("Gout"), medication("Drug"), medication("Drug"))),
    ("a.json", T3, b"cut off"),
    ("c.json", T1, doc(patient("p6", "female"), condition("Flu"))),
    ("d.json", T1, doc(patient("p4", "male"), condition("Flu"))),
    ("d.json", T2, FIRST["d.json"]),
    ("e.json", T1, doc(patient("p5", "male"))),
]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def facts(store, table):
    return rows(store.read(table).select("patient_id", schemas.FACT_TABLES[table[:-1]][1]))


def test_facts_follow_changed_bundles(spark, scratch):
    store = TableStore(spark, work_dir=scratch)
    landing = lambda files: spark.createDataFrame([(n, t, bytearray(c)) for n, t, c in files], schemas.BUNDLE_FILES)
    first = [(name, T0, content) for name, content in FIRST.items()]
    listing = spark.createDataFrame([(n, "file", None, 1, T0) for n in FIRST], schemas.FILE_LISTING)
    run_ingest(store, listing, landing(first), T0)
    ingested = history.last_commit(store)
    history.refresh_label_counts(store)
    assert rows(apply_changed_bundles(store, landing(first + first), T3)) == []

    landed = landing(first + LATER)
    assert rows(apply_changed_bundles(store, landed, T3)) == [
        ("a.json", "p1", 3, 1, 2), ("c.json", "p6", 0, 2, 1), ("e.json", "p5", 0, 1, 0)]
    assert facts(store, "conditions") == [("p1", "Asthma"), ("p1", "Flu"), ("p1", "Flu"), ("p1", "Gout"), ("p4", "Gout"), ("p6", "Flu")]
    assert facts(store, "medications") == [("p1", "Drug"), ("p1", "Drug")]
    assert {r.patient_id for r in store.read("patients").collect()} == {"p1", "p3", "p4", "p5", "p6"}
    ids = [r.id for r in store.read("conditions").collect()]
    assert len(set(ids)) == 6
    commits = store.commits()
    assert rows(apply_changed_bundles(store, landed, T3)) == [] and store.commits() == commits

    # Earlier commits stay readable, and both directions tell the same changes.
    now = history.last_commit(store)
    changes = history.table_changes(store, ingested, now)
    found = [(r.table_name, r.change, r.patient_id, r.value) for r in changes.collect() if r.table_name != "conditions"]
    assert sorted(found) == [("medications", "added", "p1", "Drug"), ("medications", "added", "p1", "Drug"), ("medications", "removed", "p1", "Drug"),
                             ("medications", "removed", "p3", "Salve"), ("patients", "added", "p6", "female")]
    turned = history.table_changes(store, now, ingested).withColumn("change", F.when(F.col("change") == "added", "removed").otherwise("added"))
    assert rows(turned) == rows(changes)
    assert rows(history.table_changes(store, now, now)) == []

    counts = {(r.summary, r.label): (r["count"], r.change) for r in history.refresh_label_counts(store).collect()}
    assert counts == {("conditions", "Flu"): (3, -1), ("conditions", "Gout"): (2, -1), ("conditions", "Asthma"): (1, 1),
                      ("medications", "Drug"): (2, 1), ("gender", "male"): (4, 0), ("gender", "female"): (1, 1)}
    commits = store.commits()
    again = {(r.summary, r.label): (r["count"], r.change) for r in history.refresh_label_counts(store).collect()}
    assert again == {key: (count, 0) for key, (count, _) in counts.items()} and store.commits() == commits


def test_landings_of_chosen_files_are_found_without_moving_the_others(spark, scratch):
    names = ["a", "b", "a", "c", "c"]
    made_up = [(n, T0 + dt.timedelta(hours=i), bytearray(b"same" if n == "c" else f"{n}{i}".encode())) for i, n in enumerate(names)]
    spark.createDataFrame(made_up, schemas.BUNDLE_FILES).write.parquet(f"{scratch}/landed")
    landed = spark.read.parquet(f"{scratch}/landed")
    changed = lambda meta: meta.groupBy("file_name").agg(F.count_distinct("content_sha256").alias("n")).where("n > 1")
    for most, join in ((10, "BroadcastHashJoin"), (0, "Join")):
        found = landings_of(landed, changed, most)
        assert sorted((r.file_name, bytes(r.content)) for r in found.collect()) == [("a", b"a0"), ("a", b"a2")]
        assert join in found._jdf.queryExecution().executedPlan().toString()


def test_ids_taken_out_are_not_given_again(spark, scratch):
    store = TableStore(spark, work_dir=scratch)
    for name, values in {"patients": [("p1", "male", T0)], "conditions": [(1, "p1", "Flu", T0), (9, "gone", "Flu", T0)], "medications": []}.items():
        store.write_batch(name, spark.createDataFrame(values, schemas.TABLES[name]), "seed")
    store.commit("seed", [(name, "seed", "append") for name in ("patients", "conditions", "medications")])
    repair.repair_before_publish(store)
    assert store.read("conditions").count() == 1 and store.max_id("conditions") == 9


def test_changes_by_a_repair_are_read_from_the_rows_it_took_out(spark, scratch):
    store = TableStore(spark, work_dir=scratch)
    stored = {"patients": [("p1", "male", T0), (None, "male", T0), (None, "male", T0)], "medications": [(1, "p1", "Drug", T0)],
              "conditions": [(1, "p1", "Flu", T0), (2, "gone", "Flu", None), (3, None, None, T0)]}
    for name, values in stored.items():
        store.write_batch(name, spark.createDataFrame(values, schemas.TABLES[name]), "seed")
    store.commit("seed", [(name, "seed", "append") for name in stored])
    repair.repair_before_publish(store)
    expected = [("conditions", 2, "gone", "Flu", None, 1), ("conditions", 3, None, None, T0, 1), ("patients", None, None, "male", T0, 2)]
    for before, after, change in ((1, 2, "removed"), (2, 1, "added")):
        changes = history.table_changes(store, before, after)
        assert rows(changes.drop("change")) == sorted(expected, key=str)
        assert {r.change for r in changes.collect()} == {change}
        assert not [path for path in changes.inputFiles() if "/set_aside_rows/" not in path]
    added = history.table_changes(store, 0, 2)
    assert rows(added.select("table_name", "id", "change")) == sorted(
        [("conditions", 1, "added"), ("medications", 1, "added"), ("patients", None, "added")], key=str)
