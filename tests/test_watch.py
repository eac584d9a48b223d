"""Watches over arriving listings and outcomes, in any split into micro-batches, with a restart."""

import datetime as dt

from clinicalflow import schemas
from clinicalflow.streaming.running import table_stream
from clinicalflow.streaming.watch import files_landing_late, repeated_failure_alerts

T = dt.datetime(2025, 1, 1)


def at(minutes):
    return T + dt.timedelta(minutes=minutes)


def land(spark, folder, table, rows):
    spark.createDataFrame(rows, schemas.TABLES[table]).coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_late_files(spark, scratch):
    listing = lambda name, minutes, kind="file": (name, kind, None, 1, at(minutes))
    landed = lambda name, minutes: (name, at(minutes), bytearray(b"{}"))
    ledger = spark.createDataFrame([("done.json", T)], schemas.PROCESSED_FILES)
    stream = lambda table: table_stream(spark, scratch, table, 1)
    watch = lambda: sorted(map(tuple, files_landing_late(stream("file_listing"), stream("bundle_files"), ledger,
                                                         f"{scratch}/seen", f"{scratch}/checkpoint").collect()))
    land(spark, scratch, "file_listing", [listing("late.json", 0), listing("late.json", 90), listing("never.json", 5), listing("done.json", 0),
                                          listing("dir.json", 0, "dir"), listing("notes.txt", 0), listing("again.json", 50)])
    land(spark, scratch, "bundle_files", [landed("late.json", 61), landed("early.json", -5), landed("unlisted.json", 0)])
    assert watch() == [("again.json", at(50)), ("late.json", at(0)), ("never.json", at(5))]
    land(spark, scratch, "file_listing", [listing("early.json", 0), listing("again.json", 0), listing("just.json", 0), listing("just.json", 0)])
    land(spark, scratch, "bundle_files", [landed("just.json", 60), landed("again.json", 61), landed("late.json", 70), landed("Late.json", 1)])
    expected = [("again.json", at(0)), ("late.json", at(0)), ("never.json", at(5))]
    assert watch() == expected
    assert watch() == expected  # a restart without new rows


def test_third_failures(spark, scratch):
    watch = lambda: sorted(map(tuple, repeated_failure_alerts(table_stream(spark, scratch, "ingest_outcomes", 1), f"{scratch}/alerts",
                                                              f"{scratch}/checkpoint").collect()))
    land(spark, scratch, "ingest_outcomes", [("a", at(0), "syntax"), ("a", at(0), "not_fetched"), ("a", at(1), "ok"), ("a", at(2), "shape"),
                                             ("b", at(0), "label"), ("b", at(1), "label"), ("b", at(2), "label"), ("c", at(0), "Ok")])
    assert watch() == [("b", at(0), at(2))]
    land(spark, scratch, "ingest_outcomes", [("a", at(3), "ok"), ("a", at(3), "label"), ("b", at(3), "label"), ("c", at(3), "ok"), ("d", at(3), "ok")])
    land(spark, scratch, "ingest_outcomes", [("a", at(4), "label")])
    expected = [("a", at(0), at(3)), ("b", at(0), at(2))]
    assert watch() == expected and watch() == expected
