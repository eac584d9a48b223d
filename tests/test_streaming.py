"""Running reports: the final result equals the batch report, across restarts."""

import glob
import shutil

from clinicalflow.operators import counts
from clinicalflow.streaming import running


def _split(spark, data_dir, scratch, name, parts):
    df = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
    folder = f"{scratch}/in"
    df.repartition(parts).write.parquet(f"{scratch}/staging")
    files = sorted(glob.glob(f"{scratch}/staging/*.parquet"))
    return df, folder, files


def _land(folder, files, index_from):
    import os
    os.makedirs(f"{folder}/{NAME}.parquet", exist_ok=True)
    for i, src in enumerate(files):
        shutil.copy(src, f"{folder}/{NAME}.parquet/{index_from + i:03d}.parquet")


NAME = "conditions"


def test_running_top_conditions_restart(spark, data_dir, scratch):
    df, folder, files = _split(spark, data_dir, scratch, "conditions", 4)
    sink, ckpt = f"{scratch}/sink", f"{scratch}/ckpt"
    _land(folder, files[:2], 0)
    running.stream_top_labels(spark, folder, "conditions", "condition_text", sink, ckpt, 1).collect()
    _land(folder, files[2:], 2)
    final = running.stream_top_labels(spark, folder, "conditions", "condition_text", sink, ckpt, 1)
    want = counts.top_labels(df, "condition_text").collect()
    assert [tuple(r) for r in final.orderBy("rank").collect()] == [tuple(r) for r in want]


def test_running_gender_counts(spark, data_dir, scratch):
    global NAME
    NAME = "patients"
    try:
        df, folder, files = _split(spark, data_dir, scratch, "patients", 3)
        _land(folder, files, 0)
        got = running.stream_gender_counts_into(spark, folder, f"{scratch}/sink", f"{scratch}/ckpt", 1)
        want = counts.gender_counts(df)
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    finally:
        NAME = "conditions"
