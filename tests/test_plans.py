"""Physical plans have the shape that keeps them cheap at scale."""

from clinicalflow.plans import landing_reports, reports


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_bounded_not_a_global_sort(spark, data_dir):
    plan = plan_of(reports.top_conditions(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan
    assert "HashAggregate" in plan


def test_cohort_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(reports.condition_cohort(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(condition_text), EqualTo(condition_text," in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_of(reports.gender_counts(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<gender:string>" in plan
    plan = plan_of(landing_reports.pending_files(spark, f"{data_dir}/sf0.001"))
    assert "content" not in plan


def test_parsing_runs_without_python(spark, data_dir):
    for df in (landing_reports.classify_bundles(spark, f"{data_dir}/sf0.001"),
               landing_reports.explode_entries(spark, f"{data_dir}/sf0.001")):
        plan = plan_of(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                            "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_aggregations_combine_before_the_shuffle(spark, data_dir):
    plan = plan_of(reports.condition_counts(spark, f"{data_dir}/sf0.001"))
    assert plan.count("HashAggregate") >= 2


def test_latest_landing_selects_bytes_by_broadcast(spark, data_dir):
    from clinicalflow.sources.landing import file_manifest, latest_landed, pending_files
    from clinicalflow.sources.store import read_table
    root = f"{data_dir}/sf0.01"
    pending = pending_files(file_manifest(read_table(spark, root, "file_listing")),
                            read_table(spark, root, "processed_files"))
    plan = plan_of(latest_landed(read_table(spark, root, "bundle_files"), pending))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "_metadata" in plan or "row_index" in plan
