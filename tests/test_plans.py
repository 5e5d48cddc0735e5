"""Physical plans: scoring is narrow, scans read only what they need, parsing is not repeated."""

from sparkmeans.jobs import fitting, readings, scoring


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labelling_adds_no_shuffle(spark, data_dir):
    plan = plan_text(scoring.label_reading_lines_nd(spark, f"{data_dir}/sf0.001"))
    assert "Exchange" not in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_scan_reads_only_used_columns(spark, data_dir):
    plan = plan_text(scoring.centroid_mean_nd(spark, f"{data_dir}/sf0.001"))
    assert "arrived_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_fields_parsed_once(spark, data_dir):
    plan = plan_text(readings.valid_points_nd(spark, f"{data_dir}/sf0.001"))
    assert " Filter " not in plan and "+- Filter" not in plan


def test_update_shuffles_partial_aggregates_only(spark, data_dir):
    plan = plan_text(scoring.centroid_mean_nd(spark, f"{data_dir}/sf0.001"))
    assert "partial_avg" in plan or "partial_sum" in plan
    assert plan.count("Exchange") == 1


def test_cluster_sizes_parse_the_lines_once(spark, data_dir):
    """The fit has read and reduced the lines; counting them must not read them again."""
    assert "FileScan" not in plan_text(fitting.cluster_sizes_1d(spark, f"{data_dir}/sf0.001"))
