"""Test that reading partitioned CSV output does not launch one listing task per directory."""

from logmill.sources import stage_files
from tests.support import values


def test_directory_listing_task_count_is_bounded(spark, tmp_path):
    sc = spark.sparkContext
    num_dirs = 40 + 2 * spark.sparkContext.defaultParallelism
    for index in range(num_dirs):
        (partition_dir := tmp_path / f"name={index}").mkdir()
        (partition_dir / "part-0.csv").write_text(f"n\n{index}\n")
    sc.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        df = stage_files.read_csv(spark, str(tmp_path), "n long")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert values(df, "n") == list(range(num_dirs))
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("listing"))
    task_counts = [
        tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds
    ]
    assert max(task_counts) <= 2 * sc.defaultParallelism
