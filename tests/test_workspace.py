from wakeline.sources.workspace import job_dir, work_root


def test_work_root_follows_the_checkpoint_setting(spark):
    root = work_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        assert root == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir()


def test_job_folders_are_stable_per_input_and_distinct_across_inputs(spark):
    a = job_dir(spark, "prepare", "/data/ais")
    assert a == job_dir(spark, "prepare", "/data/ais/")
    assert a != job_dir(spark, "prepare", "/data/other")
    assert a != job_dir(spark, "cleaning", "/data/ais")
    assert a.startswith(work_root(spark) + "/wakeline/prepare-")
