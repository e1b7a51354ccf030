"""Test scratch space, caching and session settings. Jobs must leave the caller's session unchanged."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from rubric_spark import files, runtime


def make_stub_session(master, **settings):
    """Build a minimal SparkSession stub for checkpoint directory and parallelism lookups without a cluster."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        defaultParallelism=2,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    configured_session = make_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.scratch_path(configured_session, "rows").startswith(
        "hdfs:///shared/rubric-spark/rows-"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            runtime.scratch_path(make_stub_session(master), "rows")


def test_local_mode_reuses_one_temp_dir():
    session = make_stub_session("local[2]")
    assert Path(runtime.get_shared_dir(session)).is_dir()
    assert runtime.get_shared_dir(session) == runtime.get_shared_dir(session)


def test_task_slots_are_not_underestimated_during_cluster_startup():
    settings = {"spark.sql.shuffle.partitions": "4000"}
    assert [
        runtime.estimate_task_slots(make_stub_session(master, **settings))
        for master in ("yarn", "local[2]")
    ] == [4000, 2]


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    precached_df = spark.range(11).cache()
    job_df = spark.range(12)
    with pytest.raises(RuntimeError), runtime.cached(precached_df), runtime.cached(
        job_df
    ):
        assert job_df.storageLevel.useDisk
        raise RuntimeError
    assert job_df.storageLevel == StorageLevel.NONE != precached_df.storageLevel
    precached_df.unpersist()


def test_session_settings_are_restored(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = spark.conf.getAll
    with runtime.session_settings(spark, overrides):
        assert spark.conf.getAll == original_conf | overrides
    assert spark.conf.getAll == original_conf


def test_write_json_does_not_overwrite_existing_files(spark, tmp_path):
    dir_uri = f"file://{tmp_path}/a folder"
    assert files.list_names(spark, dir_uri) == []
    for name in ("one.json", "two=2"):
        files.write_json(spark, f"{dir_uri}/{name}", {"text": "é"})
    assert sorted(files.list_names(spark, dir_uri)) == ["one.json", "two=2"]
    with pytest.raises(FileExistsError):
        files.write_json(spark, f"{dir_uri}/one.json", {})
    assert files.read_json(spark, f"{dir_uri}/one.json") == {"text": "é"}
