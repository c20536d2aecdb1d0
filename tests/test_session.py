from types import SimpleNamespace

import pytest

from sluice.session import (
    materialize,
    scoped_settings,
    get_shared_folder,
    run_in_parallel,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scoped_settings_are_restored_after_error(spark):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "3",
    }
    original_values = [spark.conf.get(key, None) for key in settings]
    with pytest.raises(KeyError), scoped_settings(spark, settings):
        raise KeyError
    assert [spark.conf.get(key, None) for key in settings] == original_values


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
