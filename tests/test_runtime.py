from pathlib import Path
from unittest import mock

import pytest

from riskloom.runtime.concurrency import run_concurrently, map_concurrently
from riskloom.runtime.filesystem import list_names, write_marker
from riskloom.runtime.scratch import (
    get_checkpoint_folder,
    materialize,
    materialize_phase,
    scratch_scope,
)


def get_input_folder(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file:")).parent


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    assert get_input_folder(materialize(spark.range(1))).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    unscoped_dir = get_input_folder(materialize(spark.range(1)))
    with scratch_scope(spark):
        scoped_dirs = map_concurrently(
            spark, lambda size: get_input_folder(materialize(spark.range(size))), [1, 2]
        ).values()
        assert all(path.exists() for path in scoped_dirs)
    assert unscoped_dir.exists() and not any(path.exists() for path in scoped_dirs)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)


def test_markers_are_listed_by_name(spark, tmp_path):
    assert (
        list_names(spark, str(tmp_path))
        == list_names(spark, str(tmp_path / "absent"))
        == []
    )
    for name in ("b, c", "a"):
        write_marker(spark, str(tmp_path / name))
    assert list_names(spark, str(tmp_path)) == ["a", "b, c"]


def test_materialize_phase_removes_intermediates_and_restores_config(spark):
    original_conf = spark.conf.getAll
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("sum(id) AS total")

    assert materialize_phase(spark, build).first().total == 3
    assert (
        not get_input_folder(intermediate_dfs[0]).exists()
        and spark.conf.getAll == original_conf
    )
