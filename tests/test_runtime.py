from types import SimpleNamespace

import pytest

from askframe import runtime
from askframe.sources.inputs import read_input
from tests.helpers import collect_sorted_rows, session_settings


def make_unconfigured_session(master, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda name, default: default)
    )


def test_scratch_paths_use_configured_shared_folder(spark, tmp_path):
    runtime.get_shared_folder(spark)
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {runtime.SHARED_FOLDER_SETTING: tmp_path}):
            paths = {runtime.new_scratch_path(spark, "label") for _ in range(2)}
    assert len(paths) == 2 and all(path.startswith(str(tmp_path)) for path in paths)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(make_unconfigured_session(master, []))


def test_local_mode_falls_back_to_local_folder():
    checkpoint_dirs = []
    assert [
        runtime.get_shared_folder(
            make_unconfigured_session("local[2]", checkpoint_dirs)
        )
    ] == checkpoint_dirs


@pytest.mark.parametrize(("rows", "slices"), [(0, 0), (10, 1), (25, 4)])
def test_slices_cover_every_row_once(spark, rows, slices):
    rows_by_slice = [
        collect_sorted_rows(slice_df)
        for slice_df in runtime.iter_slices(spark.range(rows), "id", 10)
    ]
    assert len(rows_by_slice) == slices and sorted(sum(rows_by_slice, [])) == [
        (i,) for i in range(rows)
    ]


def test_ensure_parallelism_repartitions_only_inputs_with_few_large_files(
    spark, medium_dir, tmp_path
):
    chunks, fields = (
        read_input(spark, medium_dir, table)
        for table in ("doc_chunks", "extraction_fields")
    )
    assert runtime.ensure_parallelism(fields) is fields
    assert runtime.ensure_parallelism(chunks).rdd.getNumPartitions() >= min(
        2, spark.sparkContext.defaultParallelism
    )
    chunks.repartition(spark.sparkContext.defaultParallelism).write.parquet(
        str(tmp_path / "many")
    )
    multi_file_df = spark.read.parquet(str(tmp_path / "many"))
    assert runtime.ensure_parallelism(multi_file_df) is multi_file_df
