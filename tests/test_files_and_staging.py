import math
from types import SimpleNamespace

import pytest

from shelfcast.sources import files
from shelfcast.sources.sinks import write_json
from shelfcast.sources.staging import make_scratch_folder, scratch_scope, stage


def test_output_is_strict_json_and_readable_after_manual_edit(spark, tmp_path):
    output_path = tmp_path / "reports" / "gate.json"
    write_json(spark, {"größe": {"wmape": math.nan}}, str(output_path))
    assert "null" in files.read_text(spark, str(output_path))
    output_path.write_text('{"größe": 1}', encoding="utf-8")
    assert files.read_text(spark, str(output_path)) == '{"größe": 1}'


def test_staging_uses_session_checkpoint_dir(spark):
    staged_df = stage(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )
    assert staged_df.count() == 3


def test_scratch_scope_deletes_only_files_staged_within_scope(spark):
    before_df = stage(spark.range(1), "before")
    with scratch_scope(spark):
        scoped_files = stage(before_df, "inside").inputFiles()
    after_df = stage(before_df, "after")
    assert scoped_files and not any(files.exists(spark, path) for path in scoped_files)
    assert before_df.count() == after_df.count() == 1


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "numbers"
        )
