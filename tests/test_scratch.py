"""Tests that scratch tables are written to the checkpoint directory and jobs delete only what they created."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from pickwise.sources.folders import Folder
from pickwise.sources.scratch import materialize, staged


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_staged_table_exists_in_checkpoint_dir_until_context_exits(spark):
    materialized_df = materialize(spark.range(3), "lasting")
    with staged(spark, spark.range(5), "batch") as staged_df:
        files = get_input_files(staged_df)
        assert staged_df.count() == 5
        assert files and all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert materialized_df.count() == 3


def test_staged_table_is_deleted_on_failure(spark):
    with pytest.raises(RuntimeError), staged(
        spark, spark.range(5), "batch"
    ) as staged_df:
        files = get_input_files(staged_df)
        raise RuntimeError("stopped on purpose")
    assert files and not any(file.exists() for file in files)


def test_preexisting_directory_is_not_deleted(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(FileExistsError), Folder(spark, str(tmp_path)).created_briefly():
        pass
    assert (tmp_path / "kept").exists()
