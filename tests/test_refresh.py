"""Tests that the full refresh validates its inputs and resumes after an interruption."""

import shutil
from pathlib import Path

import pytest

from pickwise.jobs.refresh import DATASETS, RefreshJob
from pickwise.sources.tables import SchemaMismatch
from tests.support.builders import at_minute, append_rows
from tests.support.compare import collect_as_dict, stated


class SimulatedInterruption(Exception):
    pass


class SpyRefresh(RefreshJob):
    """Records the datasets it builds and can simulate an interruption partway through a write."""

    def __init__(self, *args, stop_at=None):
        super().__init__(*args)
        self.built = []
        self._stop_at = stop_at

    def build(self, dataset):
        self.built.append(dataset)
        if self._stop_at in (dataset, "every dataset"):
            output_dir = Path(self.path(dataset))
            output_dir.mkdir(parents=True, exist_ok=True)
            # Simulate the truncated part file that a killed writer leaves behind.
            (output_dir / "part-torn").write_text('{"request_id": ')
            raise SimulatedInterruption
        super().build(dataset)


def test_resume_skips_completed_datasets_and_rebuilds_partial_output(
    spark, season, tmp_path
):
    with pytest.raises(SimulatedInterruption):
        SpyRefresh(spark, season, str(tmp_path), stop_at="recommendations").run()

    resumed_job = SpyRefresh(spark, season, str(tmp_path))
    expected = dict(stated("refresh_all", season).to_numpy())
    assert collect_as_dict(resumed_job.run(), "dataset", "records") == expected
    assert resumed_job.built == ["recommendations", "reports"]

    rerun_job = SpyRefresh(spark, season, str(tmp_path))
    assert collect_as_dict(rerun_job.run(), "dataset", "records") == expected
    assert sorted(rerun_job.built) == sorted(DATASETS)


def test_interrupted_run_restarts_when_inputs_change(spark, empty_tables, tmp_path):
    data_dir = shutil.copytree(empty_tables, tmp_path / "data")
    with pytest.raises(SimulatedInterruption):
        SpyRefresh(spark, str(data_dir), f"{tmp_path}/out", stop_at="history").run()
    append_rows(data_dir, "lookups", [(1, at_minute(0), "Ana#EU")])
    restarted_job = SpyRefresh(
        spark, str(data_dir), f"{tmp_path}/out", stop_at="every dataset"
    )
    with pytest.raises(SimulatedInterruption):
        restarted_job.run()
    assert "meta" in restarted_job.built


def test_writes_no_output_when_schema_validation_fails(spark, tmp_path):
    with pytest.raises(SchemaMismatch):
        RefreshJob(spark, str(tmp_path), f"{tmp_path}/out").run()
    assert not (tmp_path / "out").exists()
