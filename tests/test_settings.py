"""Tests that settings are validated on load and applied to every stage of a job."""

import re
import tomllib
from pathlib import Path

import pytest

from pickwise.cli import main
from pickwise.jobs.ranking import RankingPipeline
from pickwise.jobs.refresh import RefreshJob
from pickwise.rules import Weights
from pickwise.settings import DEFAULTS, Settings
from pickwise.sources import schemas
from tests.support.builders import champion, make_df
from tests.support.compare import rows

CUSTOM_SETTINGS_TOML = """
history_length = 5
min_games = 3
favorite_roles = 1
recommendations = 4
asset_base_url = "https://images.example"

[weights]
similarity = 0
popularity = 0
difficulty_fit = 0
"""


@pytest.fixture
def settings_file(tmp_path):
    def write_settings(text):
        (tmp_path / "settings.toml").write_text(text, encoding="utf-8")
        return str(tmp_path / "settings.toml")

    return write_settings


def test_omitted_settings_use_defaults(settings_file):
    assert Settings.load(settings_file("")) == DEFAULTS
    assert Settings.load(settings_file(CUSTOM_SETTINGS_TOML)).weights == Weights(
        0, 0.4, 0, 0
    )


def test_readme_lists_every_setting_with_its_default(settings_file):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (readme_toml,) = re.findall(r"```toml\n(.*?)```", readme, re.DOTALL)
    assert Settings.load(settings_file(readme_toml)) == DEFAULTS
    assert tomllib.loads(readme_toml).keys() == vars(DEFAULTS).keys()


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("history = 5", "Unknown settings: history"),
        ("weights.luck = 1", "Unknown settings: luck"),
        ("weights = 1", "must be a table"),
        ("weights.win_rate = nan", "finite"),
        ("history_length = 0", "at least 1"),
        ("min_games = '100'", "of type int"),
        ("recommendations = true", "of type int"),
    ],
)
def test_cli_fails_fast_on_invalid_settings(settings_file, capsys, text, complaint):
    with pytest.raises(SystemExit):
        main(["refresh", "data", "output", "--settings", settings_file(text)])
    assert complaint in capsys.readouterr().err


def test_refresh_applies_settings_to_every_stage(
    spark, season, settings_file, tmp_path
):
    main(
        [
            "refresh",
            season,
            f"{tmp_path}/out",
            "--settings",
            settings_file(CUSTOM_SETTINGS_TOML),
        ]
    )
    job = RefreshJob(spark, season, f"{tmp_path}/out")
    assert max(rows(job.read("history").groupBy("player_id").count(), "count")) == (5,)
    assert min(rows(job.read("meta"), "games")) == (4,)
    reports = job.read("reports").collect()
    recommendations = [rec for report in reports for rec in report.recommendations]
    assert {len(report.roles) for report in reports} == {1}
    assert max(len(report.recommendations) for report in reports) == 4
    assert all(
        rec.score == pytest.approx(0.4 * rec.win_rate, abs=1e-3)
        for rec in recommendations
    )
    assert {rec.icon.split("/")[2] for rec in recommendations if rec.icon} == {
        "images.example"
    }


def test_normalize_names_merges_spelling_variants_in_meta(spark):
    meta_df = make_df(
        spark,
        schemas.META,
        [("StarDrake", "TOP", 0.25, 400), ("stardrake", "TOP", 1.0, 200)],
    )
    pipeline = RankingPipeline(
        make_df(spark, "champions", [champion("Star Drake")]),
        Settings(normalize_names=True),
    )
    assert rows(pipeline.offers(meta_df), "champion", "win_rate", "games") == [
        ("Star Drake", 0.5, 600)
    ]
