"""Tests for catalog documents, lane assignment and assets."""

import json
import logging

from pickwise.jobs import builds
from pickwise.operators import catalog
from pickwise.sources import files
from tests.support.builders import make_df
from tests.support.compare import collect_as_dict, rows

CATALOG_ENTRIES = {
    "Witch": {
        "id": "Witch",
        "name": "Old name",
        "tags": ["Caster", "Scout"],
        "info": {"attack": 0},
    },
    "Archer": {"id": "Archer", "name": "", "tags": []},
    "WitchAgain": {"id": "Witch", "name": "Sorcière"},
    "Golem": {"id": "Golem", "name": "Archer", "info": {"attack": "n/a", "magic": 4}},
    "Stray": 5,
}
CATALOG_DOCS = [
    ("15.10.1", json.dumps({"data": CATALOG_ENTRIES}, indent=2)),
    ("15.9.1", '{"data": {"Older": {}}}'),
]


def test_catalog_uses_first_listed_version_and_first_matching_lane(
    spark, tmp_path, caplog
):
    versions_df = make_df(spark, "catalog_versions", [(0, "15.10.1"), (1, "15.9.1")])
    rules_df = make_df(
        spark,
        "lane_rules",
        [(2, "Mid", "Archer"), (1, "Top", "Archer"), (1, "Top", "Archer")],
    )
    with caplog.at_level(logging.INFO, "pickwise"):
        catalog_df = builds.publish_catalog(
            versions_df,
            make_df(spark, "catalog_docs", CATALOG_DOCS),
            rules_df,
            f"{tmp_path}/a",
        )
    assert rows(catalog_df, "champion", "lane", "tags", "attack", "magic") == [
        (None, "Other", None, None, None),
        ("", "Other", "", None, None),
        ("Archer", "Top", None, None, 4),
        ("Old name", "Other", "Caster,Scout", 0, None),
        ("Sorcière", "Other", None, None, None),
    ]
    assert "5 champions; 4 have no lane" in caplog.text


def test_asset_file_keeps_first_seen_order_latest_name_and_non_ascii_text(
    spark, tmp_path
):
    builds.publish_assets(make_df(spark, "catalog_docs", CATALOG_DOCS), str(tmp_path))
    (assets_json,) = [
        path.read_text(encoding="utf-8") for path in tmp_path.glob("part-*")
    ]
    assert list(json.loads(assets_json)) == ["Witch", "Archer", "Golem"]
    assert json.loads(assets_json)["Witch"] == {
        "id": "Witch",
        "name": "Sorcière",
        "splash": "https://assets.example/cdn/img/champion/splash/Witch_0.jpg",
        "icon": "https://assets.example/cdn/15.10.1/img/champion/Witch.png",
    }
    assert "Sorcière" in assets_json and "\n  " in assets_json


def test_later_name_overrides_earlier_id_in_alias_index(spark, tmp_path):
    aliases_df = catalog.build_alias_index(
        builds.publish_assets(
            make_df(spark, "catalog_docs", CATALOG_DOCS), str(tmp_path)
        )
    )
    expected = {
        "Witch": "Witch",
        "Sorcière": "Witch",
        "Golem": "Golem",
        "Archer": "Golem",
    }
    assert collect_as_dict(aliases_df, "alias", "id") == expected


def test_reads_whole_catalog_documents_partitioned_by_version(spark, tmp_path):
    for version, text in [*CATALOG_DOCS, ("15.10", "{}")]:
        (tmp_path / f"version={version}").mkdir()
        (tmp_path / f"version={version}" / "champions.json").write_text(text)
    assert rows(files.read_catalog_documents(spark, str(tmp_path))) == [
        ("15.10", "{}"),
        *CATALOG_DOCS,
    ]
