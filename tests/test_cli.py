"""The commands, chained as an operator would run them."""

import json
import re
import shutil
from pathlib import Path

import pytest

from pickwise.cli import main
from pickwise.jobs.stores import HistoryStore, MatchStore, MetaStore, ServingTable
from pickwise.models.score_weights import load_weights
from pickwise.plans.index import load_sql
from pickwise.sources import files
from pickwise.streaming.dump import LiveMeta
from tests.support.builders import (
    at_minute,
    champion,
    append_rows,
    make_line,
    match,
    make_pick,
)
from tests.support.compare import assert_same_table, rows, run_sql, stated


def test_the_builds_lead_from_raw_tables_to_one_players_report(spark, season, tmp_path):
    meta, assets, catalog, best = (
        f"{tmp_path}/{name}" for name in ("meta", "assets", "catalog", "best")
    )
    files.write_csv(spark.read.parquet(f"{season}/champions.parquet"), catalog)
    main(["meta", f"{season}/match_lines.parquet", meta])
    main(["assets", season, assets, "--base-url", "https://images.example"])
    main(["history", season, str(tmp_path)])
    main(
        [
            "recommend",
            f"{tmp_path}/history",
            catalog,
            meta,
            best,
            "--distinct-champions",
        ]
    )
    main(["report", season, meta, assets, str(tmp_path), "--handle", "Name20#EU"])

    expected = run_sql(load_sql("recommend_distinct_champions"), season)
    assert_same_table(spark.read.parquet(best).toArrow(), expected)
    (report,) = files.read_reports(spark, f"{tmp_path}/reports").collect()
    ranked = stated("recommend", season).query("player_id == 'p20'").sort_values("rank")
    assert [shown.champion for shown in report.recommendations] == ranked[
        "champion"
    ].tolist()
    assert any(
        (shown.icon or "").startswith("https://images.example/")
        for shown in report.recommendations
    )


def test_a_catalog_from_json_files_serves_histories_of_one_file_per_player(
    spark, tmp_path
):
    features = {"attack": 5, "defense": 5, "magic": 5, "difficulty": 5}
    entries = {
        name: {"name": name, "tags": ["Scout"], "info": features}
        for name in ("Archer", "Witch")
    }
    dump = [
        make_line(0, match("m", at_minute(0), [make_pick(champion=name)]))[-1]
        for name in entries
    ]
    header = ";".join(f"column {number}" for number in range(12))
    written = {
        "versions.json": '["9.1", "10.1"]',
        "lanes.json": '{"Top": ["Archer"], "Mid": ["Archer"]}',
        "docs/version=9.1/champions.json": json.dumps({"data": entries}, indent=2),
        "dump.jsonl": "\n".join(dump),
        "players/Ana #EU+1.csv": f"{header}\r\nAna;Archer;TOP;1;2;0;3;5.0;9;9;9;1\r\n",
        "players/Bo.csv": f"{header}\r\nBo;Witch;;0;0;1;0;0.0;9;9;9;1\r\nBo;Witch;TOP;0;0;1;0;0.0;9;9;9;1",
    }
    for name, text in written.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    catalog, meta, best = (f"{tmp_path}/{name}" for name in ("catalog", "meta", "best"))
    sources = {"versions": "versions.json", "lanes": "lanes.json", "documents": "docs"}
    main(
        [
            "catalog",
            "unused",
            catalog,
            *[f"--{flag}={tmp_path}/{name}" for flag, name in sources.items()],
        ]
    )
    main(["meta", f"{tmp_path}/dump.jsonl", meta, "--min-games", "0"])
    main(["recommend", f"{tmp_path}/players", catalog, meta, best, "--player-files"])

    lanes = rows(files.read_catalog_csv(spark, catalog), "champion", "lane")
    assert lanes == [("Archer", "Top"), ("Witch", "Other")]
    advised = rows(files.read_recommendations(spark, best), "player_id", "champion")
    assert advised == [("Ana #EU+1", "Witch"), ("Bo", "Archer")]


def test_raw_documents_and_downloaded_files_lead_to_the_nested_report(spark, tmp_path):
    def fetched(number: int, seated: dict) -> str:
        seated["shownName"] = seated.pop("gameName")
        info = {"clock": {"start": number}, "participants": [seated]}
        return json.dumps({"id": f"m{number}", "info": info}, indent=1)

    entry = {"id": "Witch", "name": "The Witch"}
    written = {
        "fetched/1.json": fetched(1, make_pick()),
        "fetched/2.json": fetched(2, make_pick(kills=4)),
        "fetched/3.json": '{"status": 404}',
        "dump.jsonl": make_line(
            0, match("m", at_minute(0), [make_pick(champion="Witch")])
        )[-1],
        "catalog.csv": "name;lane;tags;difficulty;attack;defense;magic\nArcher;Top;A;5;5;5;5\nWitch;Top;A,B;5;5;5;6",
        "download.json": json.dumps({"data": {"Witch": entry}}, indent=2),
        "settings.toml": '[document_fields]\nname = "shownName"\nmatch_id = "id"\nstarted = "info.clock.start"',
    }
    (tmp_path / "fetched").mkdir()
    for name, text in written.items():
        (tmp_path / name).write_text(text)
    append_rows(tmp_path / "data", "accounts", [("ana", "Ana", "EU", at_minute(0))])
    for command in (
        "import-matches @fetched @data --whole-files --settings @settings.toml",
        "history @data @published",
        "meta @dump.jsonl @meta --min-games 0",
        "assets unused @assets --documents @download.json --version 1.2 --base-url https://images.example",
        "report @data @meta @assets @out --handle Ana#EU --history-csv @published/history --catalog-csv @catalog.csv",
    ):
        main([word.replace("@", f"{tmp_path}/") for word in command.split()])

    assert rows(
        spark.read.parquet(f"{tmp_path}/data/rejected_documents.parquet"), "collector"
    ) == [("3.json",)]
    (report,) = files.read_reports(spark, f"{tmp_path}/out/reports").collect()
    assert (report.name, report.roles, report.profile) == (
        "Ana",
        ["TOP"],
        (5, 5, 5, 5, 2.5, 1, 1),
    )
    (shown,) = report.recommendations
    assert shown[:-1] == (
        "Witch",
        1,
        1,
        0.7693,
        "A,B",
        5,
        "https://images.example/1.2/img/champion/Witch.png",
    )


def test_a_repaired_match_reaches_the_stored_history_and_the_report_from_the_stores(
    spark, tmp_path
):
    played = match("m", at_minute(0), [make_pick(kills=7), make_pick("bo", "Witch")])
    append_rows(tmp_path / "data", "matches", [("m", at_minute(0), None)])
    append_rows(tmp_path / "data", "match_index", [("ana", "m", at_minute(0))])
    append_rows(
        tmp_path / "data",
        "accounts",
        [("bo", "Ana", "EU", at_minute(0)), ("ana", "Ana", "EU", at_minute(1))],
    )
    append_rows(
        tmp_path / "serving", "champions", [champion("Archer"), champion("Witch")]
    )
    (tmp_path / "dump.jsonl").write_text(make_line(0, played)[-1])
    (tmp_path / "assets.json").write_text("{}")
    (tmp_path / "settings.toml").write_text(
        f'match_store = "{tmp_path}/stores/matches"'
    )
    for command in (
        "load-matches @data @stores/matches fetched",
        "merge-dump @dump.jsonl @stores/matches dump",
        "update-history @data @stores/history all --settings @settings.toml",
        "update-accounts @data @stores/accounts all",
        "meta @dump.jsonl @meta --min-games 0",
        "report @serving @meta @assets.json @known --handle Ana#EU --stores @stores",
        "report @serving @meta @assets.json @unknown --handle Nobody#EU --stores @stores",
    ):
        main([word.replace("@", f"{tmp_path}/") for word in command.split()])

    (report,) = files.read_reports(spark, f"{tmp_path}/known/reports").collect()
    assert (report.profile.kills, report.recommendations[0].champion) == (7, "Witch")
    rejected = files.read_rejected_requests(
        spark, f"{tmp_path}/unknown/rejected_requests"
    )
    assert rows(rejected, "reason") == [("unknown_account",)]


def test_the_meta_takes_each_raw_file_of_a_growing_dump_once(spark, tmp_path):
    (tmp_path / "dump").mkdir()
    for name in ("b.jsonl", "a.jsonl"):
        (tmp_path / "dump" / name).write_text(
            make_line(0, match("m", at_minute(0), [make_pick()] * 60))[-1]
        )
        main(["update-meta", f"{tmp_path}/dump", f"{tmp_path}/store"])
    assert rows(MetaStore(spark, f"{tmp_path}/store").read_published(), "games") == [
        (120,)
    ]


def test_a_trained_model_outlasts_its_command(spark, season, tmp_path):
    main(
        [
            "train",
            "score-weights",
            season,
            str(tmp_path),
            "--before",
            "2025-06-01T02:00+02:00",
        ]
    )
    assert load_weights(spark, f"{tmp_path}/model").similarity > 0
    examples = rows(spark.read.parquet(f"{tmp_path}/results"), "examples")
    assert set(examples) == {(len(stated("early_candidates", season)),)}


def test_the_check_stores_one_finding_per_violation(spark, season, tmp_path):
    main(["check", season, str(tmp_path)])
    violations = stated("match_quality_report", season)["violations"].sum()
    assert spark.read.parquet(str(tmp_path)).count() == violations


def test_the_update_commands_fill_their_stores(spark, season, tmp_path):
    dump = f"{season}/match_lines.parquet"
    main(["update-meta", dump, f"{tmp_path}/meta"])
    main(["load-matches", season, f"{tmp_path}/matches", "fetched"])
    main(["merge-dump", dump, f"{tmp_path}/matches", "dump"])
    main(["update-accounts", season, f"{tmp_path}/accounts", "all"])
    main(["update-history", season, f"{tmp_path}/history", "all"])
    main(["update-recommendations", season, f"{tmp_path}/serving", "all"])
    stored = {
        "recommend": ServingTable(spark, f"{tmp_path}/serving").read(),
        "meta_incremental": MetaStore(spark, f"{tmp_path}/meta").read_published(),
        "merge_dump_into_store": MatchStore(spark, f"{tmp_path}/matches").read(),
        "upsert_accounts": spark.read.parquet(f"{tmp_path}/accounts/open_accounts"),
        "build_history": HistoryStore(spark, f"{tmp_path}/history").read(),
    }
    for name, table in stored.items():
        assert table.count() == len(stated(name, season))


def test_a_stream_picks_up_the_files_that_landed_since_its_last_run(
    spark, season, tmp_path
):
    data = shutil.copytree(season, tmp_path / "data")
    main(["stream", "meta", str(data), f"{tmp_path}/live"])
    append_rows(
        data,
        "match_lines",
        [make_line(-1, match("m", at_minute(0), [make_pick()] * 101))],
    )
    main(["stream", "meta", str(data), f"{tmp_path}/live"])
    live = LiveMeta(spark, f"{tmp_path}/live").read()
    assert_same_table(live.toArrow(), run_sql(load_sql("build_meta"), str(data)))
    assert ("Archer", "TOP", 1, 101) in rows(live)


def test_the_example_in_the_readme_runs(spark, season, tmp_path, capsys, monkeypatch):
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    (example,) = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
    monkeypatch.setattr("pickwise.session.build_session", lambda: spark)
    exec(example.replace("DATA", season).replace("OUT", str(tmp_path)), {})
    assert "only showing top 20 rows" in capsys.readouterr().out


def test_named_queries_are_listed_and_run(spark, season, tmp_path, capsys):
    main(["list"])
    assert "tier_list" in capsys.readouterr().out
    main(["query", "tier_list", season, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).count() == len(stated("tier_list", season))
    with pytest.raises(SystemExit, match="Unknown name"):
        main(["query", "nothing", season])
