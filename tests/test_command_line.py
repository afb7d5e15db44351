"""The jobs from end to end, through the command line and real files."""

import csv
import gzip
import json

import pytest

from logmill.cli import main
from logmill.plans.labelling import WrongPredictorError
from logmill.sources.tables import SUBWORD_VOCAB
from tests.brute_force import text
from tests.brute_force.results import expected_rows
from tests.brute_force.tables import load
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments):
    main(list(map(str, arguments)))


def read_csv_rows(folder, *columns):
    rows = []
    for part in folder.glob("**/*.csv"):
        with part.open(newline="", encoding="utf-8") as content:
            rows += [
                tuple(row[name] for name in columns) for row in csv.DictReader(content)
            ]
    return sorted(rows)


def read_json_rows(folder, *columns):
    lines = (
        line
        for part in folder.glob("*.json")
        for line in part.read_bytes().splitlines()
    )
    return sorted(tuple(json.loads(line)[name] for name in columns) for line in lines)


@pytest.fixture
def logs(tmp_path):
    (tmp_path / "logs" / "web").mkdir(parents=True)
    probes = [f"probe {letter}" for letter in "abcdefghij" for _ in range(3)]
    (tmp_path / "logs" / "main.log").write_text("\n".join([*probes, "NULL"]))
    (tmp_path / "logs" / "web" / "main.log").write_text(
        "\nJan 2 03:04:05 - WARNING took 1234\n"
    )
    (tmp_path / "logs" / "web" / "old.log.gz").write_bytes(gzip.compress(b"probe k\n"))
    return tmp_path / "logs"


def test_preprocess_and_report(logs, tmp_path):
    parsed = tmp_path / "parsed"
    reports = tmp_path / "reports"
    run("preprocess", logs, parsed, "--year", 1999)
    run("report", parsed, reports)

    columns = ("source_file", "line_no", "dataset", "timestamp", "level")
    combined = read_csv_rows(parsed / "ALL_combined", *columns)
    assert combined[-1] == (
        "web/main.log",
        "2",
        "main",
        "1999-01-02T03:04:05.000000",
        "WARNING",
    )
    assert read_csv_rows(parsed / "files", *columns) == combined
    assert (
        len(list(parsed.glob("files/name=*")))
        == len(list(reports.glob("top_*/name=*")))
        == 2
    )
    summary = read_csv_rows(
        reports / "summary_metrics", "source_file", "num_lines", "template_density"
    )
    assert summary == [("main.log", "31", "0.3548"), ("web/main.log", "1", "1.0")]
    assert [folder.name for folder in reports.glob("anomalies/name=*")] == [
        "name=main.log"
    ]
    assert read_csv_rows(reports / "anomalies", "template") == [("NULL",)]


def test_train_export_evaluate_and_score(logs, tmp_path, odd_dir, capsys):
    work = tmp_path / "work"
    new = tmp_path / "new"
    scores = tmp_path / "scores"
    new.mkdir()
    (new / "a.log").write_text("probe z\ncore is too hot\ncore is too hot\n")
    run("train", logs, work)
    run("export-pairs", work)
    run("finetune", work, SUBWORD_VOCAB.path(odd_dir))
    run("label", new, tmp_path / "store", "--predictor", work / "tagger")
    with pytest.raises(WrongPredictorError, match="predictor tagger-"):
        run("label", new, tmp_path / "store")
    run("migrate", tmp_path / "store", "signature", "--predictor", work / "tagger")
    run("evaluate", work)
    run("score", new, work, scores)

    catalog = read_json_rows(work / "model/catalog", "cluster_id", "template", "size")
    assert catalog[0] == (1, "probe <*>", 31)
    for stage in ("templated", "clustered"):
        columns = ("source_file", "raw", "template")
        assert read_csv_rows(work / stage / "csv", *columns) == read_json_rows(
            work / stage / "jsonl", *columns
        )
    pairs, train, val = (
        read_csv_rows(work / "training" / n, "message")
        for n in ("pairs", "train", "val")
    )
    assert (
        pairs
        == sorted(train + val)
        == read_json_rows(work / "training/candidates", "message")
    )
    assert ("NULL",) in pairs
    assert len(list(work.glob("tagger/epoch-*"))) == 3
    assert "76.9231" in capsys.readouterr().out
    verdicts = read_csv_rows(scores, "line_no", "cluster_id")
    assert verdicts == [("1", "T00000001"), ("2", "T-1"), ("3", "T-1")]


def test_scoring_uses_the_predictor_that_training_named(logs, tmp_path, monkeypatch):
    def shouting():
        return lambda messages: [message.upper() for message in messages]

    monkeypatch.setattr(text, "shouting", shouting, raising=False)
    run("train", logs, tmp_path / "work", "--predictor", f"{text.__name__}:shouting")
    run("score", logs / "web", tmp_path / "work", tmp_path / "scores")
    assert ("PROBE K", "false") in read_csv_rows(
        tmp_path / "scores", "model_template", "is_novel"
    )


def test_a_ready_made_query(spark, odd_dir, tmp_path):
    run("query", "template_reports.top_templates", odd_dir, tmp_path / "top")
    written = spark.read.parquet(str(tmp_path / "top"))
    assert_same_rows(written, expected_rows("top_templates", odd_dir))


def test_set_up_a_store_and_label_files(tmp_path, capsys):
    documents = {
        "rules.json": [
            {"match_any": [{"contains": "disk"}], "set": {"final_label": "disk"}}
        ],
        "catalog.json": {
            "clusters": [{"cluster_id": 8, "template": "node <*> up", "size": 2}]
        },
        "clusters.json": {"8": "node"},
        "metadata.json": {"node": {"owner_team": "fleet"}},
    }
    for name, document in documents.items():
        (tmp_path / name).write_text(json.dumps(document))
    (tmp_path / "examples.csv").write_text("raw,final_label\n[1] took 100,slow\n")
    for folder, content in {
        "first": "DISK full\nnode 7 up\n",
        "second": "[2] took 999\n",
    }.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "same name.log").write_text(content)

    store = tmp_path / "store"
    run("load-rules", tmp_path / "rules.json", store)
    run("load-rules", tmp_path / "absent.json", store)
    run("load-catalog", tmp_path / "catalog.json", store)
    run("import-memory", "cluster", tmp_path / "clusters.json", store)
    run("import-memory", "metadata", tmp_path / "metadata.json", store)
    run("bootstrap", tmp_path / "examples.csv", store)
    run("label", tmp_path / "first", store)
    run("watch", tmp_path / "second", store)
    run("status", store)
    run("export-master", store, tmp_path / "export")
    run("restore", tmp_path / "export", tmp_path / "copy")
    run("result", tmp_path / "copy", tmp_path / "copied")
    run("result", store, tmp_path / "all")
    run("result", store, tmp_path / "early", "--as-of", 1)

    assert "same name.log" in capsys.readouterr().out
    labelled = read_csv_rows(
        tmp_path / "all", "final_label", "owner_team", "cluster_id"
    )
    assert labelled == [
        ("disk", "unknown", "9"),
        ("node", "fleet", "8"),
        ("slow", "unknown", "10"),
    ]
    assert (
        read_csv_rows(tmp_path / "copied", "final_label", "owner_team", "cluster_id")
        == labelled
    )
    assert read_csv_rows(tmp_path / "early", "final_label") == [("disk",), ("node",)]
    with pytest.raises(ValueError, match="already has a cluster catalog"):
        run("load-catalog", tmp_path / "catalog.json", store)

    (tmp_path / "better.csv").write_text("raw,final_label\ntook 100,late\n")
    run("correct", tmp_path / "better.csv", store)
    run("export-bundle", store, tmp_path / "bundle")
    run("load-bundle", tmp_path / "bundle", tmp_path / "other")
    run("draft-rules", tmp_path / "other", tmp_path / "drafts")
    in_force, draft = json.loads(
        (tmp_path / "drafts" / "label_rules.json").read_text()
    )[::2]
    assert in_force["set"] == {"final_label": "disk"}
    assert draft["match_any"] == [{"field": "raw", "contains": "node 7 up"}]
    assert "|took  " in capsys.readouterr().out
