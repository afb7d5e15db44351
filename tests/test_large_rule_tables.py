"""Test rule tables too large to inline in the query plan against brute-force substring search."""

import random

from pyspark.sql import DataFrameWriter

from logmill.operators.rules import Fields, RuleSet, apply_rules
from tests.support import make_df, make_rules_df, values


def test_matches_substrings_of_any_length_at_any_position(spark):
    rng = random.Random(0)

    def random_text(max_length):
        return "".join(rng.choices("aaabÉ\U0001f600", k=rng.randint(1, max_length)))

    lines = [None, "", *(random_text(40) for _ in range(300))]
    substrings = [random_text(14) for _ in range(300)] + lines[2:20]
    rules = RuleSet(
        make_rules_df(spark, *((substring, "x") for substring in substrings)), 0, 12_000
    )
    lines_df = make_df(spark, enumerate(lines), "n long, raw string")
    assert values(
        rules.match_all(lines_df, Fields.of_line(lines_df)), "n", "rule_priorities"
    ) == [
        (
            n,
            [
                priority
                for priority, substring in enumerate(substrings)
                if substring in (line or "")
            ],
        )
        for n, line in enumerate(lines)
    ]


def test_twenty_thousand_rules_match_without_python_udfs(spark, monkeypatch, capsys):
    def explain_and_get_writer(df):
        df.explain()
        return DataFrameWriter(df)

    rules = RuleSet(
        make_rules_df(
            spark, *((f"failed with code {n};", str(n)) for n in range(20_000))
        )
    )
    lines_df = spark.range(40_000).selectExpr(
        "id", "printf('job FAILED with code %d;', id) AS raw"
    )
    monkeypatch.setattr(type(lines_df), "write", property(explain_and_get_writer))
    labelled_df = apply_rules(lines_df, rules)
    assert (
        labelled_df.filter(
            "final_label = if(id < 20000, string(id), 'unknown')"
        ).count()
        == 40_000
    )
    labelled_df.explain()
    plans = capsys.readouterr().out
    assert "BroadcastHashJoin [gram" in plans
    assert not any(
        operator in plans for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_large_rule_table_supports_streaming_input(spark, tmp_path):
    rules = RuleSet(make_rules_df(spark, *((f"code {n};", str(n)) for n in range(500))))
    (tmp_path / "a.log").write_text("code 499; CODE 7;\ncode 500;\n")
    labelled_df = apply_rules(spark.readStream.text(str(tmp_path)).toDF("raw"), rules)
    writer = (
        labelled_df.writeStream.format("memory")
        .queryName("ruled")
        .trigger(availableNow=True)
    )
    writer.start().awaitTermination()
    assert values(spark.table("ruled"), "final_label") == ["7", "unknown"]
