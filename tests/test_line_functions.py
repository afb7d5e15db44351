"""Test native Spark expressions on known cases and fuzz them against Python's ``re``."""

import random
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from logmill.functions import headers, masks, paths, text
from logmill.operators.parsing import combine_datasets, drop_empty, parse_logs
from logmill.sources.tables import CORPUS_LINES
from tests.brute_force import text as plain
from tests.support import assert_same_rows, make_df, settings, values

# Synthetic fragments, concatenated at random to exercise regex edge cases.
FRAGMENTS = [
    *"0 1 12 123 4567 10.0.0.1 1.2.3 . : - _ / \\ [ ] < > <> <IP> <x ` ' \" , a x ms 0x ff".split(),
    *"deadbeef C:\\ port PORT INFO WARN WARNING ERROR [7]: abc: é ² ٣٤٥ 𝐀 🔧".split(),
    "00000001-0000-4000-8000-00000000000a",
    *[" ", " ", " ", "  ", "\t", "\xa0", "\u3000", "\x1f", "\x85", "\n", "\u0301"],
]
TIME_FRAGMENTS = [
    ["", "", " ", "\xa0", "["],
    "240102 690229 680229 241301 2024-1-2 2023-02-29 0000-01-01 Jan FEB feb Avr".split(),
    [" ", " ", "  ", "\t", "T", " 29 ", "\t 2 ", " 0 "],
    "030405 240000 3:4:5 03:04:05 23:59:60 24:00:00 03:04".split(),
    ["", "", ",1", ",123456", ",1234567", ".12", "7", "\n"],
    ["] x", " - x", ": x", "  x", " - [y] x", " x", ""],
]


def random_lines(count, seed):
    rng = random.Random(seed)
    fragment_lines = (
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 9))) for _ in range(count)
    )
    timestamp_lines = ("".join(map(rng.choice, TIME_FRAGMENTS)) for _ in range(count))
    return [*fragment_lines, *timestamp_lines]


def parse_lines(spark, lines, **options):
    lines_df = make_df(
        spark,
        [("a/b.log", *numbered_line) for numbered_line in enumerate(lines)],
        CORPUS_LINES.schema,
    )
    return parse_logs(lines_df, year=2024, **options)


def parsed_column(spark, lines, column):
    return [value for _, value in values(parse_lines(spark, lines), "line_no", column)]


def evaluate_expression(spark, texts, expression):
    result_df = make_df(spark, enumerate(texts), "n long, value string").withColumn(
        "result", expression
    )
    return [row.result for row in result_df.orderBy("n").collect()]


@pytest.mark.parametrize(
    ("column", "cases"),
    {
        "timestamp": {
            "240102 030405 INFO a.B: up": datetime(2024, 1, 2, 3, 4, 5),
            "990102 030405 INFO a.B: up": datetime(1999, 1, 2, 3, 4, 5),
            "2024-01-02 03:04:05,120 - INFO up": datetime(2024, 1, 2, 3, 4, 5, 120000),
            "Jan  2 03:04:05 - up": datetime(2024, 1, 2, 3, 4, 5),
            "Jan 12 03:04:05 cron[7]: up": None,
            "2024-01-02 03:04:05 - [main] up": None,
        },
        "level": {
            "ERROR while reading INFO block": "INFO",
            "WARNING low space": "WARNING",
            "error and ERRORS": None,
        },
        "component": {
            "Jan 12 03:04:05 cron[7]: up": "cron",
            "[2024-01-02T03:04:05.000] DISK: ok": "T03",
            "12 ok started": "started",
            "12 ok": None,
        },
        "template": {
            "from 10.0.0.1 PORT 22": "from <IP> port <NUM>",
            "peer /10.0.0.1:2181": "peer <PATH>:<NUM>",
            "open C:\\tmp\\a.txt now": "open <PATH> now",
            "12 123 12345678 0x1f": "12 <NUM> <HEX> <HEX>",
            "100ms 10000ms a1234": "100ms <NUM>0ms a1<NUM>",
            "id 00000001-0000-4000-8000-000000000002": "id <UUID>",
            " \t": "",
        },
    }.items(),
)
def test_parses_known_lines(spark, column, cases):
    assert parsed_column(spark, cases, column) == list(cases.values())


def test_parsing_matches_reference_on_random_lines(spark):
    lines = random_lines(30_000, seed=1)
    expected = [
        {
            "source_file": "a/b.log",
            "line_no": line_no,
            "dataset": "a",
            "timestamp": plain.header_time(line),
            "level": plain.normal_level(line),
            "component": plain.component(line),
            "message": line.strip(),
            "template": plain.baseline(line.strip()),
        }
        for line_no, line in enumerate(lines)
    ]
    assert_same_rows(
        parse_lines(spark, [*lines, "", None], normalize_levels=True), expected
    )


def test_very_long_lines_are_not_truncated(spark):
    lines = ["x" * 200_000 + " end: 10.0.0.1", "ab " * 60_000 + "end: 10.0.0.1"]
    assert parsed_column(spark, lines, "component") == ["end", "end"]
    assert all(
        template.endswith(": <IP>")
        for template in parsed_column(spark, lines, "template")
    )
    templates = ["<NUM> " * 50_000, "<NUM> " * 50_000 + "<x>"]
    assert evaluate_expression(
        spark, templates, masks.is_valid_template(col("value"))
    ) == [True, False]


def test_timestamps_do_not_depend_on_session_time_zone(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        hour = headers.truncate_to_hour(headers.parse_iso_timestamp(col("value")))
        timestamps = [
            "2024-03-10T02:30:00.1234",
            "2024-3-10T02:30:00",
            "2024-02-30 00:00:00",
        ]
        assert evaluate_expression(spark, timestamps, hour) == [
            datetime(2024, 3, 10, 2),
            None,
            None,
        ]


def test_folder_names_are_safe_and_distinct(spark):
    raw_names = ["guard", "a/b", "a_b", "a b", "", "é", "x" * 300, "x" * 301]
    safe_names = evaluate_expression(
        spark, raw_names, paths.safe_folder_name(col("value"))
    )
    assert safe_names[0] == "guard"
    assert len(set(safe_names)) == len(raw_names)
    assert all(
        name.isascii() and "/" not in name and 0 < len(name) < 200
        for name in safe_names
    )


def test_combine_keeps_duplicates_and_drop_empty_removes_blank_messages(spark):
    parsed = parse_lines(spark, ["up", " "])
    combined = combine_datasets(parsed, parsed)
    assert values(drop_empty(combined, "message"), "message") == ["up", "up"]
