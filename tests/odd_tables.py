"""Small edge-case tables. All lines, labels and corrupt files are synthetic test data.

Lines are generated from a small vocabulary so that templates and clusters overlap, rules depend
on the label memory, and labels learned in one batch affect the next.
"""

import json
import random
import string
from datetime import datetime

import pyarrow.parquet as pq

from logmill.sources import tables
from tests.brute_force.text import ALLOWED_TAGS
from tests.support import make_arrow_table

WORDS = (
    "up down link node disk fan pump gate Über 7 123 10.0.0.1 <*> <x> 'q' a% (b".split()
)
TIMESTAMPS = [
    "[2024-04-01T10:15:00.123]",
    "[2024-04-02 23:59:59]",
    "[2024-02-30T00:00:00]",
    "[boot]",
]
BLANKS = [None, "", " ", "\u3000\t", "[2024-04-01T10:15:00.123]", "'' `", "'"]
HEADERS = [
    "240401 101500 INFO a.B:",
    "2024-04-01 11:15:00,1 - WARNING",
    "Apr  1 10:15:00 -",
    "",
]
LABELS = ["red", " blue ", "green", "Red", "unknown", " unlabeled", "", None]
FILES = [
    "top.log",
    "a/x.log",
    "b/a/x.log",
    "b/é y+.log.gz",
    "b/x.LOG",
    "b/x.log.1",
    "c/blank.log",
]

RULES = [
    (-5, None, None, [("raw", ""), ("raw", None), None], ("never", None, None, None)),
    (0, "empty", None, None, ("never", None, None, None)),
    (3, "echo", None, [("auto_label", "GREEN")], ("loud", "high", "", " x, y,,x")),
    (4, "mute", None, [("auto_label", "blue")], ("unknown", None, "triage", None)),
    (
        7,
        "dup",
        None,
        [(None, "üBER LINK"), ("raw", "a% (b")],
        (" blue ", "", " ops ", None),
    ),
    (
        8,
        "dup",
        None,
        [("raw", "fan pump"), ("host", "h1")],
        ("green", "info", None, "t"),
    ),
    (9, "quiet", None, [("raw", "gate gate")], None),
    (
        10,
        "shadow",
        None,
        [("raw", "gate gate"), ("raw", "fan pump")],
        ("green", None, None, None),
    ),
    (11, "masked", None, [("model_template", "<ip> <num>")], ("red", None, None, None)),
    (
        12,
        "wide",
        None,
        [("cluster_template", "<*> <*> disk up")],
        ("Red", "high", "a/b", None),
    ),
    (
        13,
        "ids",
        None,
        [("cluster_id", "77"), ("upload_id", "1"), ("line_no", "1")],
        ("", "high"),
    ),
    (2**40, "boot", None, [("timestamp", "BOOT")], (None, "high", "", None)),
]
RULE_FILE = [
    "note",
    {
        "id": 1,
        "match_any": [{"contains": "UP "}, {"field": 2, "contains": "fan"}, 3],
        "set": [],
    },
    {
        "id": "b",
        "match_any": [{"contains": "disk"}],
        "set": {"final_label": "red", "tags": 1},
    },
    {"match_any": {"contains": "x"}},
    {
        "id": "b",
        "match_any": [{"field": "t5_template", "contains": "x"}, {"contains": ""}],
    },
]
CLUSTER_KEYS = ["2", "07", "+8", "-9", " 6", str(2**63)]
CONFIG = [
    ("b/rules.json", "rules", json.dumps(RULE_FILE)),
    ("c/rules.json", "rules", '{"id": "no array"}'),
    ("d/rules.json", "rules", '[{"id": "cut short"}'),
    ("e/rules.json", "rules", '[{"id": "x"}] trailing'),
    (
        "a/t.json",
        "template",
        '{"up": "old", "new": "a", "new": "b", "gone": "a", "gone": 1}',
    ),
    ("Z/t.json", "template", '{"new": "z", "": "", "é": "\\u00e9", "n": null}'),
    ("a/c.json", "cluster", json.dumps(dict.fromkeys(CLUSTER_KEYS, "c"))),
    (
        "a/m.json",
        "metadata",
        '{"red":{}, "m": {"severity": 1, "tags": "a", "tags": "b"}, "s": ""}',
    ),
    ("b/m.json", "metadata", None),
    ("other.json", "other", '{"a": "b"}'),
]


def make_edge_case_rows(seed):
    """Return a mapping from each table to its generated rows."""
    rng = random.Random(seed)

    def random_message():
        return " ".join(rng.choices(WORDS, k=rng.choice([1, 2, 2, 2, 3, 4])))

    def random_line():
        timestamp = rng.choice([*TIMESTAMPS, "", *(f"[{n}]" for n in range(12))])
        return (
            rng.choice(BLANKS)
            if rng.random() < 0.06
            else f"\xa0{timestamp}  {random_message()}\t"
        )

    def random_csv_bytes():
        records = (
            f'"{random_line() or ""}{rng.choice(["", "\n"])}",h{rng.randrange(30)}'
            for _ in range(30)
        )
        return "\r\n".join(["raw,host,auto_label", '"",h0,green', *records]).encode()

    def random_text_bytes():
        return "\n".join(random_line() or "" for _ in range(30)).encode() + b"\xff"

    def make_datetime(day):
        return datetime(2024, 4, day)

    corpus = [
        (
            name,
            3 * n + 1,
            rng.choice([*BLANKS, *[f"{rng.choice(HEADERS)} {random_message()}"] * 40]),
        )
        for name in FILES[:-1]
        for n in range(60)
    ]
    probe_lines = [f"probe {letter}" for letter in "abcdefghi" for _ in range(4)] + [
        "rare",
        " ",
    ]
    corpus += [("even/probe.log", n, text) for n, text in enumerate(probe_lines, 1)]
    corpus += [
        (FILES[-1], 5, " "),
        ("long/x.log", 9000, "word1234 " * 400),
        ("none/x.log", 1, None),
    ]

    modes = ["both", "ml", "rules", None, "other", "ml", "both"]
    uploads = [
        (
            10 * n,
            f"job {n}",
            rng.choice(["a.log", "", None]),
            modes[n % 7],
            make_datetime(n * 11 % 27 + 1),
        )
        for n in range(15)
    ]
    upload_lines = [
        (u, n, random_line())
        for u in (*range(10, 130, 10), 55)
        for n in range(1, 80, 2)
    ]
    upload_lines += [(130, n, text[::-1]) for n, text in enumerate(probe_lines, 1)]

    names = [
        "a.log",
        "b.CSV",
        "c.Txt",
        "d.csv",
        "sub/e.log",
        "f.csv",
        "a.log",
        "g.csv",
        "h.tmp",
    ]
    inbox = [
        (name, random_csv_bytes() if "csv" in name.lower() else random_text_bytes())
        for name in names
    ]
    inbox[2:2] = [
        ("gone.log", None),
        ("bad.csv", b'raw\n"x'),
        ("empty.log", b""),
        ("0.csv", b"raw"),
    ]
    inbox.append(("gone.log", b"back again"))
    inbox_files = [
        (7 * n, name, make_datetime(20 - n), content)
        for n, (name, content) in enumerate(inbox)
    ]

    subwords = [
        "<pad>",
        "</s>",
        "<unk>",
        *sorted(ALLOWED_TAGS),
        *string.ascii_lowercase,
        *"0127<>.",
    ]
    subwords += ["\u2581", "\u2581up", "\u2581do", "\u2581down", "ink", "12"]
    templates = [
        None,
        "",
        "<*> up <*>",
        "<*>  up <*>",
        "<*> <*> <*>",
        "link",
        "[1] fan fan fan",
    ]
    return {
        tables.CORPUS_LINES: corpus,
        tables.UPLOADS: uploads,
        tables.UPLOAD_LINES: rng.sample(upload_lines, len(upload_lines)),
        tables.INBOX_FILES: inbox_files + inbox_files[:3],
        tables.LABELLED_EXAMPLES: [
            (-n, random_line(), rng.choice(LABELS)) for n in range(400)
        ],
        tables.LABEL_RULES: [
            (*rule[:4], rule[4] and (*rule[4], None, None)[:4]) for rule in RULES
        ],
        tables.TEMPLATE_MEMORY: list(
            zip(["up", "down", "", "fan", "7", "q", "link"], LABELS)
        ),
        tables.CLUSTER_MEMORY: [
            (-1, "red"),
            (2, "red"),
            (6, ""),
            (15, "unlabeled"),
            (30, "green"),
        ],
        tables.LABEL_METADATA: [
            ("red", "high", None, ""),
            ("unknown", "high"),
            (" blue ", "x", "y"),
        ],
        tables.SAVED_CLUSTERS: [
            (3 * n, text, [None, 0, 5][n % 3]) for n, text in enumerate(templates)
        ],
        tables.CONFIG_FILES: CONFIG,
        tables.SUBWORD_VOCAB: [
            (2**33 + n, subword) for n, subword in enumerate(subwords)
        ],
    }


def write_tables(output_dir, rows_by_table):
    """Write each table's rows as a Parquet file in ``output_dir``."""
    for table, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(rows, table.schema), table.path(output_dir))
    return str(output_dir)
