"""Load Parquet tables as lists of rows and cache intermediate results shared across tests."""

from collections import defaultdict
from functools import cache, cached_property
from operator import itemgetter

import pyarrow.parquet as pq

from tests.brute_force import labels, text
from tests.brute_force.drain import Drain


def group_by(rows, *key_columns):
    """Group ``rows`` by ``key_columns`` and return (key dict, group rows) pairs."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return [
        (dict(zip(key_columns, key, strict=True)), group)
        for key, group in groups.items()
    ]


def distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def strip_and_drop_blank(rows, column):
    return [
        row | {column: row[column].strip()}
        for row in rows
        if (row[column] or "").strip()
    ]


class Tables:
    def __init__(self, data_dir):
        def read(name, *sort_by):
            return sorted(
                pq.read_table(f"{data_dir}/{name}.parquet").to_pylist(),
                key=itemgetter(*sort_by),
            )

        self.corpus_lines = read("corpus_lines", "source_file", "line_no")
        self.uploads = read("uploads", "upload_id")
        self.lines = strip_and_drop_blank(
            read("upload_lines", "upload_id", "line_no"), "raw"
        )
        self.inbox = list(
            {row["file_id"]: row for row in read("inbox_files", "file_id")}.values()
        )
        self.examples = strip_and_drop_blank(
            read("labelled_examples", "example_id"), "raw"
        )
        self.template_memory = read("template_memory", "model_template")
        self.cluster_memory = read("cluster_memory", "cluster_id")
        self.label_metadata = read("label_metadata", "label")
        self.label_rules = read("label_rules", "priority")
        self.saved_clusters = read("saved_clusters", "cluster_id")
        self.catalog = [
            (row["cluster_id"], row["cluster_template"]) for row in self.saved_clusters
        ]
        self.config_files = read("config_files", "file_name")
        self.vocabulary = {
            row["piece"]: row["token_id"] for row in read("subword_vocab", "token_id")
        }

    @cached_property
    def parsed(self):
        return [
            row
            | {
                "dataset": ["", *row["source_file"].split("/")][-2],
                "timestamp": text.header_time(line),
                "written_level": text.level(line),
                "level": text.normal_level(line),
                "component": text.component(line),
                "message": line.strip(),
                "template": text.baseline(line.strip()),
            }
            for row in self.corpus_lines
            if (line := row["line"])
        ]

    @cached_property
    def training_corpus(self):
        return [
            row
            for row in self.parsed
            if row["source_file"].endswith((".log", ".log.gz"))
        ]

    @cached_property
    def pairs(self):
        return [
            row
            | {
                "baseline": row["template"],
                "light_template": text.to_light_template(message),
                "repaired": text.repaired(text.to_light_template(message)),
                "template": text.to_weak_template(message),
            }
            for row in self.parsed
            if (message := row["message"])
        ]

    @cached_property
    def templated(self):
        return [
            row
            | {
                "level": row["level"] or "",
                "source": row["component"] or "ALL_combined",
                "baseline_template": row["template"],
                "template": text.to_weak_template(row["message"]).strip(),
                "raw": row["message"],
            }
            for row in self.training_corpus
            if row["message"]
        ]

    @cached_property
    def clustered(self):
        assigned = Drain().run(
            [row for row in self.templated if row["template"]], "template"
        )
        return [
            row
            | {
                "template_id": f"T{row['cluster_id']:08d}",
                "fuzzy_score": row["similarity"],
            }
            for row in assigned
        ]

    @cached_property
    def described(self):
        """Upload lines enriched with timestamp, template, rule labels and metadata."""
        metadata = {row["label"]: row for row in self.label_metadata}
        return [
            labels.enrich_with_metadata(
                metadata, labels.apply_first_matching_rule(self.label_rules, row)
            )
            | {
                "timestamp": (timestamp := text.split_timestamp(row["raw"])[0]),
                "event_time": text.event_time(timestamp),
                "model_template": text.model_template(row["raw"]),
            }
            for row in self.lines
        ]

    @cached_property
    def mined(self):
        return Drain().run(self.described, "raw")

    @cached_property
    def usable_examples(self):
        return [
            row
            | {
                "label": label.strip(),
                "model_template": text.model_template(row["raw"]),
            }
            for row in self.examples
            if labels.is_resolved(label := row["final_label"])
        ]

    @cached_property
    def labellers(self):
        return {mode: labels.Labeller(self) for mode in ("rules", "ml", "both")}

    @cached_property
    def labelled(self):
        return {
            mode: labeller.label(self.lines, mode)
            for mode, labeller in self.labellers.items()
        }

    def grown(self, kind):
        """Return the entries of the ``kind`` lookup table after labelling in ``both`` mode."""
        entries = self.labelled and self.labellers["both"].memory[kind].values()
        return [
            {"is_new": False, "upload_id": None, "line_no": None} | entry
            for entry in entries
        ]


load = cache(Tables)
