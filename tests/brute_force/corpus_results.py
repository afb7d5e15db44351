"""Expected results for the corpus queries. Functions are named after their queries."""

import math
from collections import Counter
from fractions import Fraction
from statistics import mean, pvariance

from tests.brute_force import text
from tests.brute_force.tables import distinct, group_by


def extract_header_time(tables):
    return tables.parsed


mask_templates = stream_parse_logs = extract_header_time


def extract_level_component(tables):
    return [
        r | {"level": r["written_level"], "normal_level": r["level"]}
        for r in tables.parsed
    ]


def preprocess_log_tree(tables):
    return [
        row
        | {
            "level": row["written_level"],
            "dataset": row["source_file"].split("/")[-1][:-4],
        }
        for row in tables.parsed
        if row["source_file"].endswith(".log")
    ]


def preprocess_training_corpus(tables):
    return tables.training_corpus


def refresh_log_tree(tables):
    last_line_by_file = {
        row["source_file"]: row["line_no"] for row in tables.corpus_lines
    }
    for row in tables.training_corpus:
        last_line = last_line_by_file[row["source_file"]]
        in_first_run = last_line % 4 == 3 or (
            last_line % 4 == 0 and row["line_no"] <= last_line // 2
        )
        yield row | {"parsed_in": 1 if in_first_run else 2}


def build_training_pairs(tables):
    return tables.pairs


def validate_templates(tables):
    tag_rows = [
        {
            "tag": tag,
            "times": count,
            "invalid": not text.ALLOWED_TAGS.issuperset(tag_counts),
        }
        for tag_counts in (Counter(text.tags(row["repaired"])) for row in tables.pairs)
        for tag, count in tag_counts.items()
    ]
    for key, rows in group_by(tag_rows, "tag"):
        yield key | {
            "allowed": key["tag"] in text.ALLOWED_TAGS,
            "occurrences": sum(row["times"] for row in rows),
            "lines": len(rows),
            "invalid_lines": sum(row["invalid"] for row in rows),
        }


def token_ids(vocabulary, message, length):
    ids, max_piece_len = [], max(map(len, vocabulary))
    for word in message.split():
        rest = "\u2581" + word
        while rest:
            max_prefix_len = min(
                [
                    max_piece_len,
                    *(rest.find(t) or len(t) for t in text.ALLOWED_TAGS if t in rest),
                ]
            )
            prefixes = [
                rest[:n] for n in range(max_prefix_len, 0, -1) if rest[:n] in vocabulary
            ]
            ids.append(vocabulary[prefixes[0] if prefixes else "<unk>"])
            rest = rest[len(prefixes[0]) if prefixes else 1 :]
    return [*ids[: length - 1], vocabulary["</s>"]]


def tokenize_training_pairs(tables):
    for row in (row for row in tables.pairs if row["template"]):
        yield row | {
            "input_ids": token_ids(tables.vocabulary, row["message"], 256),
            "label_ids": token_ids(tables.vocabulary, row["template"], 128),
        }


def generate_corpus_templates(tables):
    return tables.templated


def cluster_corpus_templates(tables):
    return tables.clustered


def attach_cluster_templates(tables):
    return [row | {"cluster_template": row["final"]} for row in tables.clustered]


def align_with_baseline(tables):
    message_counts = Counter(row["message"] for row in tables.training_corpus)
    for key, rows in group_by(
        tables.clustered, "raw", "template_id", "baseline_template"
    ):
        yield key | {
            "model_template": rows[0]["template"],
            "pairs": len(rows) * message_counts[key["raw"]],
        }


def reduction_percent(count, baseline):
    return float(round(100 * (1 - Fraction(count, baseline)), 4)) if baseline else None


def stage_counts(rows):
    return [
        distinct(rows, name)
        for name in ("baseline_template", "template", "template_id")
    ]


def evaluate_compression(tables):
    counts = stage_counts(tables.clustered)
    for stage, count in zip(("baseline", "model", "clusters"), counts, strict=True):
        yield {
            "stage": stage,
            "unique_templates": count,
            "compression_pct": reduction_percent(count, counts[0]),
        }


def compression_by_dataset(tables):
    for key, rows in group_by(tables.clustered, "dataset"):
        baseline_count, model_count, cluster_count = stage_counts(rows)
        yield key | {
            "lines": len(rows),
            "baseline_templates": baseline_count,
            "model_templates": model_count,
            "clusters": cluster_count,
            "model_pct": reduction_percent(model_count, baseline_count),
            "cluster_pct": reduction_percent(cluster_count, baseline_count),
        }


def counts_of(rows, column="template"):
    counts = Counter(row[column] for row in rows if row[column] != "")
    return [{column: value, "count": count} for value, count in sorted(counts.items())]


def summary_of(rows):
    num_unique = distinct(rows, "template")
    density = float(round(Fraction(num_unique, len(rows)), 4))
    return [
        {
            "num_lines": len(rows),
            "unique_templates": num_unique,
            "template_density": density,
        }
    ]


def top_of(rows):
    top = sorted(counts_of(rows), key=lambda row: -row["count"])[:20]
    return [row | {"rank": rank} for rank, row in enumerate(top, 1)]


def rare_of(rows, column="template"):
    counts = sorted(counts_of(rows, column), key=lambda row: row["count"])
    exact_counts = [Fraction(row["count"]) for row in counts] or [0]
    mean_count = mean(exact_counts)
    variance = pvariance(exact_counts) or 1
    return [
        row | {"z_score": float(deviation) / math.sqrt(variance)}
        for row in counts
        if (deviation := row["count"] - mean_count) < 0 and deviation**2 >= 9 * variance
    ]


def report_per_dataset(tables, report):
    return [
        key | row
        for key, rows in group_by(tables.parsed, "dataset")
        for row in report(rows)
    ]


def template_counts(tables):
    return report_per_dataset(tables, counts_of)


def dataset_summary(tables):
    return report_per_dataset(tables, summary_of)


def top_templates(tables):
    return report_per_dataset(tables, top_of)


def rare_templates(tables):
    return report_per_dataset(tables, rare_of)


def report_parsed_logs(tables):
    null_fields = dict.fromkeys(
        "template count z_score num_lines unique_templates template_density".split()
    )
    for key, rows in group_by(preprocess_log_tree(tables), "source_file", "dataset"):
        for name, report in (
            ("summary", summary_of),
            ("top", top_of),
            ("rare", rare_of),
        ):
            for position, row in enumerate(report(rows), 1):
                yield null_fields | key | row | {"report": name, "position": position}


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def level_timeline(tables):
    timestamped_rows = [
        row | {"hour": truncate_to_hour(row["timestamp"]), "level": row["level"] or ""}
        for row in tables.parsed
        if row["timestamp"]
    ]
    for key, rows in group_by(timestamped_rows, "dataset", "hour", "level"):
        distinct_counts = {
            "components": distinct(rows, "component"),
            "files": distinct(rows, "source_file"),
        }
        yield key | distinct_counts | {"lines": len(rows)}
