"""Expected results for the labelling queries. Each function is named after its query."""

import re
from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from itertools import accumulate
from statistics import pvariance

from tests.brute_force import decoding, drain, labels, text
from tests.brute_force.corpus_results import truncate_to_hour
from tests.brute_force.labels import Labeller, is_resolved
from tests.brute_force.mining_results import update_cluster_catalog
from tests.brute_force.tables import distinct, group_by


def enrich_labels(tables):
    return tables.described


extract_bracket_time = generate_templates = enrich_labels


def apply_rules(tables):
    return [
        labels.apply_first_matching_rule(tables.label_rules, row)
        for row in tables.lines
    ]


def recall_by_template(tables):
    memory = {row["model_template"]: row["label"] for row in tables.template_memory}
    for row in tables.described:
        label = memory.get(row["model_template"] or None)
        has_label = label is not None
        yield row | {
            "remembered": has_label,
            "auto_label": label if has_label else "unknown",
        }


def predict_logs(tables):
    return list(map(Labeller(tables).predicted, tables.lines))


def label_logs_rules(tables):
    return tables.labelled["rules"]


def label_logs_ml(tables):
    return tables.labelled["ml"]


def label_logs_both(tables):
    return tables.labelled["both"]


def learn_template_labels(tables):
    return tables.grown("template")


def learn_cluster_labels(tables):
    return tables.grown("cluster")


def learn_label_metadata(tables):
    return tables.grown("metadata")


def learning_summary(tables):
    for kind in ("template", "cluster", "metadata"):
        is_new_counts = Counter(entry["is_new"] for entry in tables.grown(kind))
        counts = {
            "saved_entries": is_new_counts[False],
            "new_entries": is_new_counts[True],
            "total_entries": is_new_counts.total(),
        }
        yield counts | {"kind": kind}


def propagate_labels(tables):
    return labels.propagated(tables.mined)


def count_lines_by(rows, *key):
    return [value | {"lines": len(members)} for value, members in group_by(rows, *key)]


def label_distribution(tables):
    before = Counter(row["label_after_rules"] for row in tables.labelled["both"])
    after = Counter(row["final_label"] for row in tables.labelled["both"])
    for label in before | after:
        yield {
            "final_label": label,
            "after_rules": before[label],
            "after_learning": after[label],
        }


def label_sources(tables):
    return count_lines_by(tables.labelled["both"], "final_label", "label_source")


def tag_counts(tables):
    tagged = [
        row | {"tag": tag}
        for row in tables.labelled["both"]
        for tag in set(map(str.strip, row["tags"].split(","))) - {""}
    ]
    for key, rows in group_by(tagged, "tag"):
        high_count = sum(row["severity"] == "high" for row in rows)
        yield key | {
            "lines": len(rows),
            "high_lines": high_count,
            "labels": distinct(rows, "final_label"),
        }


def team_workload(tables):
    team_counts = Counter(row["owner_team"] for row in tables.labelled["rules"])
    for key, rows in group_by(
        tables.labelled["rules"], "owner_team", "final_label", "severity"
    ):
        share = len(rows) / team_counts[key["owner_team"]]
        yield key | {
            "lines": len(rows),
            "uploads": distinct(rows, "upload_id"),
            "team_share": share,
        }


def unlabelled_backlog(tables):
    templates = {
        row["cluster_id"]: row["cluster_template"] for row in tables.labelled["both"]
    }
    unlabelled = [
        row for row in tables.labelled["both"] if not is_resolved(row["final_label"])
    ]
    clusters = [rows for _, rows in group_by(unlabelled, "cluster_id")]
    clusters.sort(key=lambda rows: (-len(rows), rows[0]["cluster_id"]))
    cumulative_counts = list(accumulate(map(len, clusters)))
    for index, rows in enumerate(clusters):
        yield {
            "cluster_id": rows[0]["cluster_id"],
            "rank": index + 1,
            "template": templates[rows[0]["cluster_id"]],
            "example": rows[0]["raw"],
            "lines": len(rows),
            "uploads": distinct(rows, "upload_id"),
            "cumulative_share": cumulative_counts[index] / len(unlabelled),
        }


def mode_agreement(tables):
    labels_by_mode = (
        [
            row["final_label"] if is_resolved(row["final_label"]) else "unknown"
            for row in rows
        ]
        for rows in tables.labelled.values()
    )
    for mode_labels, line_count in Counter(zip(*labels_by_mode, strict=True)).items():
        columns = dict(
            zip(("rules_label", "ml_label", "both_label"), mode_labels, strict=True)
        )
        yield columns | {"lines": line_count, "agree": len(set(mode_labels)) == 1}


def rule_coverage(tables):
    rules_per_line = [
        labels.matching_rules(tables.label_rules, r, *labels.MODEL_FIELDS)
        for r in predict_logs(tables)
    ]
    match_counts = Counter(
        rule["priority"] for rules in rules_per_line for rule in rules
    )
    win_counts = Counter(rules[0]["priority"] for rules in rules_per_line if rules)
    for rule in tables.label_rules:
        matches = match_counts[rule["priority"]]
        wins = win_counts[rule["priority"]]
        status = "active" if wins else "shadowed" if matches else "dead"
        yield rule | {"matched_lines": matches, "won_lines": wins, "status": status}


def rule_overlaps(tables):
    rule_labels = {
        r["priority"]: (r["outcome"] or {}).get("final_label")
        for r in tables.label_rules
    }
    pairs = []
    for row in tables.lines:
        priorities = [
            rule["priority"] for rule in labels.matching_rules(tables.label_rules, row)
        ]
        pairs += [
            row | {"winner_priority": priorities[0], "loser_priority": p}
            for p in priorities[1:]
        ]
    for key, rows in group_by(pairs, "winner_priority", "loser_priority"):
        same_label = (
            rule_labels[key["winner_priority"]] == rule_labels[key["loser_priority"]]
        )
        yield key | {
            "lines": len(rows),
            "same_label": same_label,
            "example": rows[0]["raw"],
        }


def memory_conflicts(tables):
    rows = [row for row in recall_by_template(tables) if row["remembered"]]
    totals = Counter(row["model_template"] for row in rows)
    for group in count_lines_by(rows, "model_template", "final_label", "auto_label"):
        if (
            is_resolved(group["final_label"])
            and group["final_label"] != group["auto_label"]
        ):
            columns = {
                "rule_label": group["final_label"],
                "saved_label": group["auto_label"],
            }
            yield group | columns | {"template_lines": totals[group["model_template"]]}


def memory_usage(tables):
    rows_by_template = {
        key["model_template"]: rows
        for key, rows in group_by(tables.described, "model_template")
    }
    for entry in tables.template_memory:
        template = entry["model_template"]
        upload_ids = [
            row["upload_id"] for row in rows_by_template.get(template or None, ())
        ]
        yield entry | {
            "well_formed": text.corrected(text.repaired(template)) == template,
            "lines": len(upload_ids),
            "last_upload_id": max(upload_ids, default=None),
        }


def bootstrap_template_memory(tables):
    examples = [
        {
            "model_template": template,
            "label": (row["final_label"] or "").strip() or "unlabeled",
        }
        for row in tables.examples
        if (template := text.model_template(row["raw"]))
    ]
    for _, rows in group_by(examples, "model_template"):
        yield rows[0] | {
            "examples": len(rows),
            "conflicts": len(rows) - rows.count(rows[0]),
        }


def evaluate_template_memory(tables):
    covered, correct = Counter(), Counter()
    for key, (first, *remaining) in group_by(tables.usable_examples, "model_template"):
        if key["model_template"]:
            covered.update(row["label"] for row in remaining)
            correct.update(
                row["label"] for row in remaining if row["label"] == first["label"]
            )
    for label, example_count in Counter(
        row["label"] for row in tables.usable_examples
    ).items():
        yield {
            "label": label,
            "examples": example_count,
            "covered": covered[label],
            "correct": correct[label],
            "coverage": covered[label] / example_count,
            "accuracy": correct[label] / covered[label] if covered[label] else None,
        }


def load_label_rules(tables):
    for file in (file for file in tables.config_files if file["kind"] == "rules"):
        for rule in decoding.rules(file["json_text"]):
            condition_columns = {
                f"{k}s": [c[k] for c in rule["match_any"]]
                for k in ("field_name", "needle")
            }
            yield file | rule | rule["outcome"] | condition_columns


def import_label_memory(tables):
    entries = {
        (kind, str(key)): entry | {"origin": "saved"}
        for kind, memory in Labeller(tables).memory.items()
        for key, entry in memory.items()
    }
    for file in tables.config_files:
        for key, entry in decoding.memory_entries(file["kind"], file["json_text"]):
            entries.setdefault(
                (file["kind"], key), entry | {"origin": file["file_name"]}
            )
    for (kind, key), entry in entries.items():
        yield dict.fromkeys(labels.DEFAULTS) | entry | {"kind": kind, "entry_key": key}


def export_model_bundle(tables):
    null_fields = dict.fromkeys(
        ["template", "size", "rule_id", "field_names", "needles", "label"]
    )
    null_fields |= dict.fromkeys(labels.DEFAULTS)

    def build_entry(kind, key, row, *names):
        return (
            null_fields
            | {"kind": kind, "entry_key": str(key)}
            | {name: row[name] for name in names}
        )

    for kind, key in (("template", "model_template"), ("cluster", "cluster_id")):
        yield from (
            build_entry(kind, row[key], row, "label") for row in tables.grown(kind)
        )
    for row in tables.grown("metadata"):
        yield build_entry("metadata", row["label"], row, "label", *labels.DEFAULTS)
    for row in update_cluster_catalog(tables):
        yield build_entry("catalog", row["cluster_id"], row, "template", "size")
    for position, rule in enumerate(tables.label_rules):
        conditions = [c for c in rule["match_any"] or () if c and c["needle"]]
        outcome = rule["outcome"] or {}
        yield build_entry("rule", position, rule | outcome, "rule_id", *outcome) | {
            "label": outcome.get("final_label"),
            "field_names": [
                "raw" if c["field_name"] is None else c["field_name"]
                for c in conditions
            ],
            "needles": [c["needle"] for c in conditions],
        }


def draft_rules_from_memory(tables):
    candidates = defaultdict(set)
    for row in tables.template_memory:
        literals = map(
            str.strip, re.split("|".join(text.ALLOWED_TAGS), row["model_template"])
        )
        if (needle := max(literals, key=len).lower()) and is_resolved(row["label"]):
            candidates[needle].add(row["label"].strip())
    needles = sorted(
        (n for n in candidates if len(candidates[n]) == 1), key=lambda n: (-len(n), n)
    )
    counts = {
        name: Counter() for name in ("matched_lines", "won_lines", "gained_lines")
    }
    for row in recall_by_template(tables):
        counts["matched_lines"].update(
            matches := [n for n in needles if n in row["raw"].lower()]
        )
        if matches and row["rule_priority"] is None:
            counts["won_lines"][matches[0]] += 1
            counts["gained_lines"][matches[0]] += not is_resolved(row["auto_label"])
    for position, needle in enumerate(needles, 1):
        draft = {
            "needle": needle,
            "position": position,
            "label": min(candidates[needle]),
        }
        yield draft | {name: count[needle] for name, count in counts.items()}


def relabel_after_rule_change(tables):
    json_texts = [
        file["json_text"] for file in tables.config_files if file["kind"] == "rules"
    ]
    rules = list(decoding.rules(json_texts[0])) if json_texts else []
    for line, old in zip(tables.lines, apply_rules(tables), strict=True):
        new = labels.apply_first_matching_rule(rules, line)
        if any(old[name] != new[name] for name in decoding.OUTCOME_FIELDS):
            yield new | {"old_label": old["final_label"]}


def stream_severity_alerts(tables):
    return [row for row in tables.described if row["severity"] == "high"]


def stream_label_windows(tables):
    timestamped = [
        r | {"hour": truncate_to_hour(r["event_time"])}
        for r in tables.described
        if r["event_time"]
    ]
    return count_lines_by(timestamped, "hour", "final_label", "severity")


def stream_template_counts(tables):
    for key, rows in group_by(tables.described, "model_template"):
        times = sorted(filter(None, (row["event_time"] for row in rows))) or [None]
        if key["model_template"]:
            yield key | {
                "lines": len(rows),
                "first_event": times[0],
                "last_event": times[-1],
            }


def stream_new_templates(tables):
    first_rows = (
        rows[0] for _, rows in group_by(recall_by_template(tables), "model_template")
    )
    return [
        row for row in first_rows if row["model_template"] and not row["remembered"]
    ]


def migrate_template_memory(tables):
    old_memory = {row["model_template"]: row["label"] for row in tables.template_memory}
    new_memory, pair_counts = {}, Counter()
    for row in tables.described:
        if (old := row["model_template"]) and old in old_memory:
            tokens = text.split_timestamp(row["raw"])[1].split()
            new = " ".join(
                drain.WILDCARD if drain.has_digit(token) else token for token in tokens
            )
            new_memory.setdefault(new, old_memory[old])
            pair_counts[old, new] += 1
    unmatched = old_memory.keys() - {old for old, _ in pair_counts}
    for (old, new), line_count in (
        dict(pair_counts) | {(old, ""): 0 for old in unmatched}
    ).items():
        label = new_memory[new] if line_count else None
        yield {
            "old_template": old,
            "new_template": new,
            "old_label": old_memory[old],
            "new_label": label,
            "lines": line_count,
            "status": (
                "carried"
                if label == old_memory[old]
                else "overruled" if line_count else "orphaned"
            ),
        }


def detect_label_bursts(tables):
    timestamped = [
        row | {"hour": truncate_to_hour(event_time)}
        for row in tables.labelled["both"]
        if (event_time := text.event_time(row["timestamp"]))
    ]
    counts = Counter((row["final_label"], row["hour"]) for row in timestamped)
    for key, rows in group_by(timestamped, "final_label", "hour"):
        label, hour = key.values()
        baseline = [counts[label, hour - timedelta(hours=n + 1)] for n in range(24)]
        mean = Fraction(sum(baseline), 24)
        variance = max(pvariance(map(Fraction, baseline)), 1)
        if len(rows) > mean and (len(rows) - mean) ** 2 >= 9 * variance:
            yield key | {
                "lines": len(rows),
                "baseline_mean": float(mean),
                "z_score": (len(rows) - mean) / variance**0.5,
                "example": rows[0]["raw"],
            }
