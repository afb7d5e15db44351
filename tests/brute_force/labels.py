"""Reference labeller that processes batches sequentially, using dicts as lookup tables."""

from collections import Counter

from tests.brute_force import text
from tests.brute_force.drain import Drain

DEFAULTS = {"severity": "info", "owner_team": "unknown", "tags": ""}
MODEL_FIELDS = ("model_template", "cluster_id", "cluster_template", "auto_label")


def is_resolved(label):
    return (label or "").strip() not in ("", "unknown", "unlabeled")


def effective(row):
    labels = (row["final_label"], row.get("auto_label"))
    return next((label.strip() for label in labels if is_resolved(label)), None)


def matching_rules(rules, row, *extra_fields):
    """Return the rules that match ``row``, sorted by priority."""
    fields = (row.get("cells") or {}) | {
        name: str(row[name]) for name in ("raw", *extra_fields)
    }
    fields["timestamp"] = text.split_timestamp(row["raw"])[0]

    def matches_row(condition):
        name = "raw" if condition["field_name"] is None else condition["field_name"]
        return (
            condition["needle"]
            and condition["needle"].lower() in fields.get(name, "").lower()
        )

    matched = [
        rule
        for rule in rules
        if any(map(matches_row, filter(None, rule["match_any"] or ())))
    ]
    return sorted(matched, key=lambda rule: rule["priority"])


def apply_first_matching_rule(rules, row, *extra_fields):
    rule = (
        matching_rules(rules, row, *extra_fields)
        or [{"priority": None, "outcome": None}]
    )[0]
    outcome = {
        name: value
        for name, value in (rule["outcome"] or {}).items()
        if value is not None
    }
    base_fields = {
        "final_label": row.get("auto_label", "unknown"),
        "rule_priority": rule["priority"],
    }
    source = {"label_source": "rule"} if is_resolved(outcome.get("final_label")) else {}
    return row | DEFAULTS | base_fields | outcome | source


def enrich_with_metadata(metadata, row):
    entry = metadata.get(effective(row), {})
    unset_fields = [
        name for name, default in DEFAULTS.items() if row[name] in ("", default)
    ]
    return row | {name: entry[name] for name in unset_fields if entry.get(name)}


class Labeller:
    def __init__(self, tables, predict=text.model_template):
        self.predict = predict
        self.rules = tables.label_rules
        self.drain = Drain(tables.catalog)
        self.memory = {
            "template": {row["model_template"]: row for row in tables.template_memory},
            "cluster": {row["cluster_id"]: row for row in tables.cluster_memory},
            "metadata": {row["label"]: row for row in tables.label_metadata},
        }
        self.learned = Counter()

    def recalled(self, row, stage):
        template_entry = row["model_template"] and self.memory["template"].get(
            row["model_template"]
        )
        cluster_entry = row["cluster_id"] != -1 and self.memory["cluster"].get(
            row["cluster_id"]
        )
        for kind, entry in (("template", template_entry), ("cluster", cluster_entry)):
            if (
                entry
                and not is_resolved(row["auto_label"])
                and (entry["label"] or kind == "template")
            ):
                row = row | {
                    "auto_label": entry["label"],
                    "recalled_from": f"{stage}_{kind}",
                }
        return row

    def predicted(self, row):
        prediction = {
            "model_template": self.predict(row["raw"]),
            "auto_label": "unknown",
        }
        return self.recalled(row | prediction | self.drain.add(row["raw"]), "saved")

    def learn_from(self, row, label):
        keys = {"metadata": label}
        keys |= {"template": row["model_template"]} if row["model_template"] else {}
        keys |= {"cluster": row["cluster_id"]} if row["cluster_id"] != -1 else {}
        metadata = {
            name: row[name].strip() or default for name, default in DEFAULTS.items()
        }
        for kind, key in keys.items():
            if key not in self.memory[kind]:
                self.memory[kind][key] = (
                    row | metadata | {"label": label, "is_new": True}
                )
                self.learned[kind] += 1

    def first_pass(self, row, mode):
        if mode == "rules":
            model_defaults = dict(
                zip(MODEL_FIELDS, ("", -1, "", "unknown"), strict=True)
            )
            return apply_first_matching_rule(self.rules, row) | model_defaults
        if mode == "ml":
            return self.predicted(row) | DEFAULTS | {"final_label": "unlabeled"}
        return apply_first_matching_rule(self.rules, self.predicted(row), *MODEL_FIELDS)

    def second_pass(self, row):
        row = self.recalled(row, "learned") | {"label_after_rules": row["final_label"]}
        if not is_resolved(row["final_label"]):
            row["final_label"] = effective(row) or row["final_label"]
        row.setdefault(
            "label_source", row.get("recalled_from") if effective(row) else "none"
        )
        return row | {"timestamp": text.split_timestamp(row["raw"])[0]}

    def label(self, rows, mode):
        metadata = self.memory["metadata"]
        self.learned = Counter()
        rows = [
            enrich_with_metadata(metadata, self.first_pass(row, mode)) for row in rows
        ]
        for row in filter(effective, rows):
            self.learn_from(row, effective(row))
        return [enrich_with_metadata(metadata, self.second_pass(row)) for row in rows]


def propagated(rows):
    """Propagate ``final_label`` to unlabelled rows sharing a template or cluster until stable."""
    rows = [
        (
            row | {"label": row["final_label"], "round": 0}
            if is_resolved(row["final_label"])
            else row | {"label": None, "round": None}
        )
        for row in rows
    ]
    memory, iteration, changed = {"": None}, 0, True
    while changed:
        iteration, changed = iteration + 1, False
        for row in (row for row in rows if row["label"]):
            memory.setdefault(row["model_template"], row["label"])
            memory.setdefault(row["cluster_id"], row["label"])
        for row in (row for row in rows if not row["label"]):
            if label := memory.get(row["model_template"]) or memory.get(
                row["cluster_id"]
            ):
                row |= {"label": label, "round": iteration}
                changed = True
    return rows
