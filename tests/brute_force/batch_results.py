"""Expected results for the file and batch queries. Functions are named after their queries."""

from collections import Counter
from copy import copy
from datetime import datetime

from tests.brute_force import decoding, labels
from tests.brute_force.label_results import bootstrap_template_memory
from tests.brute_force.labels import Labeller
from tests.brute_force.tables import group_by


def inbox_rows(tables, csv):
    matching_files = (
        file
        for file in tables.inbox
        if file["file_path"].lower().endswith(".csv") == csv
    )
    return [
        file | row for file in matching_files for row in decoding.file_rows(file) or ()
    ]


def read_text_files(tables):
    return inbox_rows(tables, csv=False)


def read_csv_files(tables):
    return inbox_rows(tables, csv=True)


def apply_rules_to_csv(tables):
    return [
        labels.apply_first_matching_rule(tables.label_rules, row)
        for row in read_csv_files(tables)
    ]


def is_watched(path):
    return "/" not in path and path.lower().endswith((".log", ".txt", ".csv"))


def ingest_ledger(tables):
    for key, (file, *_) in group_by(tables.inbox, "file_path"):
        path = key["file_path"]
        if is_watched(path):
            rows = decoding.file_rows(file)
            outcome = ("error", None) if rows is None else ("done", len(rows))
            entry = dict(zip(("status", "total_rows"), outcome, strict=True))
            yield file | entry | {"source_file": path, "rows": rows or []}


def watch_inbox_to_master(tables):
    labeller = Labeller(tables)
    for file in ingest_ledger(tables):
        yield from (
            file | row | {"job_mode": "both"}
            for row in labeller.label(file["rows"], "both")
        )


def iter_upload_batches(tables, rows):
    """Yield each upload, with its lineage fields added, and its rows."""
    lines_by_upload = {
        key["upload_id"]: group for key, group in group_by(rows, "upload_id")
    }
    for upload in tables.uploads:
        mode = upload["job_mode"] if upload["job_mode"] in ("rules", "ml") else "both"
        lineage = {
            "batch_id": upload["job_id"],
            "source_file": upload["filename"],
            "job_mode": mode,
        }
        yield upload | lineage, lines_by_upload.get(upload["upload_id"], [])


def process_upload_queue(tables):
    labeller = Labeller(tables)
    for batch, rows in iter_upload_batches(tables, tables.lines):
        yield from (row | batch for row in labeller.label(rows, batch["job_mode"]))


def run_labelling_service(tables):
    jobs = {
        (job["created_at"], 0, job["upload_id"]): (job | {"origin": "upload"}, rows)
        for job, rows in iter_upload_batches(tables, tables.lines)
    }
    for file in ingest_ledger(tables):
        job = file | {"origin": "inbox", "job_mode": "both"}
        jobs[file["arrived_at"], 1, file["file_id"]] = job, file["rows"]
    labeller = Labeller(tables)
    for position, (key, (job, rows)) in enumerate(sorted(jobs.items()), 1):
        for row in labeller.label(rows, job["job_mode"]):
            lineage = {
                "position": position,
                "origin_id": key[-1],
                "row_no": row.get("line_no"),
            }
            yield lineage | job | row


def correct_label_history(tables):
    resolved = (
        row
        for row in bootstrap_template_memory(tables)
        if labels.is_resolved(row["label"])
    )
    corrections = {row["model_template"]: row for row in resolved}
    corrected_tables = copy(tables)
    corrected_tables.template_memory = [*tables.template_memory, *corrections.values()]
    for old, new in zip(
        *map(process_upload_queue, (tables, corrected_tables)), strict=True
    ):
        if any(
            old[name] != new[name]
            for name in ("final_label", "auto_label", *labels.DEFAULTS)
        ):
            is_direct = new["model_template"] in corrections
            yield new | {"old_label": old["final_label"], "direct": is_direct}


def batch_metrics(rows, learned_counts):
    return {
        "master_rows": len(rows),
        "labelled_rows": sum(labels.is_resolved(row["final_label"]) for row in rows),
        "new_templates": learned_counts["template"],
        "new_clusters": learned_counts["cluster"],
        "new_metadata": learned_counts["metadata"],
    }


def resume_upload_queue(tables):
    labeller = Labeller(tables)
    for batch, lines in iter_upload_batches(tables, tables.lines):
        rows = labeller.label(lines, batch["job_mode"])
        yield batch | {"status": "done"} | batch_metrics(rows, labeller.learned)


def retry_failed_jobs(tables):
    labeller = Labeller(tables)
    queue = [
        (1, *upload_batch) for upload_batch in iter_upload_batches(tables, tables.lines)
    ]
    for position, (attempt, batch, lines) in enumerate(queue, 1):
        entry = batch | {"attempt": attempt, "position": position}
        in_outage = datetime(2024, 4, 15) <= batch["created_at"] < datetime(2024, 4, 23)
        if attempt == 1 and in_outage and batch["job_mode"] != "rules":
            queue.append((2, batch, lines))
            yield entry | {"status": "error"} | batch_metrics([], Counter())
        else:
            rows = labeller.label(lines, batch["job_mode"])
            yield entry | {"status": "done"} | batch_metrics(rows, labeller.learned)


def reconcile_inbox_folder(tables):
    labeller = Labeller(tables)
    for file in (file for file in tables.inbox if file["file_bytes"] is not None):
        name = f"{('_', '.', 'at10:15-')[file['file_id'] % 3]}{file['file_id']}-{file['file_path']}"
        rows = decoding.file_rows(file) if is_watched(name) else None
        yield batch_metrics(labeller.label(rows or [], "both"), Counter()) | {
            "file_id": file["file_id"],
            "source_file": name,
            "status": (
                "done"
                if rows is not None
                else "error" if is_watched(name) else "ignored"
            ),
            "location": "inbox" if rows is None else "archive",
            "size_bytes": len(file["file_bytes"]),
        }


def restore_state_from_master(tables):
    master = [
        row
        | {
            "label": (
                row["final_label"].strip()
                if labels.is_resolved(row["final_label"])
                else None
            )
        }
        for row in process_upload_queue(tables)
    ]
    key_columns = {
        "cluster": "cluster_id",
        "template": "model_template",
        "metadata": "label",
    }
    for kind, column in key_columns.items():
        for key, rows in group_by(master, column):
            first_labelled = next((row for row in rows if row["label"]), None)
            if key[column] in (-1, "", None) or not (
                first_labelled or kind == "cluster"
            ):
                continue
            yield {
                "kind": kind,
                "entry_key": str(key[column]),
                "label": first_labelled and first_labelled["label"],
                "template": rows[-1]["cluster_template"] if kind == "cluster" else None,
                "lines": len(rows),
            } | {
                name: (
                    first_labelled[name].strip() or default
                    if kind == "metadata"
                    else None
                )
                for name, default in labels.DEFAULTS.items()
            }


def append_master(tables):
    batches = iter_upload_batches(tables, tables.described)
    return [
        row | batch | {"job_mode": "rules"} for batch, rows in batches for row in rows
    ]


def master_as_of(tables):
    prior_ids = [
        u["upload_id"]
        for u in tables.uploads
        if u["created_at"] < datetime(2024, 4, 15)
    ]
    return [
        row
        for row in append_master(tables)
        if prior_ids and row["upload_id"] <= prior_ids[-1]
    ]


def read_batch_result(tables):
    return [
        row
        for _, rows in group_by(append_master(tables), "upload_id")[-2:-1]
        for row in rows
    ]
