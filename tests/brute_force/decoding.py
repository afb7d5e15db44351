"""Reference parsers for text, CSV and JSON files, using the standard library."""

import csv
import io
import json
import re

OUTCOME_FIELDS = ("final_label", "severity", "owner_team", "tags")

# Unicode private-use characters: a placeholder for a lone CR and an end-of-file sentinel.
LONE_CR, END = "\ue000", "\ue001"


def text_rows(content):
    if content is None:
        return None
    lines = map(str.strip, str(content, "utf-8", "replace").splitlines())
    return [{"row_no": n, "raw": line} for n, line in enumerate(filter(None, lines), 1)]


def csv_rows(content):
    """Parse a CSV file into rows, or return None if the file is invalid."""
    try:
        body = re.sub("\r(?!\n)", LONE_CR, str(content, "utf-8-sig"))
    except (TypeError, UnicodeDecodeError):
        return None
    parsed = filter(None, csv.reader(io.StringIO(f"{body}\n{END}", newline="")))
    *records, last_record = [
        [cell.replace(LONE_CR, "\r") for cell in record] for record in parsed
    ]
    header, *records = records or [[]]
    if (
        last_record != [END]
        or "raw" not in header
        or any(len(record) > len(header) for record in records)
    ):
        return None
    padded = (record + [""] * len(header) for record in records)
    rows = ({name: record[header.index(name)] for name in header} for record in padded)
    return [
        {"row_no": n, "raw": cells["raw"], "cells": cells}
        for n, cells in enumerate(rows, 1)
    ]


def file_rows(file):
    parse = csv_rows if file["file_path"].lower().endswith(".csv") else text_rows
    return parse(file["file_bytes"])


def typed_or_default(value, expected_type):
    """Return ``value`` if it has the expected type, else None for str or an empty container."""
    return (
        value
        if isinstance(value, expected_type)
        else None if expected_type is str else expected_type()
    )


def parse_document(json_text, expected_type):
    try:
        return typed_or_default(json.loads(json_text), expected_type)
    except (TypeError, ValueError):
        return expected_type()


def rules(json_text):
    for priority, rule in enumerate(parse_document(json_text, list)):
        if isinstance(rule, dict):
            conditions = [
                typed_or_default(c, dict)
                for c in typed_or_default(rule.get("match_any"), list)
            ]
            pairs = [
                (
                    typed_or_default(c.get("field"), str),
                    typed_or_default(c.get("contains"), str),
                )
                for c in conditions
            ]
            field_aliases = {None: "raw", "t5_template": "model_template"}
            yield {
                "priority": priority,
                "rule_id": typed_or_default(rule.get("id"), str),
                "match_any": [
                    {"field_name": field_aliases.get(f, f), "needle": n}
                    for f, n in pairs
                    if n
                ],
                "outcome": {
                    k: typed_or_default(
                        typed_or_default(rule.get("set"), dict).get(k), str
                    )
                    for k in OUTCOME_FIELDS
                },
            }


def memory_entries(kind, json_text):
    for key, value in parse_document(json_text, dict).items():
        is_valid_id = (
            re.fullmatch("0|-?[1-9][0-9]*", key) and -(2**63) <= int(key) < 2**63
        )
        if kind == "metadata" and isinstance(value, dict):
            yield key, {"label": key} | {
                name: typed_or_default(value.get(name), str)
                for name in OUTCOME_FIELDS[1:]
            }
        elif isinstance(value, str) and (
            kind == "template" or (kind == "cluster" and is_valid_id)
        ):
            yield key, {"label": value}
