"""Expected results for the clustering queries. Each function is named after its query."""

from collections import Counter
from itertools import combinations, groupby
from operator import itemgetter

from tests.brute_force import drain, text
from tests.brute_force.corpus_results import rare_of
from tests.brute_force.drain import WILDCARD, Drain
from tests.brute_force.tables import distinct, group_by


def mine_clusters(tables):
    return tables.mined


def resume_mining(tables):
    return Drain(tables.catalog).run(tables.lines, "raw")


def cluster_catalog(tables):
    for key, rows in group_by(tables.mined, "cluster_id"):
        tokens = rows[0]["final"].split()
        yield key | {
            "template": rows[0]["final"],
            "size": len(rows),
            "n_tokens": len(tokens),
            "n_wildcards": tokens.count(WILDCARD),
            "first_upload_id": rows[0]["upload_id"],
            "first_line_no": rows[0]["line_no"],
            "last_upload_id": rows[-1]["upload_id"],
        }


stream_mine_clusters = cluster_catalog


def update_cluster_catalog(tables):
    catalog = {
        row["cluster_id"]: {
            "template": row["cluster_template"],
            "size": row["cluster_size"] or 1,
        }
        for row in tables.saved_clusters
    }
    for key, rows in group_by(resume_mining(tables), "cluster_id"):
        existing = catalog.get(key["cluster_id"])
        template = rows[0]["final"]
        same_template = existing and existing["template"].split() == template.split()
        catalog[key["cluster_id"]] = {
            "template": template,
            "size": len(rows) + (existing["size"] if existing else 0),
            "new_lines": len(rows),
            "change": "grown" if same_template else "widened" if existing else "new",
        }
    defaults = {"new_lines": 0, "change": "unchanged"}
    return [
        defaults | row | {"cluster_id": cluster_id}
        for cluster_id, row in catalog.items()
    ]


def cluster_template_history(tables):
    for _, rows in group_by(tables.mined, "cluster_id"):
        runs = [list(run) for _, run in groupby(rows, itemgetter("cluster_template"))]
        for version, run in enumerate(runs, 1):
            state = {
                "version": version,
                "lines": len(run),
                "is_current": version == len(runs),
            }
            yield run[0] | state | {"template": run[0]["cluster_template"]}


def extract_cluster_parameters(tables):
    for row in tables.mined:
        token_pairs = zip(row["final"].split(), row["raw"].split(), strict=True)
        yield row | {
            "template": row["final"],
            "parameters": [value for token, value in token_pairs if token == WILDCARD],
        }


def rare_clusters(tables):
    templates = {row["cluster_id"]: row["final"] for row in tables.mined}
    for key, rows in group_by(tables.mined, "upload_id"):
        for rare_cluster in rare_of(rows, "cluster_id"):
            yield key | rare_cluster | {
                "template": templates[rare_cluster["cluster_id"]]
            }


def merge_upload_catalogs(tables):
    local_clusters = [
        key
        | {"local_id": rows[0]["cluster_id"], "local_template": rows[0]["final"]}
        | {"local_size": len(rows)}
        for key, lines in group_by(tables.lines, "upload_id")
        for _, rows in group_by(Drain().run(lines, "raw"), "cluster_id")
    ]
    for _, rows in group_by(
        Drain().run(local_clusters, "local_template"), "cluster_id"
    ):
        size = sum(row["local_size"] for row in rows)
        yield from (
            row | {"cluster_template": row["final"], "cluster_size": size}
            for row in rows
        )


def mine_clusters_by_signature(tables):
    return drain.cluster_by_signature(tables.lines)


def similarity_sweep(tables):
    for threshold_pct in (30, 40, 50, 60):
        rows = drain.cluster_by_signature(tables.lines, threshold_pct / 100)
        sizes = list(Counter(row["cluster_id"] for row in rows).values())
        tokens = [token for row in rows for token in row["cluster_template"].split()]
        yield {
            "threshold_pct": threshold_pct,
            "clusters": len(sizes),
            "singletons": sizes.count(1),
            "largest": max(sizes, default=0),
            "wildcard_share": tokens.count(WILDCARD) / len(tokens) if tokens else None,
        }


def match_saved_clusters(tables):
    return [row | drain.match(row["raw"], tables.catalog) for row in tables.lines]


def detect_novel_logs(tables, catalog=None):
    known_clusters = dict(tables.catalog if catalog is None else catalog)
    templated = [
        row | {"model_template": text.to_weak_template(row["raw"]).strip()}
        for row in tables.lines
    ]
    novel_fields = {"cluster_id": "T-1", "cluster_template": "", "is_novel": True}
    for row in Drain(known_clusters.items()).run(templated, "model_template"):
        known_fields = {"cluster_id": f"T{row['cluster_id']:08d}", "is_novel": False}
        yield row | (
            known_fields if row["cluster_id"] in known_clusters else novel_fields
        )


def train_and_score_logs(tables):
    catalog = {row["cluster_id"]: row["final"] for row in tables.clustered}
    for key, rows in group_by(detect_novel_logs(tables, catalog), "upload_id"):
        novel_count = sum(row["is_novel"] for row in rows)
        yield key | {
            "lines": len(rows),
            "novel_lines": novel_count,
            "known_clusters": distinct(
                [row for row in rows if not row["is_novel"]], "cluster_id"
            ),
            "founded_clusters": sum(row["change"] == "founded" for row in rows),
            "novel_share": novel_count / len(rows),
        }


def link_cluster_families(tables):
    sizes = Counter(row["cluster_id"] for row in tables.mined)
    components = {cluster_id: {cluster_id} for cluster_id in sizes}
    for key, rows in group_by(tables.mined, "model_template"):
        if key["model_template"]:
            merged = set().union(
                *(
                    components[cluster_id]
                    for cluster_id in {r["cluster_id"] for r in rows}
                )
            )
            components |= dict.fromkeys(merged, merged)
    for cluster_id, members in components.items():
        yield {
            "cluster_id": cluster_id,
            "family_id": min(members),
            "family_clusters": len(members),
            "family_lines": sum(sizes[member] for member in members),
        }


def cluster_label_purity(tables):
    for key, rows in group_by(Drain().run(tables.usable_examples, "raw"), "cluster_id"):
        label_counts = Counter(row["label"] for row in rows)
        top_label = max(sorted(label_counts), key=label_counts.get)
        yield key | {
            "template": rows[0]["final"],
            "examples": len(rows),
            "labels": len(label_counts),
            "top_label": top_label,
            "purity": label_counts[top_label] / len(rows),
            "first_label": rows[0]["label"],
        }


def grouping_accuracy(tables):
    rows = tables.usable_examples
    methods = {
        "baseline_template": [text.baseline(row["raw"]) for row in rows],
        "model_template": [row["model_template"] for row in rows],
        "signature_cluster": [
            row["cluster_id"] for row in drain.cluster_by_signature(rows)
        ],
        "cluster": [row["cluster_id"] for row in Drain().run(rows, "raw")],
    }
    for method, groups in methods.items():
        assignments = zip(groups, (row["label"] for row in rows), strict=True)
        pair_counts = Counter(
            (a[0] == b[0], a[1] == b[1]) for a, b in combinations(assignments, 2)
        )
        true_positives = pair_counts[True, True]
        totals = {
            "precision": true_positives + pair_counts[True, False],
            "recall": true_positives + pair_counts[False, True],
        }
        metrics = {
            name: true_positives / total if total else None
            for name, total in totals.items()
        }
        yield {"method": method, "groups": len(set(groups)), **metrics}
