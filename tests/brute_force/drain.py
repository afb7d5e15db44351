"""Single-pass reference Drain that compares each message with every cluster in its leaf node."""

from collections import defaultdict
from dataclasses import dataclass

WILDCARD = "<*>"


@dataclass
class Cluster:
    number: int
    tokens: list[str]

    @property
    def template(self):
        return " ".join(self.tokens)

    def rank(self, tokens):
        matches = sum(
            expected == actual != WILDCARD
            for expected, actual in zip(self.tokens, tokens, strict=True)
        )
        return (
            matches / len(tokens) if tokens else 1.0,
            self.tokens.count(WILDCARD),
            -self.number,
        )


def has_digit(token):
    return any(map(str.isdecimal, token))


def merge_template_tokens(*token_lists):
    return [
        column[0] if len(set(column)) == 1 else WILDCARD
        for column in zip(*token_lists, strict=True)
    ]


class Drain:
    def __init__(self, saved_clusters=(), threshold=0.4, max_children=100):
        """Initialize the parse tree from the (cluster id, template) pairs in ``saved_clusters``."""
        self.threshold = threshold
        self.max_children = max_children
        self.tree = defaultdict(lambda: {WILDCARD: []})
        self.clusters = {}
        self.highest = max((cluster_id for cluster_id, _ in saved_clusters), default=0)
        for cluster_id, template in sorted(saved_clusters):
            if tokens := (template or "").split():
                self._found(cluster_id, tokens)

    def _leaf(self, tokens):
        children = self.tree[len(tokens)]
        first_token = (tokens or [WILDCARD])[0]
        if not has_digit(first_token) and len(children) < self.max_children:
            children.setdefault(first_token, [])
        return children.get(first_token, children[WILDCARD])

    def _found(self, cluster_id, tokens):
        self.clusters[cluster_id] = Cluster(cluster_id, tokens)
        self._leaf(tokens).append(self.clusters[cluster_id])
        return self.clusters[cluster_id]

    def add(self, text):
        tokens = text.split()
        best = max(
            self._leaf(tokens), key=lambda cluster: cluster.rank(tokens), default=None
        )
        if best is not None and best.rank(tokens)[0] >= self.threshold:
            similarity = best.rank(tokens)[0]
            merged = merge_template_tokens(best.tokens, tokens)
            best.tokens, change = merged, "widened" if merged != best.tokens else None
        else:
            self.highest += 1
            best = self._found(self.highest, tokens)
            similarity = 1.0
            change = "founded"
        return {
            "cluster_id": best.number,
            "cluster_template": best.template,
            "similarity": similarity,
            "change": change,
        }

    def run(self, rows, column):
        """Return ``rows`` with their cluster assignment and that cluster's ``final`` template."""
        assigned = [row | self.add(row[column]) for row in rows]
        return [
            row | {"final": self.clusters[row["cluster_id"]].template}
            for row in assigned
        ]


def cluster_by_signature(rows, threshold=0.4):
    drain = Drain(threshold=threshold)
    signature_to_cluster = {}
    members = defaultdict(list)
    assigned = []
    for row in rows:
        signature = " ".join(
            WILDCARD if has_digit(token) else token for token in row["raw"].split()
        )
        if signature not in signature_to_cluster:
            signature_to_cluster[signature] = drain.add(signature)["cluster_id"]
        members[signature_to_cluster[signature]].append(row["raw"].split())
        assigned.append(row | {"cluster_id": signature_to_cluster[signature]})
    templates = {
        cluster_id: " ".join(merge_template_tokens(*lines))
        for cluster_id, lines in members.items()
    }
    return [
        row | {"cluster_template": templates[row["cluster_id"]]} for row in assigned
    ]


def match(text, saved_clusters):
    tokens = text.split()
    clusters = [
        Cluster(cluster_id, (template or "").split())
        for cluster_id, template in saved_clusters
    ]
    candidates = [
        cluster for cluster in clusters if len(cluster.tokens) == len(tokens) > 0
    ]
    best = max(candidates, key=lambda cluster: cluster.rank(tokens), default=None)
    similarity = best and best.rank(tokens)[0]
    is_match = best is not None and similarity >= 0.4
    return {
        "cluster_id": best.number if is_match else -1,
        "similarity": similarity,
        "fits": is_match and merge_template_tokens(best.tokens, tokens) == best.tokens,
    }
