"""In-memory cluster state for a single leaf, updated as a task processes its lines."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from logmill.functions.text import WILDCARD

FOUNDED, WIDENED = "founded", "widened"

_PLACEMENT_CACHE_SIZE = 100_000
# Compare up to this many clusters individually; above this, use vectorized match counting.
_SMALL_CLUSTER_COUNT = 24


@dataclass(eq=False, slots=True)
class Cluster:
    """A cluster template. ``terms`` holds an id for each constant (position, token) pair."""

    age: int
    tokens: list[str]
    terms: set[int]
    saved_id: int | None = None
    founder: dict | None = None


@dataclass(eq=False, slots=True)
class ClusterAssignment:
    """The cluster assigned to a text, and whether the text created or generalized it."""

    cluster: Cluster
    template: str
    similarity: float
    change: str | None = None


def split(text: str) -> list[str]:
    """Tokenize on whitespace. Blank texts yield one empty token, so they match each other fully."""
    return text.split() or [""]


class Leaf:
    """The candidate clusters for texts routed to one leaf, all with the same token count.

    An inverted index keeps the cost per text from growing with the number of clusters. Texts
    that differ only in tokens absent from every template get the same assignment, so it is
    cached until a cluster changes.
    """

    def __init__(self, length: int, threshold: float):
        self.length = length
        self.needed = next(n for n in range(1, length + 1) if n / length >= threshold)
        self._terms_at: list[dict[str, int]] = [{} for _ in range(length)]
        # Clusters and their term counts are indexed by creation order (``Cluster.age``).
        # ``_holders`` is the inverted index from each term to its posting list of cluster indexes.
        self._clusters: list[Cluster] = []
        self._sizes = array("i")
        self._holders: dict[int, array] = {}
        self._remembered: dict[tuple, ClusterAssignment] = {}
        self._serial = count()

    def add(self, text: str, saved_id: int | None = None) -> ClusterAssignment:
        """Create a new cluster with ``text`` as its template."""
        cluster = Cluster(len(self._clusters), split(text), set(), saved_id)
        for term_by_token, token in zip(self._terms_at, cluster.tokens, strict=True):
            if token != WILDCARD:
                term = term_by_token.setdefault(token, next(self._serial))
                self._holders.setdefault(term, array("i")).append(cluster.age)
                cluster.terms.add(term)
        self._clusters.append(cluster)
        self._sizes.append(len(cluster.terms))
        self._remembered.clear()
        return ClusterAssignment(cluster, " ".join(cluster.tokens), 1.0, FOUNDED)

    def place(self, text: str) -> ClusterAssignment:
        """Assign ``text`` to the best cluster, or create one if none meets the threshold."""
        terms = tuple(map(dict.get, self._terms_at, split(text)))
        if cached := self._remembered.get(terms):
            return cached
        cluster, match_count = self._most_similar(terms, self.needed)
        if match_count < self.needed:
            return self.add(text)
        if match_count == len(cluster.terms):
            return self._remember(terms, cluster, match_count)
        self._widen(cluster, set(terms))
        return ClusterAssignment(
            cluster, " ".join(cluster.tokens), match_count / self.length, WIDENED
        )

    def compare(self, text: str) -> ClusterAssignment | None:
        """Return the best match, if any, ignoring the threshold and leaving clusters unchanged."""
        terms = tuple(map(dict.get, self._terms_at, split(text)))
        if cached := self._remembered.get(terms):
            return cached
        cluster, match_count = self._most_similar(terms, 1)
        return self._remember(terms, cluster, match_count) if cluster else None

    def _most_similar(
        self, terms: Iterable[int | None], min_matches: int
    ) -> tuple[Cluster | None, int]:
        """Return the best cluster and its match count; exact if that is at least ``min_matches``.

        Ties go to the cluster with more wildcards, then to the older one. Terms are scanned
        rarest first. A cluster not seen yet can match only the remaining terms, so the scan can
        usually stop before the long posting lists of common terms.
        """
        query_terms = set(terms) - {None}
        best, best_rank = None, (0,)
        postings = sorted(map(self._holders.get, query_terms), key=len)
        for i, posting_list in enumerate(postings):
            if len(postings) - i < (required_matches := max(min_matches, best_rank[0])):
                break
            is_large = len(posting_list) > _SMALL_CLUSTER_COUNT
            for index in (
                self._shortlist(postings[i:], required_matches)
                if is_large
                else posting_list
            ):
                cluster = self._clusters[index]
                rank = (len(cluster.terms & query_terms), -len(cluster.terms), -index)
                if rank > best_rank:
                    best, best_rank = cluster, rank
            if is_large:
                break
        return best, best_rank[0]

    def _shortlist(self, postings: Sequence[array], min_matches: int) -> list[int]:
        """Return candidate cluster indexes, including the best with at least ``min_matches`` hits.

        Short posting lists are merged and sorted, so each cluster appears as a run of equal
        indexes. Much longer lists are binary searched, and only for clusters with long enough runs.
        """
        num_merged = len(postings) - min_matches + 1
        while num_merged < len(postings) and len(postings[num_merged]) <= 4 * len(
            postings[num_merged - 1]
        ):
            num_merged += 1
        indexes = np.sort(np.frombuffer(b"".join(postings[:num_merged]), np.int32))
        offset = min_matches - (len(postings) - num_merged) - 1
        candidates = indexes[offset:][
            indexes[offset:] == indexes[: len(indexes) - offset]
        ]
        if len(candidates) <= _SMALL_CLUSTER_COUNT:
            return candidates.tolist()
        candidates, match_counts = np.unique(candidates, return_counts=True)
        for posting_list in (
            np.frombuffer(buffer, np.int32) for buffer in postings[num_merged:]
        ):
            match_counts += (
                posting_list.take(posting_list.searchsorted(candidates), mode="clip")
                == candidates
            )
        candidates = candidates[match_counts == match_counts.max()]
        return [
            int(candidates[np.frombuffer(self._sizes, np.int32)[candidates].argmin()])
        ]

    def _widen(self, cluster: Cluster, text_terms: set[int]) -> None:
        for position, token in enumerate(cluster.tokens):
            term = self._terms_at[position].get(token)
            if term is None or term in text_terms:
                continue
            cluster.tokens[position] = WILDCARD
            cluster.terms.remove(term)
            self._sizes[cluster.age] -= 1
            del self._holders[term][bisect_left(self._holders[term], cluster.age)]
            if not self._holders[term]:
                del self._holders[term], self._terms_at[position][token]
        self._remembered.clear()

    def _remember(
        self, terms: tuple, cluster: Cluster, match_count: int
    ) -> ClusterAssignment:
        if len(self._remembered) >= _PLACEMENT_CACHE_SIZE:
            self._remembered.clear()
        assignment = ClusterAssignment(
            cluster, " ".join(cluster.tokens), match_count / self.length
        )
        self._remembered[terms] = assignment
        return assignment
