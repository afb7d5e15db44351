"""A Merkle tree over a corpus, with a proof for every document that it belongs to it.

Each source has a tree over its documents, and one more tree joins the sources. Written in the base
of the fan-out, a node's rank spells its way down from the top. So a block of consecutive nodes is
rolled up by grouping one digit away after the other, each group nesting its children in a struct,
and its proofs are read off by exploding those structs again. The tops of the blocks are the nodes
of the next tier. No row holds more than one block, and every step is a native expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    inline,
    isnotnull,
    isnull,
    left,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from logmill.llm.ranks import compute_ranks_and_sizes
from logmill.runtime.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_CHARS = 64
_PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class TreeShape:
    """How many nodes make a parent, and how many levels a block. The latter changes no result."""

    fan_out: int = 16
    levels_per_block: int = 2

    def __post_init__(self):
        if self.fan_out < 2 or self.levels_per_block < 1:
            raise ValueError(
                "the fan-out must be at least 2, and a block must have a level"
            )

    @property
    def block_size(self) -> int:
        """The number of nodes at the bottom of a full block."""
        return self.fan_out**self.levels_per_block


DEFAULT_SHAPE = TreeShape()


def record_digest(*fields: Column | str) -> Column:
    """The SHA-256 of the fields, each written as ``-`` if null, else as ``<bytes>:<value>``."""
    texts = (
        (col(each) if isinstance(each, str) else each).cast("string") for each in fields
    )
    framed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in framed)), 256)


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """The root that a leaf leads to by a proof. It is the true root only for the true leaf."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_col: str = "doc_id",
    source_col: str = "source",
    carried: Sequence[Column] = (),
    shape: TreeShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Each document's id and source, the ``carried`` columns, and its place in the tree.

    ``leaf`` is the ``record_digest`` of ``fields``, ``subroot`` the top of its source's tree, with
    leaves in the order of their ids, and ``root`` the top of the tree over the subroots, in the
    byte order of the sources. While a level has several nodes, each run of them is hashed, even a
    last run of one. ``proof`` has a step per hashed level, from the leaf up: the hex digests of the
    siblings ``before`` and ``after`` the node, written end to end.

    A null id or source sorts first, a null field differs from an empty one, and a text of any
    length is hashed whole. Rows that tie in their id are ordered by leaf, and a repeated row is as
    many leaves. An empty table has no rows and so no root. Other columns are not read.
    """
    entry = struct(id_col, source_col, *carried).alias("entry")
    leaves = docs.select(
        col(source_col).alias("tree"),
        col(id_col).alias("id"),
        record_digest(*fields).alias("hash"),
        entry,
    )
    lower, subroots = _build_tree_tiers(leaves, ["id", "hash"], shape)
    sources = subroots.select(lit(0).alias("tree"), "hash", col("tree").alias("entry"))
    upper, root = _build_tree_tiers(sources, ["entry"], shape)

    start = _merkle_path(col("hash"), col("hash"), array().cast(_PROOF_TYPE))
    proven = _descend(upper, root.select("tree", start), shape)
    onward = _merkle_path(col("hash"), col("path.root"), col("path.proof"))
    proven = _descend(lower, proven.select(col("entry").alias("tree"), onward), shape)
    return proven.select("entry.*", col("hash").alias("leaf"), "path.*")


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Each document's id, and whether it is ``verified``: ``manifest`` proves it under ``root``.

    Only ``root`` is trusted. A document that was changed or added fails, and so does one whose
    proof was tampered with. Each copy of a repeated row is judged alike.
    """
    sound = (
        manifest.filter(compute_root_from_proof("leaf") == root)
        .select("leaf")
        .distinct()
    )
    proven = materialize(sound.withColumn("proven", lit(True)))
    presented = docs.select(
        col(id_col).alias("id"), record_digest(*fields).alias("leaf")
    )
    checked = presented.join(proven, "leaf", "left")
    return checked.select(
        col("id").alias(id_col), isnotnull("proven").alias("verified")
    )


def _merkle_path(subroot: Column, root: Column, proof: Column) -> Column:
    """What a node knows of the way from itself to the root."""
    parts = (subroot.alias("subroot"), root.alias("root"), proof.alias("proof"))
    return struct(*parts).alias("path")


def _build_tree_tiers(
    leaves: DataFrame, order: Sequence[str], shape: TreeShape
) -> tuple[list[DataFrame], DataFrame]:
    """The stored tiers of ranked nodes, lowest first, and the top of each ``tree``."""
    nodes, sizes = compute_ranks_and_sizes(leaves, "tree", order)
    widest = sizes.agg(F.max("size")).first()[0] or 0
    tiers = []
    while not tiers or widest > shape.block_size ** len(tiers):
        tiers.append(nodes)
        bare = nodes.select(
            "tree", "rank", "hash", lit(0).alias("entry"), lit(0).alias("path")
        )
        tops = _aggregate_blocks(bare, shape).selectExpr(
            "tree", "rank", "hash", "rank AS entry"
        )
        nodes = materialize(tops)
    return tiers, nodes


def _descend(
    tiers: Sequence[DataFrame], tops: DataFrame, shape: TreeShape
) -> DataFrame:
    """The lowest nodes, each with its ``path``, given those of the tops of the trees.

    The path of a block travels as one more row of that block, so it needs no join.
    """
    proven = tops.withColumn("entry", lit(0).cast("long"))
    for nodes in reversed(tiers):
        above = proven.select(
            "tree", (col("entry") * shape.block_size).alias("rank"), "path"
        )
        blocks = _aggregate_blocks(
            nodes.unionByName(above, allowMissingColumns=True), shape
        )
        proven = _expand_blocks(blocks, shape)
    return proven


def _aggregate_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """A row per block: its ``rank``, the ``hash`` of its top, and as ``entry`` all that is below.

    All groupings share one shuffle, since each groups by the block and some digits.
    """
    digits = {
        f"digit{level}": expr(f"rank div {shape.fan_out**level} % {shape.fan_out}")
        for level in range(shape.levels_per_block)
    }
    block = expr(f"rank div {shape.block_size}")
    rows = nodes.withColumns({**digits, "rank": block})
    remaining = [*digits, "rank"]
    rows = rows.repartition("tree", "rank")
    for digit in digits:
        remaining.remove(digit)
        child = when(isnotnull("hash"), struct(digit, "hash", "entry"))
        rows = rows.groupBy("tree", *remaining).agg(
            sort_array(collect_list(child)).alias("entry"),
            any_value("path", ignoreNulls=True).alias("path"),
        )
        # Ranks have no gaps, so a first run of one node means that its level has no other.
        alone = expr(f"size(entry) = 1 AND {' + '.join(remaining)} = 0")
        run = concat_ws("", "entry.hash")
        rows = rows.withColumn("hash", when(alone, run).otherwise(sha2(run, 256)))
    return rows


def _expand_blocks(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """The bottom nodes of rolled-up blocks, each with the steps within its block on its path."""

    def with_siblings(child: Column, place: Column) -> Column:
        before = left("run", place * _DIGEST_CHARS).alias("before")
        after = substr("run", (place + 1) * _DIGEST_CHARS + 1).alias("after")
        step = when(col("run") != col("hash"), struct(before, after))
        own = (child[name].alias(name) for name in ("hash", "entry"))
        return struct(*own, step.alias("step"))

    longer = col("path").withField("proof", array_prepend("path.proof", col("step")))
    rows = blocks
    for _ in range(shape.levels_per_block):
        rows = (
            rows.withColumn("run", concat_ws("", "entry.hash"))
            .select("tree", "path", inline(transform("entry", with_siblings)))
            .withColumn("path", when(isnull("step"), col("path")).otherwise(longer))
        )
    return rows
