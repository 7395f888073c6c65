"""A Merkle manifest: one root hash that commits to every document, with an inclusion proof for each.

Every document is a leaf. A source's leaves are hashed in groups of sixteen up to its *subroot*, and the subroots
likewise up to the *root*. Digests are lower-case hex SHA-256 and are hashed as text.

No task has to hold a whole tree. A *superblock* is a range of consecutive nodes with a common ancestor a few levels
up. The bottom-up pass reduces each superblock to that top node, then groups the top nodes into superblocks in turn.
The top-down pass cogroups each superblock with its *outer nodes*, the siblings on the path from its top node to the
root. One task then rebuilds the local levels, combines their siblings with the outer ones and recomputes the root
from each proof, so only digests are shuffled, never per-document proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.tables import with_merge_join_hint
from tallyhouse.operators.joins import join_group_summary, skew_safe_lookup
from tallyhouse.operators.ordering import ascending, number_rows
from tallyhouse.runtime import materialise, scratch_tables, create_small_df

FAN_OUT = 16

# The columns that a leaf commits to, in hashing order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODE_SCHEMA = "source string, position bigint, node string"
_PATH_SCHEMA = "source string, position bigint, subroot string, siblings array<string>, places array<int>"


def _sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_digest() -> Column:
    """Return a document's leaf digest, encoding each field as ``<bytes>:<value>``, or as ``-`` if null."""
    values = [F.col(name).cast("string") for name in FIELDS]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(field, F.lit("-")) for field in length_prefixed]), 256
    )


def fold(leaf: str, siblings: Sequence[str], offsets: Sequence[int]) -> str:
    """Compute the root from a leaf and its proof: per level, the sibling digests and the node's offset among them."""
    node = leaf
    for level_siblings, offset in zip(siblings, offsets, strict=True):
        node = _sha256_hex(
            level_siblings[: offset * len(node)]
            + node
            + level_siblings[offset * len(node) :]
        )
    return node


def _build_levels(block: pd.DataFrame, height: int) -> list[list[str]]:
    """Hash a sorted superblock level by level up to its top node. Only a tree's first superblock can stop early."""
    levels = [block["node"].tolist()]
    has_neighbours = block["position"].iloc[0] > 0
    while len(levels) <= height and (has_neighbours or len(levels[-1]) > 1):
        children = levels[-1]
        levels.append(
            [
                _sha256_hex("".join(children[i : i + FAN_OUT]))
                for i in range(0, len(children), FAN_OUT)
            ]
        )
    return levels


def _with_proofs(
    block: pd.DataFrame, outer_nodes: pd.DataFrame, height: int
) -> pd.DataFrame:
    """Add each node's proof: its siblings within the superblock, followed by the superblock's outer nodes."""
    block, (top_path,) = block.sort_values("position"), outer_nodes.itertuples()
    siblings, offsets = [list(top_path.siblings)], [list(map(int, top_path.places))]
    for level in reversed(_build_levels(block, height)[:-1]):
        groups = [level[i : i + FAN_OUT] for i in range(0, len(level), FAN_OUT)]
        positions = [divmod(i, FAN_OUT) for i in range(len(level))]
        siblings = [
            ["".join(groups[parent][:i] + groups[parent][i + 1 :]), *siblings[parent]]
            for parent, i in positions
        ]
        offsets = [[i, *offsets[parent]] for parent, i in positions]
    return block.assign(
        subroot=top_path.subroot, siblings=siblings, places=offsets
    ).drop(columns="superblock")


def _group_by_superblock(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.withColumn(
        "superblock", F.expr(f"position div {FAN_OUT**height}")
    ).groupBy("source", "superblock")


def _map_superblocks(
    nodes: DataFrame,
    outer_nodes: DataFrame,
    height: int,
    transform: Callable,
    schema: str,
) -> DataFrame:
    """Add proofs to the nodes of each superblock, then apply ``transform`` to it."""

    def process_superblock(
        block: pd.DataFrame, block_outer_nodes: pd.DataFrame
    ) -> pd.DataFrame:
        return transform(_with_proofs(block, block_outer_nodes, height))

    outer_groups = outer_nodes.toDF(*outer_nodes.columns).groupBy("source", "position")
    return (
        _group_by_superblock(nodes, height)
        .cogroup(outer_groups)
        .applyInPandas(process_superblock, schema)
    )


def _build_upper_tiers(nodes: DataFrame, height: int) -> list[DataFrame]:
    """Repeatedly reduce superblocks to their top nodes until each tree has one node, returning every tier."""

    def reduce_superblock(block: pd.DataFrame) -> pd.DataFrame:
        (node,) = _build_levels(block.sort_values("position"), height)[-1]
        return pd.DataFrame(
            {
                "source": block["source"][:1],
                "position": block["superblock"][:1],
                "node": node,
            }
        )

    tiers: list[DataFrame] = []
    while not tiers or not nodes.where("position > 0").isEmpty():
        tiers.append(
            nodes := materialise(
                _group_by_superblock(nodes, height).applyInPandas(
                    reduce_superblock, _NODE_SCHEMA
                ),
                "merkle-tier",
            )
        )
    return tiers


def _propagate_paths(
    paths: DataFrame, tiers: Sequence[DataFrame], height: int
) -> DataFrame:
    """Propagate proof paths down through the tiers to the nodes of the first tier."""
    for nodes in reversed(tiers):
        paths = _map_superblocks(
            nodes, paths, height, lambda block: block.drop(columns="node"), _PATH_SCHEMA
        )
    return paths


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as its ``root``, its ``leaves`` by source and position, and each superblock's ``outer_nodes``."""

    root: str | None
    height: int
    leaves: DataFrame
    outer_nodes: DataFrame

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify a copy of the corpus, returning one row per manifest document with its proof and result.

        ``doc_id``, ``source``, ``position``, ``leaf``, ``subroot``, ``root`` and the proof (``siblings`` and
        ``places``) come from the manifest. ``folded_root`` is computed from that proof and the copy's document, and
        ``verified`` is whether it equals the root. If the id is missing from the copy, ``folded_root`` is null. For
        duplicate ids, an unchanged row is preferred, then the one with the smallest leaf digest. Null ids match each
        other. Use ``unlisted`` to find extra rows in the copy.
        """

        def compute_roots(block: pd.DataFrame) -> pd.DataFrame:
            proofs = zip(block.pop("presented"), block["siblings"], block["places"])
            return block.assign(
                folded_root=[leaf and fold(leaf, *proof) for leaf, *proof in proofs]
            )

        actual_leaves = materialise(
            _build_leaves(documents).drop("source"), "presented-leaves"
        )
        unchanged = (
            actual_leaves.select("node").distinct().withColumn("unchanged", F.lit(True))
        )
        by_id = actual_leaves.groupBy("doc_id").agg(F.min("node").alias("namesake"))
        joined = join_group_summary(
            skew_safe_lookup(self.leaves, with_merge_join_hint(unchanged), ["node"]),
            with_merge_join_hint(by_id),
            ["doc_id"],
        )
        # Cast ids to strings: pandas converts an integer column with nulls to floats, losing precision.
        leaves = joined.selectExpr(
            "source",
            "position",
            "node",
            "string(doc_id) AS doc_id",
            "if(unchanged, node, namesake) AS presented",
        )
        schema = f"{_PATH_SCHEMA}, node string, doc_id string, folded_root string"
        root = F.lit(self.root).cast("string")
        return _map_superblocks(
            leaves, self.outer_nodes, self.height, compute_roots, schema
        ).select(
            F.col("doc_id").cast("long"),
            "source",
            "position",
            F.col("node").alias("leaf"),
            "subroot",
            root.alias("root"),
            "siblings",
            "places",
            "folded_root",
            F.col("folded_root").eqNullSafe(root).alias("verified"),
        )

    def unlisted(self, documents: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of each row that is not in the manifest, whether added or changed."""
        return skew_safe_lookup(
            _build_leaves(documents),
            with_merge_join_hint(self.leaves),
            ["node"],
            "left_anti",
        ).select("doc_id")

    def changes(self, newer: Manifest) -> DataFrame:
        """Diff against a newer manifest, returning each differing ``doc_id`` and its ``change``: added, removed or changed.

        No text is read, and sources with equal subroots are skipped. A document that moved to another source counts
        as changed. Duplicate rows are counted: ``rows_removed`` and ``rows_added`` give the totals per id, with null
        treated as an id. Equal roots give no rows, and the manifests may have different heights.
        """

        def union_with_sign(get_table: Callable[[Manifest], DataFrame]) -> DataFrame:
            before, after = (
                get_table(manifest).withColumn("sign", F.lit(sign))
                for manifest, sign in ((self, -1), (newer, 1))
            )
            # Wrap the source in a struct to make the join key null-safe.
            return before.unionByName(after).withColumn("source", F.struct("source"))

        def find_net_changes(rows: DataFrame, *keys: str) -> DataFrame:
            return rows.groupBy(*keys).agg(F.sum("sign").alias("net")).where("net != 0")

        subroots = find_net_changes(
            union_with_sign(lambda m: m.outer_nodes.where("position = 0")),
            "source",
            "subroot",
        )
        leaves = skew_safe_lookup(
            union_with_sign(lambda m: m.leaves),
            subroots.select("source"),
            ["source"],
            "left_semi",
        )
        counts = (
            find_net_changes(
                leaves.where(F.lit(self.root != newer.root)), "doc_id", "node"
            )
            .groupBy("doc_id")
            .agg(
                F.expr("sum(greatest(-net, 0)) AS rows_removed"),
                F.expr("sum(greatest(net, 0)) AS rows_added"),
            )
        )
        change = "CASE WHEN rows_removed = 0 THEN 'added' WHEN rows_added = 0 THEN 'removed' ELSE 'changed' END"
        return counts.selectExpr(
            "doc_id", f"{change} AS change", "rows_removed", "rows_added"
        )

    def save(self, path: str) -> None:
        """Save the manifest as Parquet tables. Fail without changes if one already exists."""
        metadata = create_small_df(
            self.leaves.sparkSession,
            [(self.root, self.height)],
            "root string, height int",
        )
        for name, table in (
            ("leaves", self.leaves),
            ("outer_nodes", self.outer_nodes),
            ("root", metadata),
        ):
            table.write.parquet(f"{path}/{name}", mode="errorifexists")


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load the manifest saved at ``path``. Callers should check its ``root`` against a trusted value."""
    metadata, *tables = (
        spark.read.parquet(f"{path}/{name}")
        for name in ("root", "leaves", "outer_nodes")
    )
    return Manifest(*metadata.first(), *tables)


def _build_leaves(documents: DataFrame) -> DataFrame:
    source = F.make_valid_utf8(F.col("source").cast("string")).alias("source")
    return documents.select(
        source, F.col("doc_id").cast("long"), leaf_digest().alias("node")
    )


def build_manifest(documents: DataFrame, height: int = 3) -> Manifest:
    """Build a manifest over the ``doc_id``, ``source``, ``lang``, ``n_chars`` and full ``text`` of every row.

    A source's leaves are sorted by id, nulls first, and then by digest; each duplicate row gets its own leaf. Groups
    of up to sixteen nodes are hashed together until one node remains, so a single leaf is its own subroot.
    Subroots are sorted by source in byte order, and rows with a null source form a group that sorts first. Null and
    empty values hash differently, other columns are ignored, and an empty table has no leaves and a null root.
    A text may be of any length that fits in one task.

    A superblock has ``height`` levels, or 4,096 leaves by default. This controls task size and does not affect digests.
    """
    if height < 1:
        raise ValueError("A superblock needs at least one level.")
    with scratch_tables(documents.sparkSession) as retain:
        # The serial number is a tiebreaker, so even a heavily duplicated row can be numbered across several tasks.
        hashed = materialise(
            _build_leaves(documents).withColumn(
                "serial", F.monotonically_increasing_id()
            ),
            "leaves",
        )
        numbered = number_rows(
            hashed,
            ascending("doc_id", "node", "serial"),
            by=["source"],
            name="position",
        )
        leaves = retain(materialise(numbered.drop("serial"), "manifest-leaves"))
        *source_tiers, subroots = _build_upper_tiers(leaves.drop("doc_id"), height)

        subroots = materialise(
            number_rows(subroots, ascending("source"), name="position"), "subroots"
        )
        global_nodes = subroots.withColumn("source", F.lit(""))
        *global_tiers, root_tier = global_nodes, *_build_upper_tiers(
            global_nodes, height
        )
        root_path = create_small_df(
            documents.sparkSession,
            [("", 0, None, [], [])] * len(roots := root_tier.take(1)),
            _PATH_SCHEMA,
        )

        paths = _propagate_paths(root_path, global_tiers, height).select(
            "position", "siblings", "places"
        )
        paths = subroots.join(with_merge_join_hint(paths), "position")
        paths = paths.selectExpr(
            "source", "0L AS position", "node AS subroot", "siblings", "places"
        )
        outer_nodes = retain(
            materialise(
                _propagate_paths(paths, source_tiers, height), "manifest-outer-nodes"
            )
        )
    return Manifest(roots[0]["node"] if roots else None, height, leaves, outer_nodes)
