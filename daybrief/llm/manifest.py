"""Merkle manifest: a root digest for a dataset and a short inclusion proof for each document.

Each source has a Merkle tree over its documents, and the roots of those trees (the subroots) are
the leaves of a top-level tree. Every node is stored as a record mapping its digest to its children.
A proof request starts at the root and follows the digits of the leaf's rank, collecting sibling
digests at each level. Requests with a common rank prefix share one row, so the root is read once
rather than once per document. Reversing the collected path gives the leaf-to-root proof.

The records for five levels of a subtree are stored together as a *page*, keyed by the subtree's
root digest. Each distributed step builds or traverses a whole layer of pages, so ten billion leaves
need five steps.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    isnull,
    lit,
    lower,
    map_from_entries,
    octet_length,
    reverse,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
)

from daybrief.functions.rows import record
from daybrief.llm.columns import decode_sort_key, let, encode_sort_key
from daybrief.llm.ranges import with_exclusive_prefix_sum
from daybrief.llm.workers import detach_result
from daybrief.operators.skew import lookup
from daybrief.storage import files
from daybrief.storage.scratch import ScratchDir, materialize

# The columns hashed into each leaf, in order, and the maximum number of children per node.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 3

_DIGEST_BYTES = 32
_PAGE_LEVELS = 5
_PAGE_WIDTH = FAN_OUT**_PAGE_LEVELS
_PLACE_VALUES = [FAN_OUT**level for level in reversed(range(_PAGE_LEVELS))]
_PAGE_SCHEMA = "tree string, rank long, is_top boolean, depth int, digest binary, records map<binary, binary>"
_RECORDS_TYPE = "array<struct<digest: binary, children: binary>>"
_PATH_TYPE = "array<struct<before: binary, after: binary>>"


class Manifest:
    """The persisted Merkle trees for one version of a dataset. Document text is not stored."""

    def __init__(self, spark: SparkSession, path: str):
        if not files.exists(spark, f"{path}/_finished"):
            raise FileNotFoundError(f"{path} holds no finished manifest")
        self._spark = spark
        self._documents, self._sources = _open_forests(spark, path)

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> Self:
        """Build the manifest for ``docs`` and write it to a new directory.

        Within a source, leaves are sorted by id (nulls first), then by digest. Subroots are sorted
        by the bytes of their source name (nulls first). Null fields are hashed with a null marker,
        texts are never truncated, each duplicate row gets its own leaf, and columns outside
        ``FIELDS`` are ignored.
        """
        spark = docs.sparkSession
        document_forest, source_forest = _open_forests(spark, path)
        tree_key = encode_sort_key(col("source")).alias("tree")
        document_forest.grow(
            docs.select(tree_key, "doc_id", _binary_leaf_digest().alias("digest")),
            ["doc_id", "digest"],
        )
        subroots_df = document_forest.tops().withColumnRenamed("tree", "source")
        source_forest.grow(subroots_df.withColumn("tree", lit("")), ["source"])
        files.mark(spark, f"{path}/_finished")
        return cls(spark, path)

    @cached_property
    def root(self) -> str | None:
        """The root digest of the dataset, or None if it has no documents."""
        root_row = self._sources.tops().first()
        return root_row.digest.hex() if root_row else None

    def subroots(self) -> DataFrame:
        """Return each ``source`` and its ``subroot``, which changes if and only if its documents do."""
        source = decode_sort_key(col("tree"))
        subroot = _to_hex(col("digest"))
        return self._documents.tops().select(
            source.alias("source"), subroot.alias("subroot")
        )

    def prove(self, doc_ids_df: DataFrame | None = None) -> DataFrame:
        """Generate inclusion proofs for the ids in ``doc_ids_df``, or for all documents.

        Returns ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``. A proof lists the sibling
        digests ``before`` and ``after`` the path node at each level, from leaf to root.
        """
        requests_df = self._documents.leaves().drop("digest")
        if doc_ids_df is not None:
            distinct_ids_df = doc_ids_df.select(
                col("doc_id").alias("wanted")
            ).distinct()
            requests_df = requests_df.join(
                distinct_ids_df, col("doc_id").eqNullSafe(col("wanted")), "left_semi"
            )
        with ScratchDir(self._spark, "descent") as scratch:
            return detach_result(self._proofs(requests_df, scratch), "proofs")

    def audit(self, received_df: DataFrame) -> DataFrame:
        """Verify each document in a copy of the dataset against its inclusion proof.

        Returns the columns of ``prove`` with ``proof_sha256`` in place of ``proof``, plus
        ``folded_root`` (the root recomputed from the received row) and ``verified`` (whether it
        matches the root). Missing documents have a null ``folded_root``, unknown documents also
        have a null ``leaf``, and both fail verification. Rows with the same id are matched in
        digest order. The result is empty if both sides are empty.
        """
        with ScratchDir(self._spark, "audit") as scratch:
            pairs_df = self._pair_up(received_df, scratch)
            is_known = col("rank").isNotNull()
            recomputed_df = self._proofs(pairs_df.filter(is_known), scratch).select(
                *("doc_id", "leaf", "subroot", "root"),
                proof_digest(col("proof")).alias("proof_sha256"),
                compute_root_from_proof(_to_hex(col("received")), col("proof")).alias(
                    "folded_root"
                ),
            )
            unknown_df = pairs_df.filter(~is_known).select(
                "doc_id", self._root_column()
            )
            is_verified = (col("folded_root") == col("root")).eqNullSafe(True)
            audit_df = recomputed_df.unionByName(unknown_df, allowMissingColumns=True)
            return detach_result(audit_df.withColumn("verified", is_verified), "audit")

    def changes_since(self, previous: Self) -> DataFrame:
        """Diff against a previous version, returning ``source``, ``doc_id`` and ``change``.

        ``change`` is ``added``, ``removed`` or ``changed``. No text is needed, and only sources
        whose subroots differ are compared. A document that moves is removed from one source and
        added to the other, an extra duplicate of a row counts as added, and identical versions
        return an empty result.
        """

        def signed_union(get_rows: Callable[[_MerkleForest], DataFrame]) -> DataFrame:
            current_df = get_rows(self._documents)
            previous_df = get_rows(previous._documents)
            return current_df.withColumn("gain", lit(1)).union(
                previous_df.withColumn("gain", lit(-1))
            )

        def find_unmatched(df: DataFrame, *keys: str) -> DataFrame:
            return (
                df.groupBy(*keys, "digest")
                .agg(F.sum("gain").alias("gain"))
                .filter("gain != 0")
            )

        changed_trees_df = (
            find_unmatched(signed_union(_MerkleForest.tops), "tree")
            .select("tree")
            .distinct()
        )
        changed_leaves_df = find_unmatched(
            lookup(signed_union(_MerkleForest.leaves), changed_trees_df, "tree"),
            "tree",
            "doc_id",
        )
        change_type = when(F.min("gain") > 0, "added").when(
            F.max("gain") < 0, "removed"
        )
        source = decode_sort_key(col("tree")).alias("source")
        return changed_leaves_df.groupBy(source, "doc_id").agg(
            change_type.otherwise("changed").alias("change")
        )

    def _root_column(self) -> Column:
        return lit(self.root).cast("string").alias("root")

    def _pair_up(self, received_df: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Match each stored leaf's tree and rank to the ``received`` leaf digest with the same id.

        Only rows whose id is duplicated on either side need to be sorted and numbered.
        """
        leaves_df = self._documents.leaves().unionByName(
            received_df.select("doc_id", _binary_leaf_digest().alias("received")),
            allowMissingColumns=True,
        )
        merge_aggs = [F.max(name).alias(name) for name in ("tree", "rank", "received")]
        has_duplicates = (greatest(count("rank"), count("received")) > 1).alias(
            "repeats"
        )
        by_id_df = scratch.keep(
            leaves_df.groupBy("doc_id").agg(*merge_aggs, has_duplicates)
        )
        unique_pairs_df = by_id_df.filter("NOT repeats").drop("repeats")

        # Wrap the id in a struct to make the join null-safe.
        join_key = struct("doc_id").alias("key")
        duplicate_keys_df = by_id_df.filter("repeats").select(join_key)
        if duplicate_keys_df.isEmpty():
            return unique_pairs_df
        leaves_df = lookup(
            scratch.keep(leaves_df.select("*", join_key)), duplicate_keys_df, "key"
        )
        leaves_df = leaves_df.withColumn(
            "key", struct("doc_id", isnull("rank").alias("side"))
        )
        numbered_df = with_exclusive_prefix_sum(
            leaves_df, "copy", lit(1), "key", ["digest", "received"], scratch
        )
        duplicate_pairs_df = (
            numbered_df.groupBy("doc_id", "copy").agg(*merge_aggs).drop("copy")
        )
        return unique_pairs_df.union(scratch.keep(duplicate_pairs_df))

    def _proofs(self, requests_df: DataFrame, scratch: ScratchDir) -> DataFrame:
        requested_sources_df = requests_df.select(
            col("tree").alias("source")
        ).distinct()
        source_leaves_df = scratch.keep(
            self._sources.leaves().drop("digest").join(requested_sources_df, "source")
        )
        root_path_df = self._sources.tops().select(
            "tree", array().cast(_PATH_TYPE).alias("path")
        )
        subroot_paths_df = self._sources.descend(
            source_leaves_df, root_path_df, scratch
        )
        subroot_paths_df = scratch.keep(
            subroot_paths_df.select(col("source").alias("tree"), "path")
        )
        return self._documents.descend(requests_df, subroot_paths_df, scratch).select(
            *requests_df.drop("tree", "rank").columns,
            _to_hex(col("digest")).alias("leaf"),
            _to_hex(col("top")).alias("subroot"),
            self._root_column(),
            reverse("path").alias("proof"),
        )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a hex leaf digest and its inclusion proof."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        return sha2(
            concat(_to_hex(siblings["before"]), node, _to_hex(siblings["after"])), 256
        )

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Hash a proof's sibling digests, level by level and from left to right."""
    siblings = transform(
        proof, lambda step: _to_hex(concat(step["before"], step["after"]))
    )
    return sha2(array_join(siblings, ""), 256)


def leaf_digest() -> Column:
    """Return a row's hex leaf digest. Fields are length-prefixed to keep the encoding unambiguous."""
    values = (col(name).cast("string") for name in FIELDS)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in length_prefixed)), 256)


class _MerkleForest:
    """A collection of Merkle trees, stored as one table per layer of pages.

    A page holds the ``records`` for ``depth`` levels, starting at its ``digest``. Only the root
    page (``is_top``) of a ``tree`` may have fewer than five levels; over a single node it has none.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path

    def grow(self, leaves_df: DataFrame, order_by: Sequence[str]) -> None:
        with ScratchDir(self._spark, "ranks") as scratch:
            ranked_df = with_exclusive_prefix_sum(
                leaves_df, "rank", lit(1), "tree", order_by, scratch
            )
            nodes_df = materialize(ranked_df, f"{self._folder}/leaves")
        max_rank = nodes_df.agg(F.max("rank")).first()[0] or 0
        height = 0
        while True:
            nodes_df = materialize(
                _build_parent_pages(nodes_df), self._layer_path(height)
            ).filter("NOT is_top")
            if max_rank + 1 < _PAGE_WIDTH:
                return
            max_rank = max_rank // _PAGE_WIDTH
            height = height + 1

    def leaves(self) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/leaves")

    def tops(self) -> DataFrame:
        return (
            reduce(DataFrame.union, self._layers)
            .filter("is_top")
            .select("tree", "digest")
        )

    def descend(
        self, requests_df: DataFrame, root_paths_df: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Add the ``digest``, ``path`` and tree root (``top``) to each (``tree``, ``rank``) request.

        ``root_paths_df`` holds the ``path`` leading to the root of each requested ``tree``.
        """
        frontier_df = None
        for height, layer_df in reversed(list(enumerate(self._layers))):
            active_pages_df = (
                layer_df.filter("is_top").drop("is_top").join(root_paths_df, "tree")
            )
            active_pages_df = active_pages_df.withColumn("top", col("digest"))
            if frontier_df is not None:
                # Deduplicate: long runs of identical rows produce many pages with the same digest.
                pages_df = layer_df.select("digest", "depth", "records").dropDuplicates(
                    ["digest"]
                )
                active_pages_df = active_pages_df.unionByName(
                    lookup(scratch.keep(frontier_df), pages_df, "digest")
                )
            ancestors_df = requests_df.select(
                "tree", _ancestor_rank(height).alias("rank")
            ).distinct()
            frontier_df = _descend_page(
                ancestors_df if height else requests_df, active_pages_df
            )
        return frontier_df

    @cached_property
    def _layers(self) -> list[DataFrame]:
        heights = range(len(files.list_dir(self._spark, f"{self._folder}/pages")))
        reader = self._spark.read.schema(_PAGE_SCHEMA)
        return [reader.parquet(self._layer_path(height)) for height in heights]

    def _layer_path(self, height: int) -> str:
        return f"{self._folder}/pages/{height}"


def _open_forests(
    spark: SparkSession, path: str
) -> tuple[_MerkleForest, _MerkleForest]:
    return _MerkleForest(spark, f"{path}/documents"), _MerkleForest(
        spark, f"{path}/sources"
    )


def _build_parent_pages(nodes_df: DataFrame) -> DataFrame:
    """Build the next layer, with one page for every 243 consecutive nodes of a tree."""
    sorted_digests = sort_array(collect_list(struct("rank", "digest")))["digest"]
    grouped_df = nodes_df.groupBy("tree", _ancestor_rank(1).alias("page")).agg(
        sorted_digests.alias("nodes")
    )

    # Ranks are contiguous, so a partially filled first page holds all of its tree's remaining nodes.
    width = size("nodes")
    is_top = (col("page") == 0) & (width < _PAGE_WIDTH)
    levels = F.filter(
        lit(_PLACE_VALUES), lambda place_value: ~is_top | (place_value < width)
    )
    initial_page = record(nodes=col("nodes"), records=array().cast(_RECORDS_TYPE))
    return grouped_df.withColumn(
        "grown", aggregate(levels, initial_page, _build_parent_level)
    ).select(
        *("tree", col("page").alias("rank"), is_top.alias("is_top")),
        size(levels).alias("depth"),
        col("grown.nodes")[0].alias("digest"),
        map_from_entries(array_distinct("grown.records")).alias("records"),
    )


def _build_parent_level(page: Column, _: Column) -> Column:
    def build_parent(start: Column) -> Column:
        child_digests = F.slice(page["nodes"], start, FAN_OUT)
        children = aggregate(
            child_digests, lit(b""), lambda acc, child: concat(acc, child)
        )
        return record(digest=unhex(sha2(_to_hex(children), 256)), children=children)

    def add_level(parents: Column) -> Column:
        return record(nodes=parents["digest"], records=concat(parents, page["records"]))

    starts = sequence(lit(1), size(page["nodes"]), lit(FAN_OUT))
    return let(transform(starts, build_parent), add_level)


def _descend_page(targets_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Traverse each target node's parent page, following the low-order digits of the node's rank."""
    depth = col("depth")
    place_values = F.slice(lit(_PLACE_VALUES), _PAGE_LEVELS + 1 - depth, depth)
    target_node = aggregate(place_values, struct("digest", "path"), _descend_to_child)
    return (
        targets_df.withColumn("page", _ancestor_rank(1))
        .join(pages_df.withColumnRenamed("rank", "page"), ["tree", "page"])
        .select(*targets_df.columns, target_node.alias("walked"), "top")
        .select(*targets_df.columns, "walked.*", "top")
    )


def _descend_to_child(node: Column, place_value: Column) -> Column:
    """Descend to the child selected by the rank digit and append its siblings to the path."""
    digit = call_function("div", col("rank"), place_value) % FAN_OUT
    byte_offset = digit.cast("int") * _DIGEST_BYTES

    def select_child(children: Column) -> Column:
        siblings = record(
            before=substring(children, 1, byte_offset),
            after=substr(children, byte_offset + _DIGEST_BYTES + 1),
        )
        child = substring(children, byte_offset + 1, _DIGEST_BYTES)
        return record(digest=child, path=array_append(node["path"], siblings))

    return let(col("records")[node["digest"]], select_child)


def _ancestor_rank(height: int) -> Column:
    return expr(f"rank div {_PAGE_WIDTH**height}")


def _binary_leaf_digest() -> Column:
    return unhex(leaf_digest())


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))
