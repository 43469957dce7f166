"""Near-duplicate document detection with the chosen-path similarity join (Christiani et al., 2018).

Documents with identical shingle sets are deduplicated first. In each tree, a node samples on
average ``1 / threshold`` of the MinHash functions and splits its sets by their MinHash values, so a
similar pair is expected to share one child while dissimilar pairs separate quickly. Splitting stops
when a node is small, or too uniform to benefit; its signatures are then compared pairwise. The
number of independent trees is chosen to reach the target recall. Sets connected by similar
signatures are then verified with exact Jaccard similarity, so each text is shuffled once, and only
if it has a candidate match.
"""

import math
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.frames import unique_column_name, union_all
from tillsight.llm.columns import join_lookup_columns, document_key, uniform, utf8_bytes
from tillsight.llm.components import connected_components, find_component_leaders
from tillsight.llm.group_links import BLOCK_ROWS, find_spanning_edges
from tillsight.llm.shingles import (
    NUM_MINHASHES,
    MINHASH_BYTES,
    meets_jaccard_threshold,
    compare_signatures,
    compute_minhash_signatures,
)
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize_coalesced

_LEVELS_PER_SHUFFLE = 4
_MAX_DEPTH = 12
_PAIRS_SAMPLED_PER_NODE = 3


def find_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    leaf_size: int = 128,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Cluster near-duplicate documents and mark one to keep per cluster.

    Returns one row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Each document is represented by its set of ``width``-word shingles, with A-Z lowercased. Two
    documents are linked if their full sets have a Jaccard similarity of at least ``threshold``.
    ``recall`` is the minimum probability of finding a pair exactly at the threshold; it is much
    higher for more similar pairs. ``component_id`` is the smallest id in the connected component,
    and ``kept`` marks that document.

    Texts that are null or contain no words are never linked. Null ids sort last. Rows with the same
    id and text count as one document and get the same result; if different texts in a component
    share an id, only one is kept. Empty input gives an empty result. Other columns are ignored.
    The result also includes ``key``, the join key used by ``drop_near_duplicates``.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and width > 0):
        raise ValueError("Need 0 < threshold <= 1, 0 < recall < 1 and a positive width")

    @F.arrow_udf("n_shingles long, digest binary, signature binary")
    def minhash_udf(texts: pa.Array) -> pa.Array:
        return compute_minhash_signatures(texts, width, seed)

    sort_key = F.struct(
        F.isnull("doc_id").alias("nameless"), document_key().alias("key")
    )
    signatures = materialize_coalesced(
        docs.select(
            sort_key.alias("rank"), minhash_udf(utf8_bytes("text")).alias("set")
        ).select("rank", "set.*")
    )
    shingle_sets = materialize_coalesced(
        signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "signature")
        .agg(F.min("rank").alias("first"), F.count("*").alias("copies"))
        .withColumn("key", F.monotonically_increasing_id())
    )

    min_matches, num_trees = plan_search(threshold, recall)
    leaves = _leaves(
        shingle_sets.select("key", "signature"),
        num_trees,
        threshold,
        min_matches,
        leaf_size,
    )
    candidate_edges = find_spanning_edges(
        leaves, partial(compare_signatures, least=min_matches), block_rows
    )
    verify_jaccard = partial(
        meets_jaccard_threshold,
        width=width,
        threshold=Fraction(threshold).limit_denominator(),
    )
    edges = find_spanning_edges(
        _attach_text_payloads(
            connected_components(candidate_edges), shingle_sets, docs
        ),
        verify_jaccard,
        block_rows,
    )

    near_duplicates = find_component_leaders(
        shingle_sets.select("key", "digest", "first"), edges, "first"
    )
    exact_duplicates = shingle_sets.filter(F.col("copies") > 1).select(
        "digest", F.col("first").alias("leader")
    )
    leaders_by_digest = exact_duplicates.union(
        near_duplicates.select(exact_duplicates.columns)
    ).groupBy("digest")
    labeled = join_lookup_columns(
        signatures.drop("signature"),
        F.col("digest"),
        leaders_by_digest.agg(F.min("leader").alias("leader")).withColumnRenamed(
            "digest", "key"
        ),
        lambda match: {"leader": F.coalesce(match["leader"], "rank")},
    )
    return labeled.select(
        "rank.key.doc_id",
        "n_shingles",
        F.col("leader.key.doc_id").alias("component_id"),
        (F.col("rank") == F.col("leader")).alias("kept"),
        "rank.key",
    )


def drop_near_duplicates(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Return exactly one row, with all columns, per document kept by ``find_near_duplicates``."""
    kept_count_col = unique_column_name("stays", docs)
    kept_counts = duplicates.groupBy("key").agg(F.count_if("kept").alias("rows"))
    kept_counts = kept_counts.filter(F.col("rows") != 1)
    joined = join_lookup_columns(
        docs, document_key(), kept_counts, lambda match: {kept_count_col: match["rows"]}
    )
    row_struct = F.struct(*(docs[f"`{name}`"] for name in docs.columns))
    duplicate_groups = joined.filter(F.col(kept_count_col) > 1).groupBy(
        document_key().alias("key")
    )
    deduplicated = duplicate_groups.agg(
        F.min_by(row_struct, F.md5(F.to_json(row_struct))).alias("row")
    ).select("row.*")
    return (
        joined.filter(F.col(kept_count_col).isNull())
        .drop(kept_count_col)
        .union(deduplicated)
    )


def plan_search(threshold: float, recall: float) -> tuple[int, int]:
    """Return the minimum MinHash matches per candidate pair and the tree count for ``recall``.

    For a pair at the threshold, the number of matching MinHash values is binomially distributed.
    Given that number, the nodes containing both sets form a branching process, whose extinction
    probability is computed level by level. The signature filter may use up to 0.1% of the false
    negative budget.
    """
    match_counts = np.arange(NUM_MINHASHES + 1)
    binomial_coeffs = np.array(
        [float(math.comb(NUM_MINHASHES, k)) for k in match_counts]
    )
    match_pmf = (
        binomial_coeffs
        * threshold**match_counts
        * (1 - threshold) ** (NUM_MINHASHES - match_counts)
    )
    min_matches = int(np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 1000))

    extra_branch_prob, min_branches = math.modf(1 / threshold)
    miss_prob = np.zeros(len(match_counts))
    for _ in range(_MAX_DEPTH):
        branch_miss_prob = 1 - match_counts / NUM_MINHASHES * (1 - miss_prob)
        miss_prob = branch_miss_prob**min_branches * (
            1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
        )
    miss_prob[:min_matches] = 1
    return min_matches, next(
        num_trees
        for num_trees in count(1)
        if match_pmf @ miss_prob**num_trees <= 1 - recall
    )


def _leaves(
    shingle_sets: DataFrame,
    num_trees: int,
    threshold: float,
    min_matches: int,
    leaf_size: int,
) -> DataFrame:
    """Build the trees and return the leaf members to compare, as ``group, key, payload`` rows."""
    frontier = shingle_sets.withColumn(
        "node", F.explode(F.sequence(F.lit(1), F.lit(num_trees).cast("long")))
    )
    small_leaves, large_leaves = [], []
    for _ in range(_MAX_DEPTH // _LEVELS_PER_SHUFFLE):
        for _ in range(_LEVELS_PER_SHUFFLE):
            frontier = _expand_tree_level(frontier, threshold)
        node_sizes = materialize_coalesced(
            frontier.groupBy("node").count().filter(F.col("count") > 1)
        )
        large_nodes = node_sizes.filter(F.col("count") > leaf_size)
        small_nodes = node_sizes.filter(F.col("count") <= leaf_size).select("node")
        small_leaves.append(
            lookup_join(frontier.select("node", "key"), small_nodes, ["node"])
        )
        if large_nodes.isEmpty():
            break
        frontier = materialize_coalesced(
            lookup_join(frontier, large_nodes.select("node"), ["node"])
        )
        with_uniformity = lookup_join(
            frontier, _estimate_node_uniformity(frontier, min_matches), ["node"]
        )
        large_leaves.append(with_uniformity.filter("uniform").drop("uniform"))
        frontier = with_uniformity.filter(~F.col("uniform")).drop("uniform")
    else:
        large_leaves.append(frontier)

    # Near duplicates co-occur in many nodes, so deduplicate leaves by their members
    # to compare each group only once.
    distinct_leaves = (
        union_all(small_leaves)
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("key")).alias("keys"))
        .groupBy("keys")
        .agg(F.min("node").alias("node"))
    )
    members = distinct_leaves.select("node", F.explode("keys").alias("key")).join(
        shingle_sets, "key"
    )
    return union_all([members, *large_leaves]).select(
        F.col("node").alias("group"), "key", F.col("signature").alias("payload")
    )


def _expand_tree_level(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each node's members to its child nodes.

    Random choices are derived from a hash of the node id, so all members agree without a shuffle.
    """
    num_branches = F.floor(1 / threshold + uniform("node"))
    branch_hash = F.xxhash64("node", "branch")
    minhash = F.substring(
        "signature",
        F.pmod(branch_hash, NUM_MINHASHES) * MINHASH_BYTES + 1,
        MINHASH_BYTES,
    )
    branched = members.withColumn(
        "branch", F.explode(F.sequence(F.lit(1), num_branches))
    )
    return branched.withColumn("node", F.xxhash64(branch_hash, minhash)).drop("branch")


def _estimate_node_uniformity(members: DataFrame, min_matches: int) -> DataFrame:
    """Flag each node as ``uniform`` if most pairs in a small random sample are candidate matches.

    This only decides whether a node is compared now or split further; stopping early loses no pairs.
    """

    def is_candidate(pair: Column) -> Column:
        def minhash_matches(offset: Column) -> Column:
            return pair[0].substr(offset, F.lit(MINHASH_BYTES)) == pair[1].substr(
                offset, F.lit(MINHASH_BYTES)
            )

        offsets = F.lit(list(range(1, NUM_MINHASHES * MINHASH_BYTES, MINHASH_BYTES)))
        return F.size(F.filter(offsets, minhash_matches)) >= min_matches

    sample_hashes = (
        F.xxhash64("signature", "node", F.lit(i))
        for i in range(_PAIRS_SAMPLED_PER_NODE)
    )
    pairs = F.array(
        *(
            F.array(F.min_by("signature", h), F.max_by("signature", h))
            for h in sample_hashes
        )
    )
    is_uniform = 2 * F.size(F.filter(pairs, is_candidate)) > _PAIRS_SAMPLED_PER_NODE
    return members.groupBy("node").agg(is_uniform.alias("uniform"))


def _attach_text_payloads(
    clusters: DataFrame, shingle_sets: DataFrame, docs: DataFrame
) -> DataFrame:
    """Attach one representative text as the ``payload`` of each set in a candidate ``group``."""
    candidates = lookup_join(
        shingle_sets.select("key", F.col("first.key").alias("document")),
        clusters,
        ["key"],
    )
    texts = docs.select(
        document_key().alias("document"), utf8_bytes("text").alias("payload")
    )
    candidate_texts = lookup_join(texts, candidates, ["document"])
    return candidate_texts.select(
        F.col("component").alias("group"), "key", "payload"
    ).distinct()
