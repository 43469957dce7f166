import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    documents,
    generate_text,
    reference_component_labels,
    split_words,
)
from tests.support import assert_matches_sql, assert_rows
from tillsight.frames import from_rows
from tillsight.llm.chosen_path import (
    drop_near_duplicates,
    find_near_duplicates,
    plan_search,
)
from tillsight.llm.components import connected_components
from tillsight.llm.group_links import find_spanning_edges
from tillsight.llm.queries import document_duplicates
from tillsight.llm.queries_sql import SHINGLE_COMPONENTS_SQL


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def brute_force_near_duplicates(texts, width, threshold_percent):
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        for words in (split_words(text, lower=True) for text in texts)
    ]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right)) * 100
        >= threshold_percent * (len(left) + len(right) - overlap)
    ]
    labels = reference_component_labels(len(texts), edges)
    return [
        (n, len(shingle_sets[n]), label, n == label) for n, label in enumerate(labels)
    ]


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        document_duplicates(spark, sample_dir), sample_dir, SHINGLE_COMPONENTS_SQL
    )


def test_clusters_chains_and_shared_passages_match_brute_force(spark, either_route):
    passage = generate_text(1, 100)
    chain = [generate_text(2, 150)]
    for step in range(30):
        chain.append(apply_random_edits(chain[-1], 3, step))
    cluster = [
        apply_random_edits(generate_text(0, 150), seed % 6, seed) for seed in range(200)
    ]
    overlapping_texts = [
        f"{passage} {generate_text(seed, 15 + seed % 40)}" for seed in range(100, 250)
    ]
    texts = random.Random(0).sample([*cluster, *chain, *overlapping_texts], 381)
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), leaf_size=8, block_rows=40
    )
    assert_rows(result.drop("key"), brute_force_near_duplicates(texts, 5, 80))


def test_matches_pairs_at_similarity_threshold_but_not_below(spark):
    texts = []
    for seed in range(400):
        words = generate_text(seed, 102).split()
        texts += [" ".join(words), " ".join(words[: 87 - seed % 2])]
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), width=3, threshold=0.85
    )
    dropped_df = result.filter("NOT kept").select("doc_id", "component_id")
    assert_rows(
        dropped_df, [(original_id + 1, original_id) for original_id in range(0, 800, 4)]
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (None, generate_text(9, 80)),
        (20, generate_text(12, 90)),
        (21, generate_text(7, 59_000)),
    ]
    docs = documents(spark, rows)
    result = find_near_duplicates(docs)
    assert result.count() == len(rows)
    assert_rows(
        result.filter("NOT kept").select("doc_id", "component_id"),
        [(5, 4), (2**63 - 1, 9), (None, 9), (None, 20), (21, 7)],
    )
    assert_rows(
        result.filter("n_shingles = 0").select("doc_id"), [(1,), (2,), (3,), (None,)]
    )
    deduplicated_df = drop_near_duplicates(docs, result)
    expected_ids = [1, 2, 3, 4, 6, 7, 8, 9, 10, 10, None, -(2**63), 20]
    assert_rows(deduplicated_df.select("doc_id"), zip(expected_ids))
    assert_preserves_other_columns(deduplicated_df)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert drop_near_duplicates(docs, find_near_duplicates(docs)).count() == 0


def test_higher_recall_requires_more_trees_and_looser_filter():
    (strict_cutoff, low_recall_trees), (loose_cutoff, high_recall_trees) = plan_search(
        0.8, 0.9
    ), plan_search(0.8, 0.9999)
    assert low_recall_trees < high_recall_trees and loose_cutoff < strict_cutoff
    assert plan_search(1.0, 0.999) == (128, 1)


@pytest.mark.parametrize("links_per_task", [30, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(200)] + [(300, n) for n in range(300, 500)]
    edges += [(rng.randrange(500, 900), rng.randrange(500, 900)) for _ in range(200)]
    components_df = connected_components(
        from_rows(spark, edges, "key long, other long"), links_per_task
    )
    rows = components_df.collect()
    labels = reference_component_labels(900, edges)
    assert sorted(key for key, _ in rows) == sorted(
        {n for a, b in edges if a != b for n in (a, b)}
    )
    pairs = {(labels[key], component) for key, component in rows}
    assert (
        len(pairs)
        == len({label for label, _ in pairs})
        == len({component for _, component in pairs})
    )


def test_blockwise_comparison_of_large_group_matches_all_pairs_components(spark):
    positions = [*range(0, 120, 2), *[500] * 80, *range(1000, 1600, 10), 1001, 1589]

    def are_close(payloads):
        values = np.array([int(payload) for payload in payloads])
        return abs(values[:, None] - values) <= 2

    rows = [(7, key, b"%d" % position) for key, position in enumerate(positions)]
    members_df = from_rows(spark, rows, "group long, key long, payload binary")
    edges = find_spanning_edges(members_df, are_close, block_rows=16).collect()
    all_pairs = zip(*np.nonzero(are_close(positions)), strict=True)
    assert reference_component_labels(
        len(positions), edges
    ) == reference_component_labels(len(positions), all_pairs)
