"""Tests for SimHash clustering and its connected components step, checked against brute-force references."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from gridmarket.llm import simhash
from gridmarket.llm.components import connected_components, find_local_roots
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    to_sorted_tuples,
    documents,
    random_text,
)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def close(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_clustered_fingerprints(seed, n_clusters=4, cluster_size=120):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 7)))
        for _ in iter(int, 1)
    )
    return sorted(
        {
            to_signed_int64(centre ^ next(flip_masks))
            for centre in centres
            for _ in range(cluster_size)
        }
    )


@pytest.fixture(scope="module")
def rows():
    variants = [
        (10 * base + n, random_text(base, 400) + " " + random_text(99 + n, 2 * n))
        for base in range(8)
        for n in range(10)
    ]
    return [
        *variants,
        *EDGE_CASE_ROWS,
        (500, random_text(1, 400).upper()),
        (501, random_text(50, 30_000)),
    ]


def test_clusters_match_all_pairs_reference(spark, rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = reference_connected_components(
        distinct_fingerprints, close(distinct_fingerprints, 4)
    )
    expected = [
        (
            doc_id,
            fingerprint,
            min(
                (
                    i
                    for i, other in doc_fingerprints
                    if roots[other] == roots[fingerprint] and i is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert len(set(roots.values())) < len(distinct_fingerprints) - 20
    assert to_sorted_tuples(
        simhash.cluster_near_duplicates(documents(spark, rows))
    ) == to_sorted_tuples(expected)

    docs = documents(spark, rows)
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    min_id_by_root = {roots[fingerprint]: min_id for _, fingerprint, min_id in expected}
    assert to_sorted_tuples(
        (roots[reference_fingerprint(row.text)], row.doc_id)
        for row in deduplicated.collect()
    ) == to_sorted_tuples(min_id_by_root.items())


@pytest.mark.parametrize(
    ("distance", "block_rows"), [(4, 512), (4, 8), (2, 16), (6, 64)]
)
def test_spanning_edges_yield_same_components_as_close_pairs(
    spark, distance, block_rows
):
    fingerprints = make_clustered_fingerprints(distance)
    df = spark.createDataFrame([(value,) for value in fingerprints], "fingerprint long")
    edges = to_sorted_tuples(simhash.find_spanning_edges(df, distance, block_rows))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, close(fingerprints, distance))


@pytest.mark.parametrize("distance", range(8))
def test_close_pairs_always_share_a_shard(distance):
    layouts = simhash.get_shard_layouts(distance)
    for changed in combinations(range(8), distance):
        assert any(set(layout).isdisjoint(changed) for layout in layouts)


def test_count_filter_finds_every_close_pair_within_tiles():
    fingerprints = make_clustered_fingerprints(1)
    left, right = simhash.find_close_pairs(
        np.array(fingerprints), np.array([1, 99, len(fingerprints) - 100]), 4
    )
    actual = {
        (fingerprints[i], fingerprints[j]) for i, j in zip(left, right, strict=True)
    }
    assert actual == {*close(fingerprints[1:100], 4), *close(fingerprints[100:], 4)}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((999, leaf) for leaf in range(500, 700)),
        (7, 7),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    expected = reference_connected_components(range(1400), edges)
    actual = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (node, root) for node, root in expected.items() if node != root
    )
    assert find_local_roots(1400, *np.array(edges).T).tolist() == list(
        expected.values()
    )


def test_handles_empty_input(spark):
    assert simhash.cluster_near_duplicates(documents(spark, [])).collect() == []
