"""Test SimHash fingerprints, the pivot join and connected components against brute-force implementations."""

import random
import re

import numpy as np
import pytest
import xxhash

from hireloom.llm import queries
from hireloom.llm.components import find_connected_components
from hireloom.llm.pivots import label_components, find_spanning_edges
from hireloom.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import documents, prose
from tests.support import assert_rows_equal, rows, read_records


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        edge for edge in edges if labels[edge[0]] != labels[edge[1]]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def brute_force_clusters(fingerprints, radius=4):
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def prints():
    """Return fingerprint chains with steps just inside and outside the Hamming radius, plus a dense cluster with a third of the rows."""
    rng, fingerprints = random.Random(0), []

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    for _ in range(80):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(4):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], rng.choice([3, 4, 4, 5]))
            )
    fingerprints += [
        flip_random_bits(fingerprints[0], rng.randint(1, 4)) for _ in range(200)
    ]
    return dict(
        enumerate(
            dict.fromkeys([0, 2**64 - 1, *rng.sample(fingerprints, len(fingerprints))])
        )
    )


@pytest.mark.parametrize("radius", [0, 4, 7])
def test_pivot_filter_preserves_connectivity(prints, radius):
    labels = label_components(
        np.array(list(prints.values()), np.uint64), radius
    ).tolist()
    assert {
        node: labels.index(label) for node, label in enumerate(labels)
    } == brute_force_clusters(prints, radius)


@pytest.mark.parametrize("bounds", [{}, {"cell_rows": 12, "max_divisions": 2}])
def test_splitting_and_tiling_oversized_cells_preserves_connectivity(
    spark, prints, bounds
):
    signed_fingerprints = (
        np.array(list(prints.values()), np.uint64).view(np.int64).tolist()
    )
    edges_df = find_spanning_edges(
        spark.createDataFrame(zip(signed_fingerprints), "fingerprint long"), 4, **bounds
    )
    assert reference_connected_components(
        prints, [tuple(map(signed_fingerprints.index, edge)) for edge in rows(edges_df)]
    ) == brute_force_clusters(prints)


def test_connected_components_of_path_and_star_graphs(spark, nothing_is_small):
    path = random.Random(1).sample(range(-10, 30), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (900, 900),
        (100, 500),
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = find_connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    assert_rows_equal(
        rows(components_df),
        [(node, root) for node, root in expected.items() if node != root],
    )


def test_handles_edge_case_rows(spark):
    long_text = prose(30_000, 1)
    texts = [
        None,
        "",
        " \n",
        "Two WORDS",
        "two\twords",
        "É",
        "é",
        long_text,
        long_text + " more",
        (4, "two words"),
        (None, "é"),
    ]
    docs_df = documents(
        spark,
        [*texts, (5, "É")],
        fingerprint=1,
        component_id=2,
        key=3,
        leads=4,
        leader=5,
    )
    expected = [
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 3),
        (4, 3),
        (4, 3),
        (5, 5),
        (5, 5),
        (6, 6),
        (7, 7),
        (8, 7),
        (None, 6),
    ]
    assert_rows_equal(
        rows(find_near_duplicate_groups(docs_df), "doc_id", "component_id"), expected
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(rows(deduplicated_df, "doc_id"), [(0,), (3,), (5,), (6,), (7,)])


@pytest.mark.parametrize("broadcast", [True, False])
def test_keeps_one_row_per_text_with_null_or_duplicate_ids(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("nothing_is_small")
    expected = [
        (1, "copied"),
        (2, "alone"),
        (3, "one"),
        (3, "other"),
        (None, "unnamed"),
        (None, "unnamed twice"),
    ]
    duplicates = [
        (2, "copied"),
        (None, "copied"),
        (None, "unnamed twice"),
        *[(3, "one")] * 20,
    ]
    assert_rows_equal(
        rows(drop_near_duplicates(documents(spark, duplicates + expected))), expected
    )


def test_query_matches_brute_force(spark, data_dir):
    fingerprints = {
        doc["doc_id"]: fingerprint(doc["text"])
        for doc in read_records(data_dir, "documents")
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_clusters(fingerprints).items()
    ]
    assert_rows_equal(rows(queries.near_duplicates(spark, data_dir)), expected)
