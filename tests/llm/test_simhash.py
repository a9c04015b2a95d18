import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, flatten, lit

from rinkline.llm.components import connected_components
from rinkline.llm.gray_index import (
    build_pages,
    find_similarity_edges,
    find_candidate_page_pairs,
    deliveries,
    gray_rank,
)
from rinkline.llm.jobs import near_duplicates
from rinkline.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from rinkline.runtime import checkpoint
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    make_dataframe,
    insert_passages,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(count, edges):
    parents = list(range(count))

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(count)]


def find_all_close_pairs(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    ).tolist()


def make_fingerprint_df(spark, fingerprints):
    return make_dataframe(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "id long, fingerprint long",
    )


def test_gray_order_changes_one_bit_at_a_time(spark):
    fingerprints_df = make_fingerprint_df(spark, np.arange(64, dtype=np.uint64) << 58)
    ordered_ids = np.array(
        [
            row.id
            for row in fingerprints_df.orderBy(gray_rank(col("fingerprint"))).collect()
        ]
    )
    assert ordered_ids[0] == 0 and set(
        np.bitwise_count(ordered_ids[1:] ^ ordered_ids[:-1])
    ) == {1}


@pytest.mark.parametrize(
    ("page_rows", "distance"), [(4096, 4), (100, 4), (5, 4), (64, 2), (300, 7)]
)
def test_similarity_edges_yield_same_components_as_brute_force(
    spark, page_rows, distance
):
    rng = np.random.default_rng(page_rows)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64).tolist() + [0, 2**64 - 1]
    for _ in range(900):
        flipped_bits = rng.choice(
            64, distance + rng.integers(-1, 2), replace=False
        ).tolist()
        fingerprints.append(
            fingerprints[rng.integers(len(fingerprints))]
            ^ sum(1 << bit for bit in flipped_bits)
        )
    dense_cluster = [
        fingerprints[0] ^ sum(1 << 7 * bit for bit in range(9) if mask >> bit & 1)
        for mask in range(400)
    ]
    fingerprints = rng.permutation(
        np.unique(np.array(fingerprints + dense_cluster, np.uint64))
    )
    edges = find_similarity_edges(
        make_fingerprint_df(spark, fingerprints), distance, page_rows
    ).collect()
    assert reference_connected_components(
        len(fingerprints), edges
    ) == reference_connected_components(
        len(fingerprints), find_all_close_pairs(fingerprints, distance)
    )
    if page_rows > len(fingerprints):
        assert (
            len(edges)
            < 3 * len(fingerprints)
            < len(find_all_close_pairs(fingerprints, distance))
        )


def test_most_page_pairs_are_pruned(spark):
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    pages_df = build_pages(make_fingerprint_df(spark, fingerprints), page_rows=40)
    assert (
        find_candidate_page_pairs(pages_df, page_count=500, max_distance=4).count()
        < 0.1 * 3 * 500 * 499 / 2
    )


def test_pages_are_replicated_per_block_instead_of_per_pair(spark):
    fingerprints_df = spark.range(4096 * 16).selectExpr(
        "id", "xxhash64(id) as fingerprint"
    )
    pairs_df = checkpoint(
        find_candidate_page_pairs(
            checkpoint(build_pages(fingerprints_df, page_rows=16)),
            page_count=4096,
            max_distance=4,
        )
    )
    pair_replication = (2 * pairs_df.count() - 3 * 4096) / 4096
    block_replication = deliveries(pairs_df).count() / 4096
    assert block_replication < pair_replication / 4


def test_hot_page_comparisons_are_split_across_tasks(spark):
    pairs = [(0, 0, right) for right in range(400)] + [
        (0, 3, 3),
        (0, 3, 9),
        (0, 5, 9),
        (21, 0, 1),
    ]
    assignments_df = checkpoint(
        deliveries(
            make_dataframe(spark, pairs, "rotation int, left long, right long"),
            4,
            guest_pages=20,
        )
    )
    assert (
        values(assignments_df.selectExpr("rotation", "explode(hosts)", "node")) == pairs
    )
    tasks_df = assignments_df.groupBy("rotation", "block", "share").agg(
        F.count("*"),
        expr("collect_set(if(is_host, node, null))"),
        flatten(collect_list("hosts")),
    )
    assert all(
        size <= 40 and set(assigned_hosts) == set(required_hosts)
        for *_, size, assigned_hosts, required_hosts in tasks_df.collect()
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    nodes = np.random.default_rng(1).permutation(900).tolist()
    edges = [
        *zip(nodes[:99], nodes[1:100], strict=True),
        *((nodes[100], node) for node in nodes[101:800]),
    ]
    edges += [(nodes[850], nodes[850]), *edges[:5], edges[7][::-1]]
    roots = dict(
        connected_components(
            make_dataframe(spark, edges, "node long, other long")
        ).collect()
    )
    assert [
        roots.get(node, node) for node in range(900)
    ] == reference_connected_components(900, edges)


def test_job_matches_brute_force_comparison(spark, corpus):
    long_text = generate_text("shared", 1500)
    texts = [
        *(generate_text(n, n) for n in range(20)),
        *(insert_passages(long_text, *["x"] * n) for n in range(12)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        long_text.upper(),
        "É a",
        "é a",
        "A\tb",
        "a b",
        "la " * 40_000,
        *[generate_text("copied")] * 30,
    ]
    fingerprints = [reference_fingerprint(text) for text in texts]
    roots = reference_connected_components(
        len(fingerprints), find_all_close_pairs(fingerprints, 4)
    )
    result_df = near_duplicates(
        spark, corpus(documents=[document(*row) for row in enumerate(texts)])
    )
    assert values(result_df) == [
        (doc_id, f"{fingerprint:016x}", roots[doc_id])
        for doc_id, fingerprint in enumerate(fingerprints)
    ]
    assert len(set(roots)) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(spark):
    first_text = generate_text(1)
    second_text = generate_text(2)
    rows = [
        (5, first_text),
        (3, first_text),
        (3, first_text),
        (None, first_text),
        (None, generate_text(3)),
        (4, second_text),
        (8, None),
        (7, ""),
    ]
    docs = make_dataframe(spark, [document(*row) for row in rows])
    docs = docs.withColumns(
        {
            name: lit(1)
            for name in ("fingerprint", "component_id", "listed_id", "turn", "salt")
        }
    )
    expected_groups = [
        (None, None),
        (None, 3),
        (3, 3),
        (3, 3),
        (4, 4),
        (5, 3),
        (7, 7),
        (8, 7),
    ]
    assert (
        values(find_near_duplicate_groups(docs), "doc_id", "component_id")
        == expected_groups
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "turn") == [
        (None, 1),
        (None, 1),
        (3, 1),
        (4, 1),
        (7, 1),
    ]
