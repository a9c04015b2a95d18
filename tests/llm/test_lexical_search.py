import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkline.llm import jobs
from rinkline.llm.definitions import BM25_TOP_DOCUMENTS_SQL
from rinkline.llm.impact_lists import ImpactLists
from rinkline.llm.lexical_search import index_documents, search
from rinkline.operators import skew
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    make_documents_df,
    make_dataframe,
    generate_text,
    connect_to_corpus,
)

QUERY_SCHEMA = "item_id long, text string"


def terms(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def rank_by_brute_force(docs, queries, top_k=10):
    term_freqs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)

    def bm25_score(tf, query_terms):
        length_norm = 25 + 75 * tf.total() * len(term_freqs) // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in tf
        }
        return sum(
            idf.get(term, 0) * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
            for term in query_terms
        )

    rows = []
    for item_id, text in queries:
        top_docs = sorted(
            (-bm25_score(tf, terms(text)), doc_id) for doc_id, tf in term_freqs
        )[:top_k]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return rows


def make_posting_lists(impacts):
    """Build posting lists from a term-document impact matrix, where 0 means the term is absent."""
    term_ids, doc_indices = np.nonzero(impacts)
    min_impacts = np.where(impacts > 0, impacts, impacts.max() + 1).min(axis=0)
    return ImpactLists.of(
        np.bincount(term_ids, minlength=len(impacts)),
        doc_indices,
        impacts[term_ids, doc_indices],
        min_impacts,
    )


@given(
    st.integers(0, 10**6),
    st.integers(1, 12),
    st.sampled_from([1, 2, 5, 1000]),
    st.floats(0.01, 1),
)
@settings(max_examples=300, deadline=None)
def test_pruned_top_k_matches_exhaustive_scoring(seed, top_k, max_impact, density):
    rng = np.random.default_rng(seed)
    shape = rng.integers(1, 7), rng.integers(1, 600)
    impacts = rng.integers(1, max_impact + 1, shape) * (
        rng.random(shape) < density * rng.random((shape[0], 1))
    )
    weights = rng.integers(0, 4, shape[0])
    scores = weights @ impacts
    expected = [
        doc_index
        for doc_index in np.argsort(-scores, kind="stable")[:top_k]
        if scores[doc_index]
    ]
    result = make_posting_lists(impacts).best(np.arange(shape[0]), weights, top_k)
    assert (result.slots.tolist(), result.scores.tolist()) == (
        expected,
        scores[expected].tolist(),
    )


def test_search_terminates_early_once_top_k_is_final():
    impacts = np.random.default_rng(0).integers(1, 100, (3, 5000))
    impacts[:, 40:43] = [[1000], [1000], [0]]
    result = make_posting_lists(impacts).best(np.arange(3), np.ones(3, np.int64), 3)
    assert (
        result.slots.tolist() == [40, 41, 42]
        and result.postings_read < impacts.size / 100
    )


@pytest.mark.parametrize("many_queries", [False, True])
def test_segments_and_query_blocks_match_single_index_ranking(
    spark, monkeypatch, many_queries
):
    rng = random.Random(1)
    texts = (
        [generate_text(seed, rng.randint(1, 60)) for seed in range(300)]
        + ["Same OLD story"] * 30
        + EDGE_CASE_TEXTS
    )
    docs = [
        *enumerate([*texts, generate_text(7, 50_000) + " Needle"]),
        (None, "needle"),
        (305, texts[305]),
    ]
    query_texts = [
        *(generate_text(seed, 8) for seed in range(20)),
        "old, SAME-old",
        "NEEDLE",
        "unheard",
        generate_text(3, 3000),
        *EDGE_CASE_TEXTS,
    ]
    queries = [*enumerate(query_texts), (None, "story İß")]
    if many_queries:
        monkeypatch.setattr(skew, "BROADCAST_ROWS", 0)
    conflicting_df = make_dataframe(spark, docs, "doc_id long, text string").selectExpr(
        "*", "1 as term", "2 as score", "3 as segment"
    )
    result_df = search(
        index_documents(conflicting_df, segment_bytes=5000),
        make_dataframe(spark, queries + queries[:3], QUERY_SCHEMA).selectExpr(
            "*", "0 as query", "1 as rank"
        ),
        **({"block_terms": 400} if many_queries else {}),
    )
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert_same_rows(result_df.collect(), rank_by_brute_force(docs, queries))


@pytest.mark.parametrize(
    ("texts", "asked"),
    [([], ["a"]), (["a"], []), ([None, "?!"], ["a"]), (["a"], ["b", None])],
)
def test_search_without_matches_returns_no_rows(spark, texts, asked):
    assert (
        search(
            index_documents(make_documents_df(spark, texts)),
            make_dataframe(spark, enumerate(asked), QUERY_SCHEMA),
        ).collect()
        == []
    )


def test_stored_index_is_searchable_without_source_documents(spark, corpus, tmp_path):
    benchmark = [(1, "second")]
    path = str(tmp_path / "index")
    full_corpus_dir = corpus(
        documents=[document(1, "first"), document(2, "second")], benchmark=benchmark
    )
    for data_dir in (full_corpus_dir, corpus(benchmark=benchmark)):
        assert values(
            jobs.benchmark_search(spark, data_dir, index_path=path),
            "item_id",
            "rank",
            "doc_id",
        ) == [(1, 1, 2)]


def test_benchmark_search_matches_reference_sql(spark, sample_dir):
    expected = connect_to_corpus(sample_dir).sql(BM25_TOP_DOCUMENTS_SQL).fetchall()
    assert len(expected) > 100
    assert_same_rows(jobs.benchmark_search(spark, sample_dir).collect(), expected)
