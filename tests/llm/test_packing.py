import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql.functions import lit

from rinkline.llm.packing import (
    pack_best_fit,
    build_sequences,
    pack_fewest_bins,
    pack_documents,
    pack_lengths,
)
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    make_dataframe,
    generate_text,
)

LENGTHS_SCHEMA = "doc_id long, source string, cluster long, length long"
LABEL_STRATEGY = st.none() | st.integers(0, 4)


def collect_bins(packed_df):
    bins = defaultdict(list)
    for piece in packed_df.filter("bin_id is not null").orderBy("bin_offset").collect():
        bins[piece.bin_id].append(piece)
    return list(bins.values())


def assert_valid_packing(bins, capacity):
    for pieces in bins:
        end_offsets = [piece.bin_offset + piece.n_tokens for piece in pieces]
        assert [piece.bin_offset for piece in pieces] == [
            0,
            *end_offsets[:-1],
        ] and end_offsets[-1] <= capacity
        for column in ("source", "cluster"):
            labels = [piece[column] for piece in pieces if piece[column] is not None]
            assert len(labels) == len(set(labels))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), LABEL_STRATEGY, LABEL_STRATEGY),
        min_size=1,
        max_size=40,
    )
)
def test_best_fit_assigns_each_item_to_fullest_compatible_bin(items):
    bins = []
    for (size, source, cluster), (bin_id, offset) in zip(
        items, pack_best_fit(*zip(*items, strict=True), 12), strict=True
    ):
        labels = {
            label
            for label in [("source", source), ("cluster", cluster)]
            if label[1] is not None
        }
        candidates = {
            i: used
            for i, (used, bin_labels) in enumerate(bins)
            if used + size <= 12 and not bin_labels & labels
        }
        if candidates:
            assert offset == candidates[bin_id] == max(candidates.values())
            bins[bin_id] = (offset + size, bins[bin_id][1] | labels)
        else:
            assert (bin_id, offset) == (len(bins), 0)
            bins.append((size, labels))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), LABEL_STRATEGY, LABEL_STRATEGY),
        min_size=1,
        max_size=40,
    )
)
def test_pack_fewest_bins_is_valid_and_no_worse_than_best_fit(items):
    columns = list(zip(*items, strict=True))
    bins = defaultdict(list)
    for (size, source, cluster), (bin_id, offset) in zip(
        items, pack_fewest_bins(*columns, 12).tolist(), strict=True
    ):
        bins[bin_id].append(
            Row(bin_offset=offset, n_tokens=size, source=source, cluster=cluster)
        )
    assert_valid_packing(map(sorted, bins.values()), 12)
    assert len(bins) <= len({bin_id for bin_id, _ in pack_best_fit(*columns, 12)})


@pytest.mark.parametrize("crowded", ["source", "cluster"])
def test_bin_utilization_stays_high_with_skewed_groups(spark, crowded):
    rng = random.Random(3)
    groups = [0 if n % 5 < 2 else n for n in range(2000)]
    labels = [
        (str(group), None) if crowded == "source" else (None, group) for group in groups
    ]
    rows = [(n, *label, rng.randint(1, 200)) for n, label in enumerate(labels)]
    bins = collect_bins(
        pack_lengths(make_dataframe(spark, rows, LENGTHS_SCHEMA), capacity=240)
    )
    assert_valid_packing(bins, 240)
    assert sum(row[-1] for row in rows) > 0.97 * 240 * len(bins)


def test_pooling_adds_few_bins_under_skew_and_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    sources = [f"s{rng.choice([0, n % 20, n % 19])}" for n in range(3000)]
    rows = [
        (n, source, rng.choice([-1, n, n]), rng.randint(1, 120))
        for n, source in enumerate(sources)
    ]
    packed_df = pack_lengths(
        make_dataframe(spark, rows, LENGTHS_SCHEMA), capacity=100, pool_pieces=1000
    )
    bins = collect_bins(packed_df)
    assert_valid_packing(bins, 100)
    assert sum(piece.n_tokens for pieces in bins for piece in pieces) == sum(
        row[-1] for row in rows
    )
    assert len(bins) < 1.02 * len(
        collect_bins(
            pack_lengths(
                make_dataframe(spark, rows, LENGTHS_SCHEMA), 100, pool_pieces=10_000
            )
        )
    )
    assert values(
        pack_lengths(
            make_dataframe(spark, rows[::-1], LENGTHS_SCHEMA).repartition(7), 100, 1000
        )
    ) == values(packed_df)


def test_packing_handles_duplicate_rows_and_nulls(spark):
    rows = [(1, None, 5, 3)] * 9 + [
        (None, None, None, 25),
        (2, "a", 1, None),
        (3, "a", 1, 0),
        (4, "a", 1, 20),
    ]
    packed_df = pack_lengths(
        make_dataframe(spark, rows, LENGTHS_SCHEMA), capacity=10, pool_pieces=4
    )
    assert_valid_packing(collect_bins(packed_df), 10)
    assert values(packed_df, "doc_id", "piece", "token_start", "n_tokens") == [
        *[(None, 0, 0, 10), (None, 1, 10, 10), (None, 2, 20, 5)],
        *[(1, 0, 0, 3)] * 9,
        *[(2, 0, 0, 0), (3, 0, 0, 0), (4, 0, 0, 10), (4, 1, 10, 10)],
    ]
    assert values(packed_df.filter("bin_id is null"), "doc_id") == [(2,), (3,)]


def test_sequences_round_trip_all_document_tokens(spark, encoding):
    texts = [
        *(generate_text(n % 25, 1 + n % 25) for n in range(60)),
        generate_text("long", 20_000),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_dataframe(
        spark, [document(n, text, source=f"s{n % 7}") for n, text in enumerate(texts)]
    )
    conflicting_columns = {
        name: lit(0) for name in ("cluster", "length", "piece", "bin_id", "position")
    }
    layout_df = pack_documents(
        docs.withColumns(conflicting_columns), encoding, capacity=64, pool_pieces=500
    )
    bins = collect_bins(layout_df)
    sequences = collect_by_id(build_sequences(docs, layout_df, encoding), "bin_id")
    assert_valid_packing(bins, 64)
    assert all(
        len({texts[piece.doc_id] for piece in pieces}) == len(pieces) for pieces in bins
    )
    assert all(
        sequences[pieces[0].bin_id].doc_ids == [piece.doc_id for piece in pieces]
        for pieces in bins
    )
    tokens_by_doc = defaultdict(list)
    for piece in sorted(
        (piece for pieces in bins for piece in pieces), key=lambda piece: piece.piece
    ):
        tokens_by_doc[piece.doc_id] += sequences[piece.bin_id].tokens[
            piece.bin_offset :
        ][: piece.n_tokens]
    assert [tokens_by_doc[n] for n in range(len(texts))] == [
        encoding.encode_ordinary(text or "") for text in texts
    ]
    assert sum(len(sequence.tokens) for sequence in sequences.values()) == sum(
        map(len, tokens_by_doc.values())
    )
