import math
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from rinkline.llm import jobs
from rinkline.llm.definitions import WORD_FREQUENCY_SCORES_SQL
from rinkline.llm.hidden_markov import END_SYMBOL, HiddenMarkov
from rinkline.llm.likelihood import SCORE_COLUMNS, fit_text_model, score_texts
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    document,
    make_documents_df,
    make_dataframe,
    is_held_out,
    generate_text,
    connect_to_corpus,
)

TEXTS = [
    generate_text(seed, 60, language) for seed in range(150) for language in SYLLABLES
]
BASE_COLUMNS = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score"]


def make_random_chain(num_states, num_symbols):
    initial_hmm = HiddenMarkov.first_guess(np.ones(num_symbols), num_states)
    return initial_hmm.reestimated(
        np.random.default_rng(0).random(initial_hmm.count_size) ** 4 * 50
    )


def reference_log_likelihood(hmm, sequence):
    total = 0.0
    alpha = np.eye(len(hmm.transitions))[0]
    for symbol in sequence:
        alpha = alpha @ hmm.transitions * hmm.emissions[:, symbol]
        total = total + math.log(alpha.sum())
        alpha = alpha / alpha.sum()
    return total


def query_frequency_scores(data_dir):
    connection = connect_to_corpus(data_dir)
    docs = connection.sql("SELECT * FROM documents").to_arrow_table()
    is_training = [not is_held_out(doc_id, 1) for doc_id in docs["doc_id"].to_pylist()]
    connection.register("training", docs.filter(pa.array(is_training, pa.bool_())))
    return connection.sql(WORD_FREQUENCY_SCORES_SQL).fetchall()


@pytest.fixture(scope="module")
def model(spark):
    return fit_text_model(make_documents_df(spark, TEXTS), common_words=300)


def test_likelihoods_and_counts_equal_sums_over_all_state_paths():
    hmm = make_random_chain(2, 4)
    sequences = [
        [1, 2, 3, 3, 1, END_SYMBOL],
        [END_SYMBOL],
        [2, END_SYMBOL],
        [3, 1, 1, 2, 2, 3, END_SYMBOL],
    ]
    log_likelihood = 0.0
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((3, 4))
    for sequence in sequences:
        paths = [
            np.array((0, *path)) for path in product(range(3), repeat=len(sequence))
        ]
        probs = [
            (hmm.transitions[p[:-1], p[1:]] * hmm.emissions[p[1:], sequence]).prod()
            for p in paths
        ]
        log_likelihood += math.log(total := sum(probs))
        for path, prob in zip(paths, probs, strict=True):
            np.add.at(transition_counts, (path[:-1], path[1:]), prob / total)
            np.add.at(emission_counts, (path[1:], sequence), prob / total)
    stream = np.concatenate(sequences)
    assert hmm.log_chances(stream).sum() == pytest.approx(log_likelihood, rel=1e-12)
    assert hmm.expected_counts(stream) == pytest.approx(
        [log_likelihood, *transition_counts.ravel(), *emission_counts.ravel()], abs=1e-4
    )


def test_long_sequence_likelihood_is_exact_across_chunks_even_with_slow_mixing():
    initial_hmm = HiddenMarkov.first_guess(np.ones(3), 2)
    counts = [0, 0, 9, 1, 1, 1e12, 0, 1, 0, 1e12, 1, 0, 0, 0, 5000, 5001, 0, 5001, 5000]
    stream = np.append(np.random.default_rng(1).integers(1, 3, 30_000), END_SYMBOL)
    for hmm in (initial_hmm.reestimated(np.array(counts)), make_random_chain(5, 3)):
        assert hmm.log_chances(stream).sum() == pytest.approx(
            reference_log_likelihood(hmm, stream), rel=1e-12
        )
        assert hmm.expected_counts(stream)[1:].sum() == pytest.approx(
            2 * len(stream), rel=1e-4
        )


def test_scores_match_reference_forward_algorithm(spark, model):
    word_counts = Counter(word for text in TEXTS for word in text.split())
    texts = [
        TEXTS[0],
        generate_text(999, 400, "east"),
        "never seen never",
        "",
        f"{TEXTS[1]} {TEXTS[2]}",
    ]
    words = sorted({*word_counts, *" ".join(texts).split()})
    symbols = dict(zip(words, model.common.look_up(pa.array(words))[0], strict=True))
    symbol_totals = Counter()
    for word, count in word_counts.items():
        symbol_totals[symbols[word]] += count + 0.5
    rows_by_id = collect_by_id(score_texts(make_documents_df(spark, texts), model))
    for doc_id, doc_words in enumerate(map(str.split, texts)):
        word_log_prob = sum(
            math.log((word_counts[word] + 0.5) / (symbol_totals[symbols[word]] + 0.5))
            for word in doc_words
        )
        expected = (
            reference_log_likelihood(
                model.chain, [*map(symbols.get, doc_words), END_SYMBOL]
            )
            + word_log_prob
        )
        assert rows_by_id[doc_id].score == pytest.approx(
            expected / math.log(10), rel=1e-10
        )
        assert (
            rows_by_id[doc_id].n_known
            == sum(word in word_counts for word in doc_words) + 1
        )


def test_training_increases_likelihood_and_beats_unigram_baseline_on_unseen_texts(
    spark, model
):
    assert all(later > earlier for earlier, later in pairwise(model.progress))
    unseen_texts = [generate_text(1000, 90, language) for language in SYLLABLES]
    mixed_text = " ".join(
        word
        for words in zip(*map(str.split, unseen_texts), strict=True)
        for word in words
    )
    *monolingual_rows, mixed_row = (
        row
        for _, row in sorted(
            collect_by_id(
                score_texts(
                    make_documents_df(spark, [*unseen_texts, mixed_text]), model
                )
            ).items()
        )
    )
    assert all(
        (row.score - row.base_score) / row.n_tokens > 0.3 for row in monolingual_rows
    )
    assert mixed_row.score < sum(row.score for row in monolingual_rows) - 100


def test_model_is_independent_of_partitioning(spark, model):
    refitted_model = fit_text_model(
        make_documents_df(spark, TEXTS[::-1]).repartition(20), common_words=300
    )
    assert (
        refitted_model.progress == pytest.approx(model.progress, rel=1e-5)
        and refitted_model.distinct == model.distinct
    )


def test_scores_every_row_and_preserves_other_columns(spark, model):
    rows = [
        (1, "th er", 7, "x"),
        (1, "th er", 7, "x"),
        (None, "TH\tEr ", None, None),
        (2, None, 0, ""),
        (3, "", 0, ""),
    ]
    scored_df = score_texts(
        make_dataframe(spark, rows, "doc_id long, text string, row long, score string"),
        model,
    )
    assert scored_df.columns == ["doc_id", "row", *SCORE_COLUMNS]
    *equivalent_rows, null_row, empty_row = scored_df.orderBy("doc_id").collect()
    assert [row[:2] for row in equivalent_rows] == [(None, None), (1, 7), (1, 7)]
    assert all(
        row[2:] == pytest.approx(equivalent_rows[0][2:]) for row in equivalent_rows
    )
    assert null_row[2:] == pytest.approx(empty_row[2:]) and (
        null_row.n_tokens,
        null_row.n_known,
    ) == (1, 1)


@pytest.mark.parametrize("training", ["some", "none", "nothing at all"])
def test_scores_are_finite_for_edge_case_texts_and_missing_training_data(
    spark, corpus, training
):
    texts = [
        *EDGE_CASE_TEXTS,
        "w" * 500,
        "W" * 500,
        "w" * 501,
        "w" * 500,
        generate_text(1, 100_000),
        *TEXTS[:20],
    ]
    doc_ids = [
        doc_id for doc_id in range(400) if training == "some" or is_held_out(doc_id, 1)
    ]
    data_dir = corpus(
        documents=(
            list(map(document, doc_ids, texts)) if training != "nothing at all" else []
        )
    )
    scored_rows = (
        jobs.document_likelihoods(spark, data_dir)
        .select(*BASE_COLUMNS, "score")
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in scored_rows], query_frequency_scores(data_dir)
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_job_matches_reference_sql_and_beats_baseline_on_held_out_documents(
    spark, sample_dir
):
    scored_pdf = jobs.document_likelihoods(spark, sample_dir).toPandas()
    assert_same_rows(
        list(scored_pdf[BASE_COLUMNS].itertuples(index=False)),
        query_frequency_scores(sample_dir),
    )
    assert scored_pdf.held_out.tolist() == [
        is_held_out(doc_id, 1) for doc_id in scored_pdf.doc_id
    ]
    totals = scored_pdf[scored_pdf.held_out].sum()
    assert (totals.score - totals.base_score) / totals.n_tokens > 0.2
