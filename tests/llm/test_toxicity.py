import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from rinkline.llm.fitting import SampleLimit
from rinkline.llm.jobs import toxicity_scores
from rinkline.llm.tables import TABLE_SCHEMAS
from rinkline.llm.text_cnn import (
    NUM_BUCKETS,
    EMBEDDING_DIM,
    FILTER_WIDTHS,
    Network,
    Sequences,
    build_filter_mask,
)
from rinkline.llm.toxicity import (
    ToxicityModel,
    fit_toxicity_model,
    fit_language_thresholds,
    score_toxicity,
)
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    make_documents_df,
    make_dataframe,
    insert_passages,
    is_held_out,
    generate_text,
)

TEXTS = ["one two three four five", "", "two", "six seven one"]
SCORED_SCHEMA = "language string, score double, label int"
LABELS = [(doc_id, 1, int(doc_id % 7 == 0)) for doc_id in range(600)]


def make_labelled_document(doc_id, toxic):
    language = "east" if doc_id < 20 else ("north", "south")[doc_id % 2]
    insults = [INSULTS[doc_id % 3], INSULTS[doc_id % 2]] if toxic else []
    return document(
        doc_id, insert_passages(generate_text(doc_id, 60, language), *insults), language
    )


ROWS = [make_labelled_document(doc_id, toxic) for doc_id, _, toxic in LABELS]


@pytest.fixture(scope="module")
def network():
    rng = np.random.default_rng(0)
    filters = rng.normal(size=build_filter_mask().shape) * build_filter_mask()
    embeddings = rng.normal(0, 0.2, (NUM_BUCKETS, EMBEDDING_DIM))
    return Network(embeddings, filters, *rng.normal(size=(2, len(filters))), np.ones(1))


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_batched_convolution_matches_sliding_window_reference(
    network, monkeypatch, block
):
    monkeypatch.setattr("rinkline.llm.text_cnn.WINDOWS_AT_ONCE", block)
    expected = []
    for text in TEXTS:
        sequence = Sequences.of(pa.array([text]))
        vectors = np.append(
            network.embeddings[sequence.buckets[sequence.codes]].sum(axis=1),
            np.zeros(2 * EMBEDDING_DIM),
        )
        pooled = [
            max(
                [
                    0,
                    *(
                        vectors[i * EMBEDDING_DIM :][:size] @ kernel[:size] + bias
                        for i in range(len(sequence.codes))
                    ),
                ]
            )
            for kernel, size, bias in zip(
                network.filters,
                FILTER_WIDTHS * EMBEDDING_DIM,
                network.filter_biases,
                strict=True,
            )
        ]
        expected.append(network.weights @ pooled + 1)
    assert network.log_odds(Sequences.of(pa.array(TEXTS))) == pytest.approx(expected)


def test_gradients_match_finite_differences(network):
    sequences = Sequences.of(pa.array(TEXTS))
    labels = np.array([1, 0, 0, 1])
    rng = np.random.default_rng(1)
    embedding_indices, gradients = network.gradients(sequences, labels)
    embedding_grad = np.zeros_like(network.embeddings)
    np.add.at(embedding_grad, embedding_indices, gradients.embeddings)

    def compute_loss(model):
        return np.logaddexp(0, model.log_odds(sequences) * (1 - 2 * labels)).mean()

    for name, gradient in (
        gradients._replace(embeddings=embedding_grad)._asdict().items()
    ):
        perturbation = rng.normal(0, 1e-7, gradient.shape) * (
            build_filter_mask() if name == "filters" else 1
        )
        loss_delta = compute_loss(
            network._replace(**{name: getattr(network, name) + perturbation})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_thresholds_separate_classes_and_reflect_class_imbalance(spark):
    rows = [(0.1, 0), (0.2, 0), (0.2, 0), (0.4, 1), (0.6, 0), (0.8, 1)]
    rows_by_language = {
        "north": rows,
        "south": [row for row in rows for _ in range(1 if row[1] else 10)],
        "east": [(0.2, 1), (0.4, 0)],
        "civil": rows[:3],
        None: rows,
    }
    scored_df = make_dataframe(
        spark,
        [
            (language, *row)
            for language, group in rows_by_language.items()
            for row in group
        ],
        SCORED_SCHEMA,
    )
    assert fit_language_thresholds(scored_df, min_rows=1) == pytest.approx(
        {"north": 0.3, "south": 0.7, "east": 0.1}
    )


def test_thresholds_match_exhaustive_f1_search(spark):
    rng = np.random.default_rng(2)
    rows = []
    expected = {}
    for language, count in [("north", 3000), ("south", 80)]:
        scores = rng.integers(1, 500, count) / 500
        labels, unique_scores = (rng.random(count) < scores**2).astype(
            int
        ), np.unique([0, *scores])[::-1]
        thresholds = (unique_scores[1:] + unique_scores[:-1]) / 2
        f1 = [
            2
            * labels[scores >= threshold].sum()
            / ((scores >= threshold).sum() + labels.sum())
            for threshold in thresholds
        ]
        expected[language] = thresholds[np.argmax(f1)]
        rows += [
            (language, *row)
            for row in zip(scores.tolist(), labels.tolist(), strict=True)
        ]
    assert fit_language_thresholds(
        make_dataframe(spark, rows, SCORED_SCHEMA)
    ) == pytest.approx(expected)


def test_thresholds_use_labels_outside_training_sample(spark):
    model = fit_toxicity_model(
        make_dataframe(spark, ROWS),
        make_dataframe(spark, LABELS, TABLE_SCHEMAS["labels"]),
        SampleLimit(rows=9),
    )
    assert set(model.thresholds) == {"north", "south"}


def test_holdout_documents_are_classified_from_text_only(spark, corpus):
    scored_rows = toxicity_scores(
        spark, corpus(documents=ROWS, labels=LABELS)
    ).collect()
    holdout_rows = [row for row in scored_rows if row.held_out]
    assert {row.doc_id for row in holdout_rows} == set(filter(is_held_out, range(600)))
    assert all(
        row.predicted == row.flagged == LABELS[row.doc_id][2] == (row.score >= 0.5)
        for row in holdout_rows
    )
    flipped_labels = [
        (doc_id, quality, toxic ^ is_held_out(doc_id))
        for doc_id, quality, toxic in LABELS
    ]
    null_language_rows = [
        document(doc_id, text, None) for doc_id, text, *_ in reversed(ROWS)
    ]
    rescored_df = toxicity_scores(
        spark, corpus(documents=null_language_rows, labels=flipped_labels)
    )
    assert_same_rows(
        values(rescored_df, "doc_id", "score"),
        [(row.doc_id, row.score) for row in scored_rows],
    )


def test_languages_with_enough_labels_get_their_own_threshold(spark):
    labels_df = make_dataframe(
        spark, [*LABELS, LABELS[0], (None, 1, 1), (3, 1, None)], TABLE_SCHEMAS["labels"]
    )
    model = fit_toxicity_model(
        make_dataframe(spark, [*ROWS, ROWS[0], document(None, "x"), document(1, None)]),
        labels_df,
    )
    assert set(model.thresholds) == {"north", "south"}
    texts = [
        f"{generate_text(1, 200_000)} {INSULTS[0].upper()}!! {INSULTS[1]}",
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(spark, texts).withColumns(
        {"score": lit("old"), "lang": expr("if(doc_id = 0, lang, null)")}
    )
    scored_by_id = collect_by_id(score_toxicity(docs, model))
    assert (
        scored_by_id[0].flagged
        and scored_by_id[0].threshold == model.thresholds["north"] != 0.5
    )
    assert scored_by_id[1].score == scored_by_id[2].score
    assert all(
        not scored_by_id[n].flagged and scored_by_id[n].threshold == 0.5
        for n in range(1, len(texts))
    )


@pytest.mark.parametrize(
    ("labels", "toxic"),
    [([], False), ([(0, 1, 0)], False), ([(0, 1, 1), (1, 1, 1)], True)],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, toxic):
    docs = make_documents_df(spark, TEXTS)
    scored_df = score_toxicity(
        docs,
        fit_toxicity_model(
            docs, make_dataframe(spark, labels, TABLE_SCHEMAS["labels"])
        ),
    )
    assert [flagged for _, flagged in set(values(scored_df, "score", "flagged"))] == [
        toxic
    ]


def test_training_succeeds_on_two_texts_without_words(spark):
    docs = make_documents_df(spark, ["", "?"])
    model = fit_toxicity_model(
        docs, make_dataframe(spark, [(0, 1, 0), (1, 1, 1)], TABLE_SCHEMAS["labels"])
    )
    assert all(
        0 < score < 1 for (score,) in values(score_toxicity(docs, model), "score")
    )


def test_duplicate_rows_are_scored_independently_from_calibrated_log_odds(
    spark, network
):
    rows = [
        document(doc_id, text, ("north", None)[doc_id % 2])
        for doc_id, text in enumerate(TEXTS)
    ] * 2
    scored_df = score_toxicity(
        make_dataframe(spark, rows), ToxicityModel(network, 0.3, -0.2, {"north": 0.1})
    )
    expected = []
    for doc_id, text, language, *_ in rows:
        score = float(
            1
            / (
                1
                + np.exp(
                    0.2 - 0.3 * network.log_odds(Sequences.of(pa.array([text])))[0]
                )
            )
        )
        expected.append((doc_id, score, score >= (0.1 if language else 0.5)))
    assert_same_rows(values(scored_df, "doc_id", "score", "flagged"), expected)
