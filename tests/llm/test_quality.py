import math
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rinkline.llm.fitting import sigmoid
from rinkline.llm.jobs import quality_grades
from rinkline.llm.quality import (
    NUM_BUCKETS,
    Features,
    GradeModel,
    fit_grade_model,
    grade_documents,
    ordinal_loss,
)
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    make_documents_df,
    make_dataframe,
    is_held_out,
    generate_text,
)

RATINGS_SCHEMA = "doc_id long, grade int"
NOISE_BY_GRADE = {1: 0.9, 2: 0.5, 4: 0.2, 5: 0.0}


def generate_noisy_text(seed, noise_rate):
    """Generate text in which each word is corrupted with probability `noise_rate`."""
    rng = random.Random(seed)
    return " ".join(
        f"{word.upper()}$$" if rng.random() < noise_rate else word
        for word in generate_text(f"{seed}", 150).split()
    )


def shape(word):
    char_classes = [
        (
            "A"
            if char.isupper()
            else "a" if char.isalpha() else "0" if char.isdigit() else "$"
        )
        for char in word
    ]
    return (
        frozenset(char_classes),
        char_classes[0],
        word[-1] if char_classes[-1] == "$" else "",
        min(len(word), 12) // 2,
    )


def unhashed_features(text):
    bigrams = list(pairwise([None, *text.split()]))
    counts = Counter()
    for previous, word in bigrams:
        repetition_feature = min(bigrams.count((previous, word)), 4), previous == word
        counts.update(
            [word, (previous and shape(previous), shape(word)), repetition_feature]
        )
    return {
        feature: math.sqrt(count / counts.total()) for feature, count in counts.items()
    }


def test_feature_hashing_preserves_pairwise_similarity():
    texts = [
        "",
        "la la la la la la Lo 12!",
        "Lo la, Lo\tla.\n",
        "x",
        "x",
        " ",
        "İß 漢字 😀 a1 1a",
        generate_text(1, 25),
    ]
    texts += [
        generate_text(1, 12).title(),
        "w" * 12 + " " + "v" * 40,
        "v" * 11 + " " + "w" * 12,
    ]
    features = Features.of(pa.array(texts))
    hashed = np.zeros((len(texts), NUM_BUCKETS))
    hashed[features.texts, features.buckets] = features.values
    unhashed = list(map(unhashed_features, texts))
    dot_products = [
        [
            sum(left[key] * right[key] for key in left.keys() & right.keys())
            for right in unhashed
        ]
        for left in unhashed
    ]
    assert hashed @ hashed.T == pytest.approx(np.array(dot_products), abs=1e-6)


def test_ordinal_loss_matches_cumulative_logit_formula_and_numerical_gradients():
    scores = np.array([-2.0, 0.3, 1.0, 4.0])
    thresholds = np.array([-1.0, 0.5])
    ranks = np.array([0, 1, 2, 1])
    weights = np.array([1.0, 2.0, 0.5, 1.0])
    cumulative_probs = np.column_stack(
        [np.zeros(4), sigmoid(thresholds - scores[:, None]), np.ones(4)]
    )
    loss, score_grad, threshold_grad = ordinal_loss(scores, thresholds, ranks, weights)
    assert loss == pytest.approx(
        -weights @ np.log(np.diff(cumulative_probs)[range(4), ranks])
    )
    perturbed_losses = [
        ordinal_loss(scores + delta[:4], thresholds + delta[4:], ranks, weights)[0]
        for delta in 1e-7 * np.eye(6)
    ]
    assert [*score_grad, *threshold_grad] == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-7, abs=1e-5
    )


def test_model_predicts_grades_of_unseen_texts(spark):
    grades = list(NOISE_BY_GRADE) * 75
    docs = make_documents_df(
        spark,
        [
            *(
                generate_noisy_text(n, NOISE_BY_GRADE[grade])
                for n, grade in enumerate(grades)
            ),
            *EDGE_CASE_TEXTS,
        ],
    )
    ratings = [*enumerate(grades[:240]), (0, grades[0]), (None, 1), (1, None), (300, 5)]
    model = fit_grade_model(docs, make_dataframe(spark, ratings, RATINGS_SCHEMA))
    assert (
        model.grades.tolist() == [1, 2, 4, 5] and (np.diff(model.thresholds) > 0).all()
    )
    lenient, strict = (
        collect_by_id(grade_documents(docs.withColumn("kept", lit(0)), model, grade))
        for grade in (3, 5)
    )
    unseen_ids = range(240, 300)
    assert (
        np.mean([abs(lenient[n].expected_grade - grades[n]) for n in unseen_ids]) < 0.15
    )
    assert [lenient[n].kept for n in unseen_ids] == [grades[n] >= 3 for n in unseen_ids]
    assert all(
        0 <= strict[n].tail_probability <= row.tail_probability <= 1
        for n, row in lenient.items()
    )
    assert not any(lenient[n].kept for n in (300, 301, 302))
    assert all(1 <= row.expected_grade <= 5 for row in strict.values())


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (0.0, 0.0, False)), ([(0, 3)], (3.0, 1.0, True))]
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, ratings, expected):
    docs = make_documents_df(spark, [generate_text(1), generate_text(2)])
    graded_df = grade_documents(
        docs,
        fit_grade_model(docs, make_dataframe(spark, ratings, RATINGS_SCHEMA)),
        min_grade=1,
    )
    assert (
        values(graded_df, "expected_grade", "tail_probability", "kept")
        == [expected] * 2
    )


def test_job_keeps_clean_documents_regardless_of_holdout_labels(spark, corpus):
    clean_flags = [doc_id % 4 > 0 for doc_id in range(200)]
    rows = [
        document(doc_id, generate_noisy_text(doc_id, 0 if is_clean else 0.8))
        for doc_id, is_clean in enumerate(clean_flags)
    ]
    labels = [
        (doc_id, int(is_clean != is_held_out(doc_id)), int(doc_id % 9 == 0))
        for doc_id, is_clean in enumerate(clean_flags)
    ]
    data_dir = corpus(
        documents=[*rows, document(200, generate_text("long", 200_000))], labels=labels
    )
    assert values(quality_grades(spark, data_dir), "doc_id", "kept") == list(
        enumerate([*clean_flags, True])
    )


def test_grades_match_reference_probabilities_for_duplicate_rows(spark):
    grades = np.array([1, 2, 4, 5])
    thresholds = np.array([-1.0, 0.2, 0.9])
    model = GradeModel(
        grades, thresholds, np.random.default_rng(0).normal(size=NUM_BUCKETS)
    )
    texts = [generate_text(1, 30), "la la la la Lo 12!", "x", generate_text(2, 3)]
    graded_rows = grade_documents(
        make_dataframe(spark, [document(*row) for row in enumerate(texts)] * 2),
        model,
        4,
    ).collect()
    assert sorted(row.text for row in graded_rows) == sorted(texts * 2)
    for row in graded_rows:
        features = Features.of(pa.array([row.text]))
        assert np.square(features.values).sum() == pytest.approx(1)
        score = sum(
            model.weights[bucket] * value
            for bucket, value in zip(features.buckets, features.values, strict=True)
        )
        grade_probs = np.diff([0, *(1 / (1 + np.exp(score - thresholds))), 1])
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            (grade_probs @ grades, grade_probs[2:].sum())
        )
