from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from rinkline.llm.jobs import document_languages
from rinkline.llm.language import (
    LanguageModel,
    Lattice,
    PieceTrie,
    fit_language_model,
    identify_language,
    filter_by_language,
    split_into_byte_runs,
)
from rinkline.llm.vocabulary import MULTILINGUAL_RANKS_FILE, read_ranks
from tests.comparing import values
from tests.llm.corpus import (
    SYLLABLES,
    collect_by_id,
    document,
    make_documents_df,
    make_dataframe,
    is_held_out,
    generate_text,
)

PIECES = [
    piece.encode() for piece in (" ", "a", "b", " a", "ab", "aba", "bb", " abab", "é")
] + [b"\xc3", b"\xa9"]
WORDS = ["abab", "b", "ababbbaba", "aéb"]
LATTICE = Lattice(PieceTrie.of(PIECES), split_into_byte_runs(pa.array(WORDS))[0])
LOG_PROBS = np.log(np.random.default_rng(0).dirichlet(np.ones(300), 2).T)
ROWS = [
    document(n, generate_text(n, 6 + n % 40, lang), lang)
    for n, lang in enumerate(list(SYLLABLES) * 50)
]


def enumerate_segmentations(remaining):
    if not remaining:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if remaining.startswith(piece):
            yield from (
                [piece_id, *suffix_ids]
                for suffix_ids in enumerate_segmentations(remaining[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_dataframe(
        spark, [*ROWS, document(-1, None), document(-2, "?", None)]
    )
    return fit_language_model(docs_df, read_ranks(MULTILINGUAL_RANKS_FILE))


def test_forward_algorithm_sums_all_segmentations():
    paths_by_word = [enumerate_segmentations(f" {word}".encode()) for word in WORDS]
    expected = np.array(
        [
            np.logaddexp.reduce([LOG_PROBS[path].sum(axis=0) for path in paths])
            for paths in paths_by_word
        ]
    )
    assert LATTICE.log_likelihoods(LOG_PROBS) == pytest.approx(expected)


def test_expected_piece_counts_weight_segmentations_by_posterior():
    expected = Counter()
    for frequency, word in enumerate(WORDS, 1):
        paths = list(enumerate_segmentations(f" {word}".encode()))
        probs = np.exp([LOG_PROBS[path, 0].sum() for path in paths])
        for path, posterior in zip(paths, probs / probs.sum(), strict=True):
            for piece_id in path:
                expected[piece_id] += frequency * posterior
    actual = LATTICE.expected_uses(LOG_PROBS[:, 0], np.arange(1, 5))
    assert actual == pytest.approx([expected[piece_id] for piece_id in range(300)])


def test_held_out_documents_are_identified_without_label_leakage(spark, corpus):
    predictions = values(document_languages(spark, corpus(documents=ROWS)))
    assert [row[:3] for row in predictions] == [
        (row[0], is_held_out(row[0]), row[2]) for row in ROWS
    ]
    assert all(0.5 < row[3] <= 1 for row in predictions)
    mislabelled = [
        document(n, text, "other" if is_held_out(n) else lang)
        for n, text, lang, *_ in ROWS
    ]
    assert (
        values(document_languages(spark, corpus(documents=mislabelled[::-1])))
        == predictions
    )


def test_identify_language_handles_edge_case_texts(spark, model):
    texts = [
        None,
        "",
        "12 34 !!",
        "совсем другой язык без общих слогов",
        generate_text(1, 9, "east").upper(),
        "tion" * 250_000,
    ]
    texts.append(generate_text(2, 1_000) + " " + generate_text(3, 200_000, "south"))
    predictions = collect_by_id(
        identify_language(
            make_documents_df(spark, texts).withColumn("score", lit("old")), model
        )
    )
    assert [(predictions[n].lang_pred, predictions[n].score) for n in range(3)] == [
        ("und", 0.0)
    ] * 3
    assert predictions[3].lang_pred in SYLLABLES and predictions[3].score < 0.01
    assert [predictions[n].lang_pred for n in (4, 5, 6)] == ["east", "north", "south"]


def test_filter_keeps_only_confidently_identified_rows(spark, model):
    docs_df = make_documents_df(
        spark, [generate_text(1), None, "42", "совсем другой язык", generate_text(1)]
    ).withColumn("accepted", lit(False))
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns and values(filtered_df, "doc_id") == [
        (0,),
        (4,),
    ]
    untrained_model = fit_language_model(docs_df.filter("false"), PIECES)
    assert values(filter_by_language(docs_df, untrained_model), "doc_id") == [
        (0,),
        (3,),
        (4,),
    ]
    assert set(
        values(identify_language(docs_df, untrained_model), "lang_pred", "score")
    ) == {("und", 0.0)}


def test_language_dominated_by_duplicates_is_learned_and_passes_filter(spark):
    duplicates_df = spark.range(1000, 301_000).selectExpr(
        "id as doc_id", "'sch ung keit' as text", "'east' as lang"
    )
    docs_df = make_dataframe(spark, ROWS)
    ranks = read_ranks(MULTILINGUAL_RANKS_FILE)
    model = fit_language_model(
        docs_df.unionByName(duplicates_df, allowMissingColumns=True), ranks
    )
    assert identify_language(docs_df, model).filter("lang_pred = lang").count() == len(
        ROWS
    )
    assert filter_by_language(docs_df, model).count() == len(ROWS)


def test_score_is_the_posterior_over_all_segmentations_of_all_words():
    log_probs = np.log(np.random.default_rng(1).dirichlet(np.ones(300), 3).T)
    priors = np.array([0.5, 0.3, 0.2])
    texts = ["abab b", "b b aéb", "ababbbaba"]
    predictions = LanguageModel(
        PieceTrie.of(PIECES), ("x", "y"), log_probs, np.log(priors)
    ).predict(pa.array(texts))
    for text, language, score in zip(
        texts, predictions["lang_pred"], predictions["score"], strict=True
    ):
        paths_by_word = [
            enumerate_segmentations(f" {word}".encode()) for word in text.split()
        ]
        likelihoods = np.prod(
            [
                sum(np.exp(log_probs[path].sum(axis=0)) for path in paths)
                for paths in paths_by_word
            ],
            axis=0,
        )
        weights = priors * likelihoods ** (len(paths_by_word) ** -0.5)
        assert (language, score) == (
            "xy"[weights[:2].argmax()],
            pytest.approx(weights[:2].max() / weights.sum()),
        )


def test_ties_resolve_to_first_language_for_all_duplicate_rows(spark):
    tied_model = LanguageModel(
        PieceTrie.of(PIECES),
        ("x", "y"),
        LOG_PROBS[:, [0, 0, 1]],
        np.log([0.4, 0.4, 0.2]),
    )
    assert (
        values(
            identify_language(
                make_dataframe(spark, [document(1, "abab")] * 2), tied_model
            ),
            "lang_pred",
        )
        == [("x",)] * 2
    )


def test_filter_keeps_only_requested_languages(spark, model):
    docs_df = make_dataframe(
        spark,
        [
            document(n, generate_text(n, 40, lang), None)
            for n, lang in enumerate(SYLLABLES)
        ],
    )
    filtered_df = filter_by_language(
        docs_df, model, languages=["north", "east"], fill="lang"
    )
    assert filtered_df.columns == docs_df.columns and values(
        filtered_df, "doc_id", "lang"
    ) == [(0, "north"), (2, "east")]
    with pytest.raises(ValueError, match="not learned west"):
        filter_by_language(docs_df, model, languages=["west"])
