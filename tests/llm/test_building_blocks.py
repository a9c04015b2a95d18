import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rinkline.llm.batches import add_text_columns, split_batches_by_bytes
from rinkline.llm.fitting import (
    SampleLimit,
    count_by_label,
    fit_each,
    minimise,
    sample_labelled,
    sample_texts,
)
from rinkline.llm.vocabulary import count_tokens, tokenize
from rinkline.llm.words import Words, hash_spans
from tests.comparing import values
from tests.llm.corpus import make_dataframe

TEXTS_STRATEGY = st.lists(
    st.text("ab  's1.éà\u3000\u2009\x85\t\n\r\x0b\x1c 😀", max_size=30),
    min_size=1,
    max_size=5,
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(pa.array(["skipped", *texts]).slice(1))
    actual = list(
        zip(
            words.owners.tolist(),
            words.distinct.take(words.codes).to_pylist(),
            strict=True,
        )
    )
    assert actual == [
        (i, word.decode())
        for i, text in enumerate(texts)
        for word in text.encode().split()
    ]


@settings(deadline=None, database=None, max_examples=500)
@given(TEXTS_STRATEGY)
def test_tokenize_matches_whole_text_encoding(encoding, texts):
    batch = pa.array(["skipped", *texts]).slice(1)
    expected = list(map(encoding.encode_ordinary, texts))
    assert tokenize(batch, encoding).to_pylist() == expected
    assert count_tokens(batch, encoding).tolist() == list(map(len, expected))


@pytest.mark.parametrize("seed", range(3))
def test_tokenize_matches_whole_text_encoding_for_long_texts_without_spaces(
    encoding, seed
):
    parts = [
        "word",
        "Another",
        "'s",
        "'",
        "12",
        "漢字",
        "。",
        ",",
        "\n",
        "\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\u3000",
    ]
    text = "".join(np.random.default_rng(seed).choice(parts, 30_000))
    assert tokenize(pa.array([text]), encoding).to_pylist() == [
        encoding.encode_ordinary(text)
    ]


def test_tokenize_round_trips_very_long_words_and_whitespace_runs(encoding):
    texts = ["a" * 1_500_000, " " * 1_500_000 + "x", "x" + "漢😀" * 20_000]
    tokens = tokenize(pa.array(texts), encoding).to_pylist()
    assert list(map(encoding.decode, tokens)) == texts
    assert count_tokens(pa.array(texts), encoding).tolist() == list(map(len, tokens))


def test_span_hash_is_independent_of_position():
    hashes = hash_spans(
        np.array([7, 8, 0, 7, 8], np.uint8), np.array([0, 3, 0]), np.array([2, 5, 3])
    )
    (standalone_hash,) = hash_spans(
        np.array([7, 8], np.uint8), np.array([0]), np.array([2])
    )
    assert hashes[0] == hashes[1] == standalone_hash != hashes[2]


def test_batches_are_bounded_without_splitting_texts():
    texts = ["aaaa", "b" * 50, "", "cccc", "dddd", "eeee"]
    batches = [
        batch.to_pylist() for batch in split_batches_by_bytes(pa.array(texts), 10)
    ]
    assert sum(batches, []) == texts and all(
        sum(map(len, batch[:-1])) <= 10 for batch in batches
    )


def test_add_text_columns_replaces_conflicting_columns_and_runs_udf_once_when_filtered(
    spark,
):
    df = make_dataframe(
        spark,
        [(b"ab", 1, 2), (None, 3, 4), (b"\xffx", 5, 6)],
        "text binary, SIZE int, `a.b` int",
    )
    df = df.withColumn("text", df.text.cast("string"))
    result_df = add_text_columns(
        df,
        "text",
        "size int",
        lambda texts: {"size": [len(text) for text in texts.to_pylist()]},
    )
    assert result_df.columns == ["text", "a.b", "size"]
    assert sorted(result_df.drop("text").collect()) == [(2, 2), (4, 0), (6, 2)]
    assert (
        result_df.filter("size > 0")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_samples_are_capped_per_class_and_independent_of_partitioning(spark):
    docs = [
        (doc_id, "rare" if doc_id < 3 else "common", f"text {doc_id:04}")
        for doc_id in range(900)
    ]
    docs += [*docs[:1] * 5, (901, None, "x"), (902, "rare", None)]
    docs = make_dataframe(spark, docs, "doc_id long, label string, text string")
    label_counts = count_by_label(docs)
    assert label_counts == {"common": 897, "rare": 9}
    sample = values(
        sample_texts(docs.drop("doc_id"), label_counts, SampleLimit(rows=50))
    )
    assert [label for label, _ in sample] == ["common"] * 50 + ["rare"] * 3
    assert (
        values(
            sample_texts(
                docs.drop("doc_id").repartition(5), label_counts, SampleLimit(rows=50)
            )
        )
        == sample
    )
    byte_capped_df = sample_labelled(
        docs.drop("label"),
        docs.drop("text"),
        label_counts,
        SampleLimit(rows=50, text_bytes=90),
    )
    assert values(byte_capped_df.groupBy("label").count()) == [
        ("common", 10),
        ("rare", 3),
    ]


def test_fit_each_decodes_invalid_utf8_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    sample_df = make_dataframe(
        spark, [(1, b"caf\xe9")], "label int, text binary"
    ).selectExpr("label", "string(text) as text")
    assert fit_each(sample_df, "label", lambda _, rows: rows["text"].to_pylist()) == {
        1: ["caf\ufffd"]
    }


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 100.0, 1e4])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)), np.zeros(3)
    )
    assert solution == pytest.approx(optimum, abs=1e-3)
