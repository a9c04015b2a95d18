import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from rinkline.llm.jobs import repetition_report
from rinkline.llm.repetition import add_repetition_metrics, measure_repetition
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    document,
    make_documents_df,
    make_dataframe,
    insert_passages,
    generate_text,
)

WORD_RE = re.compile(r"[^\x20\x09-\x0D]+")
TEXT_PARTS_STRATEGY = st.lists(
    st.sampled_from(["a", "é#", " ", " ", "\n", "\r\n", " ", "a b c d e ", "x x x x "]),
    max_size=40,
)


def reference_repetition_metrics(text):
    words = WORD_RE.findall(text)
    lines = [line for line in text.split("\n") if WORD_RE.search(line)]
    word_chars = sum(map(len, words))
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]
    char_runs = [run[0] for word in words for run in re.finditer(r"(.)\1\1+", word)]
    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "char_run_coverage": len("".join(char_runs)) / max(word_chars, 1),
        "top_word_share": max((n for n in Counter(words).values() if n > 1), default=0)
        / max(len(words), 1),
        "dup_line_share": len(duplicate_lines) / max(len(lines), 1),
        "dup_line_coverage": len("".join(WORD_RE.findall(" ".join(duplicate_lines))))
        / max(word_chars, 1),
    }
    for size in range(2, 11):
        spans_by_ngram = defaultdict(list)
        for start in range(len(words) - size + 1):
            spans_by_ngram[tuple(words[start : start + size])].append(
                range(start, start + size)
            )
        duplicate_ngrams = [
            (len(spans), set().union(*spans))
            for spans in spans_by_ngram.values()
            if len(spans) > 1
        ]
        covered_positions = set().union(
            *(positions for _, positions in duplicate_ngrams)
        )
        if size <= 4:
            _, top_ngram_chars = max(
                (
                    (n, sum(len(words[i]) for i in positions))
                    for n, positions in duplicate_ngrams
                ),
                default=(0, 0),
            )
            metrics[f"top_{size}gram_coverage"] = top_ngram_chars / max(word_chars, 1)
        else:
            metrics[f"dup_{size}gram_coverage"] = sum(
                len(words[i]) for i in covered_positions
            ) / max(word_chars, 1)
        if size == 8:
            metrics["n_repeat_words"] = len(covered_positions)
    return metrics


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXT_PARTS_STRATEGY.map("".join), min_size=1, max_size=4))
def test_metrics_match_brute_force_reference(texts):
    metrics = measure_repetition(pa.array(texts + texts))
    for i, text in enumerate(texts + texts):
        assert {name: column[i] for name, column in metrics.items()} == pytest.approx(
            reference_repetition_metrics(text)
        )


def test_report_keeps_prose_and_rejects_each_kind_of_repetition(spark, corpus):
    cases = {
        generate_text(1, 20): (False, True),
        generate_text(2, 30_000): (False, True),
        generate_text(3, 19): (True, False),
        "spam " * 5_000: (True, False),
        insert_passages(generate_text(4), *["unbelievable bargains"] * 12): (
            False,
            False,
        ),
        "\n".join(
            [generate_text(5), "read more", generate_text(6), "read more", "read more"]
        ): (False, False),
        generate_text(7).replace(" ", " | "): (False, False),
        generate_text(8).replace(" ", "$$$ "): (False, False),
        insert_passages(
            generate_text(9), "wait...", "1000", "www.example.org", "-----"
        ): (False, True),
        **dict.fromkeys(EDGE_CASE_TEXTS, (True, False)),
    }
    report = collect_by_id(
        repetition_report(
            spark, corpus(documents=[document(*row) for row in enumerate(cases)])
        )
    )
    for doc_id, (text, expected_flags) in enumerate(cases.items()):
        expected_metrics = reference_repetition_metrics(text or "")
        assert {
            name: report[doc_id][name] for name in expected_metrics
        } == pytest.approx(expected_metrics)
        assert (report[doc_id].base_failed, report[doc_id].kept) == expected_flags


def test_base_rule_allows_exactly_thirty_percent_repeated_words(spark):
    repeated_phrase = " ".join(f"r{i}" for i in range(15))
    texts = [
        " ".join(
            [repeated_phrase, *(f"w{i}" for i in range(num_unique)), repeated_phrase]
        )
        for num_unique in (70, 69)
    ]
    metrics_df = add_repetition_metrics(
        make_documents_df(spark, texts).withColumn("kept", lit("old")), limits={}
    )
    assert values(metrics_df, "n_words", "base_failed", "kept") == [
        (99, True, False),
        (100, False, True),
    ]


def test_duplicate_rows_are_evaluated_independently(spark):
    rows = [document(1, generate_text(1)), document(2, "la " * 50)]
    baseline = values(add_repetition_metrics(make_dataframe(spark, rows)))
    assert values(
        add_repetition_metrics(make_dataframe(spark, rows * 3).coalesce(1))
    ) == [row for row in baseline for _ in range(3)]
