from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from rinkline.cli import discover_jobs
from rinkline.llm import jobs
from rinkline.llm.tables import read_table
from rinkline.runtime import checkpoint
from tests.comparing import pairwise_auc, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    make_dataframe,
    insert_passages,
    generate_text,
)

JOBS = discover_jobs([jobs])
ITEM = generate_text("item", 25)
ORIGINAL = generate_text("original", 3000)
CLEAN_DOCUMENTS = [
    document(n, generate_text(n, 40, name), name, f"s{n % 9}")
    for n, name in enumerate(["north", "south"] * 30)
]
# The email address is fictitious.
PLANTED_DOCUMENTS = [
    document(100, "12 34 56"),
    document(101, None),
    document(102, "совсем другой язык без общих слогов", None),
    document(103, ORIGINAL),
    document(104, ORIGINAL + " er"),
    document(105, CLEAN_DOCUMENTS[0][1]),
    document(106, insert_passages(generate_text("leak"), ITEM[:40] + ITEM[43:])),
    document(107, insert_passages(generate_text("private"), "ann.lee@example.org")),
]


def test_each_stage_processes_previous_stage_output(spark, corpus, encoding, tmp_path):
    packed_df = corpus_pipeline.run(
        spark,
        corpus(documents=CLEAN_DOCUMENTS + PLANTED_DOCUMENTS, benchmark=[(1, ITEM)]),
        str(tmp_path),
    )
    stage_outputs = [
        values(spark.read.parquet(str(stage_dir)))
        for stage_dir in sorted(tmp_path.iterdir())
    ]
    redacted_doc = document(
        107, PLANTED_DOCUMENTS[7][1].replace("ann.lee@example.org", "[EMAIL]")
    )
    assert stage_outputs[0] == CLEAN_DOCUMENTS + PLANTED_DOCUMENTS[3:]
    assert stage_outputs[1] == CLEAN_DOCUMENTS + [
        PLANTED_DOCUMENTS[3],
        *PLANTED_DOCUMENTS[6:],
    ]
    assert stage_outputs[2] == CLEAN_DOCUMENTS + [
        PLANTED_DOCUMENTS[3],
        PLANTED_DOCUMENTS[7],
    ]
    assert stage_outputs[3] == CLEAN_DOCUMENTS + [PLANTED_DOCUMENTS[3], redacted_doc]
    token_counts = [
        (doc_id, len(encoding.encode_ordinary(text)))
        for doc_id, text, *_ in stage_outputs[3]
    ]
    assert values(packed_df.groupBy("doc_id").sum("n_tokens")) == token_counts


def test_language_stage_fills_only_missing_languages(spark, corpus):
    rows = [
        *CLEAN_DOCUMENTS,
        document(200, generate_text(200, 40, "south"), None),
        document(201, generate_text(201, 40, "south"), "north"),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_dataframe(spark, rows), corpus()
    )
    assert values(filtered_df.where("doc_id >= 200"), "doc_id", "lang") == [
        (200, "south"),
        (201, "north"),
    ]


def test_training_sequences_preserve_tokens_and_separate_near_duplicates(
    spark, corpus, encoding
):
    texts = [
        *(f"{ORIGINAL} {i}" for i in range(6)),
        *(generate_text(i, 50) for i in range(9)),
        None,
        "",
    ]
    data_dir = corpus(documents=[document(*row) for row in enumerate(texts)])
    sequences = jobs.training_sequences(spark, data_dir, capacity=50_000).collect()
    decoded_texts = {}
    for row in sequences:
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise(accumulate(row.lengths, initial=0)), strict=True
        ):
            decoded_texts[doc_id] = encoding.decode(row.tokens[start:end])
    assert decoded_texts == dict(enumerate(texts[:-2]))
    assert [sum(doc_id < 6 for doc_id in row.doc_ids) for row in sequences] == [1] * 6


def test_interrupted_run_resumes_after_completed_stages(
    spark, corpus, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    def make_filter_stage(condition):
        return lambda _, docs, __: docs.where(condition)

    data_dir = corpus(documents=CLEAN_DOCUMENTS)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage("doc_id < 5")), ("second", interrupt)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", interrupt), ("second", make_filter_stage("doc_id > 1"))],
    )
    (tmp_path / "2_second" / "_temporary").mkdir(parents=True)
    assert (
        values(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
        == CLEAN_DOCUMENTS[2:5]
    )
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", interrupt), ("second", interrupt)]
    )
    assert (
        values(corpus_pipeline.run(spark, data_dir, str(tmp_path)))
        == CLEAN_DOCUMENTS[2:5]
    )


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, corpus, side_by_side
):
    rows = [
        *CLEAN_DOCUMENTS[:9],
        *CLEAN_DOCUMENTS[:3],
        (None,) * 5,
        *(document(70 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    column_names = "score lang_pred label held_out fingerprint component_id matches spans redacted cluster length position"
    docs = checkpoint(
        make_dataframe(spark, rows).withColumns(
            {name: lit("mine") for name in column_names.split()}
        )
    )
    data_dir = corpus(benchmark=[(1, ITEM), (None, None)])
    stages = dict(corpus_pipeline.STAGES)
    futures = side_by_side(
        lambda name: stages[name](spark, docs, data_dir).collect(), stages
    )
    for name in list(stages)[:-1]:
        output_rows = futures[name].result()
        assert list(output_rows[0].asDict()) == docs.columns and {
            value for row in output_rows for value in row[5:]
        } == {"mine"}
        assert {row.doc_id for row in output_rows} >= set(range(9))
    assert len(futures["best_fit_packing"].result()) == len(rows)


def test_empty_tables_produce_empty_results(spark, corpus, side_by_side):
    data_dir = corpus()
    all_jobs = {**JOBS, "pipeline": corpus_pipeline.run}
    futures = side_by_side(
        lambda name: all_jobs[name](spark, data_dir).collect(), all_jobs
    )
    assert len(all_jobs) == 15 and {
        name: future.result() for name, future in futures.items()
    } == dict.fromkeys(all_jobs, [])


@pytest.mark.parametrize(
    ("job", "score", "label", "least_auc"),
    [
        (jobs.toxicity_scores, "score", "toxic", 0.95),
        (jobs.quality_grades, "tail_probability", "quality", 0.99),
    ],
)
def test_classifiers_exceed_minimum_auc_on_holdout(
    spark, large_dir, job, score, label, least_auc
):
    holdout_pdf = (
        job(spark, large_dir)
        .where("held_out")
        .join(read_table(spark, large_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert pairwise_auc(holdout_pdf[score], holdout_pdf[label]) > least_auc


def test_language_identification_is_accurate_on_holdout(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )
