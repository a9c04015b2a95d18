import numpy as np
import pytest

from rinkline.llm import jobs
from rinkline.llm.quality import GradeModel
from rinkline.llm.stored_models import load_model, save_model, load_or_fit_model
from rinkline.llm.toxicity import ToxicityModel
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    document,
    insert_passages,
    is_held_out,
    generate_text,
)

LANGUAGES = ["north", "south"] * 40
# The name and the phone number are made up.
INSERTED_PASSAGES = (INSULTS[0], "Dr. Ada Quill", "(212) 555-0147")
DOCUMENTS = [
    document(
        n, insert_passages(generate_text(n, 20, name), INSERTED_PASSAGES[n % 3]), name
    )
    for n, name in enumerate(LANGUAGES)
]
DOCUMENTS += [document(100 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
LABELS = [(n, int(n % 4 > 0), int(n % 3 == 0)) for n in range(len(LANGUAGES))]
TRAINING_JOBS = (
    jobs.document_languages,
    jobs.personal_data_report,
    jobs.toxicity_scores,
    jobs.quality_grades,
    jobs.document_likelihoods,
)


def test_stored_models_score_repeated_rows_of_another_corpus_as_fresh_ones_do(
    spark, corpus, side_by_side, tmp_path
):
    # Nothing can be learned from the second corpus: it has no labels, and all its documents are held out.
    taught = corpus(documents=DOCUMENTS, labels=LABELS)
    untaught = corpus(documents=[row for row in DOCUMENTS if is_held_out(row[0])] * 2)

    def compare(job):
        path = str(tmp_path / job.__name__)
        fresh = [row for row in job(spark, taught).collect() if is_held_out(row.doc_id)]
        job(spark, taught, model_path=path)
        assert len(fresh) > 10
        assert_same_rows(
            values(job(spark, untaught, model_path=path)), list(map(tuple, fresh * 2))
        )

    for result in side_by_side(compare, TRAINING_JOBS).values():
        result.result()


def test_the_last_whole_model_is_loaded(spark, tmp_path):
    path = str(tmp_path)
    first = ToxicityModel(None, 0.0, -1.5, {})
    second = ToxicityModel(None, 1.0, 0.1, {"a.b": 0.3})
    (tmp_path / "9-stopped" / "parts").mkdir(parents=True)
    with pytest.raises(LookupError, match="No model"):
        load_model(spark, ToxicityModel, path)
    assert load_or_fit_model(spark, path, ToxicityModel, lambda: first) == first
    assert load_or_fit_model(spark, path, ToxicityModel, lambda: second) == first
    save_model(spark, second, path)
    assert load_model(spark, ToxicityModel, path) == second


def test_a_model_of_another_kind_is_refused(spark, tmp_path):
    save_model(spark, GradeModel(np.zeros(1), np.zeros(0), np.zeros(4)), str(tmp_path))
    with pytest.raises(LookupError, match="not a ToxicityModel"):
        load_model(spark, ToxicityModel, str(tmp_path))
