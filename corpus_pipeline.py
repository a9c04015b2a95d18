"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last preserve
their input columns, including extra ones, and all accept empty input. Texts are never truncated, and only the second
stage treats a duplicate row differently from its first occurrence.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from rinkline.llm.decontamination import drop_contaminated
from rinkline.llm.fitting import is_held_out
from rinkline.llm.language import fit_language_model, filter_by_language
from rinkline.llm.packing import pack_documents
from rinkline.llm.personal_data import default_tagger, redact_personal_data
from rinkline.llm.simhash import drop_near_duplicates
from rinkline.llm.tables import read_table
from rinkline.llm.vocabulary import (
    ENGLISH_RANKS_FILE,
    MULTILINGUAL_RANKS_FILE,
    build_encoding,
    read_ranks,
)
from rinkline.runtime import resolve_output_dir
from rinkline.sources.folders import path_exists, glob_paths, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop texts it cannot classify confidently.

    Null texts and texts with no letters are dropped. Rows with a null `lang` are excluded from training but filtered
    like any other; if retained, `lang` is filled with the predicted language.
    """
    model = fit_language_model(
        docs.filter(~is_held_out()), read_ranks(MULTILINGUAL_RANKS_FILE)
    )
    return filter_by_language(docs, model, fill="lang")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row, with the smallest id, per near-duplicate cluster. Rows with a null id are retained."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. No rows are dropped, and null texts stay null."""
    return redact_personal_data(docs, default_tagger()).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. An empty or null text yields one unassigned row."""
    return pack_documents(docs, build_encoding(read_ranks(ENGLISH_RANKS_FILE)))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", mask_personal_data),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table. Each stage's output is written as Parquet under `path` and read back.

    Pass the `path` of an interrupted run to resume after its completed stages. Nothing is overwritten: a partially
    written stage is rerun into a new directory suffixed with the next attempt number.
    """
    output_dir = resolve_output_dir(spark, "corpus_pipeline", path)
    docs = read_table(spark, sf_dir, "documents")
    resuming = True
    for stage_number, (name, stage) in enumerate(STAGES, 1):
        prefix = f"{output_dir}/{stage_number}_{name}"
        attempts = len(glob_paths(spark, f"{prefix}*"))
        last_path, next_path = (
            f"{prefix}-{attempt}" if attempt > 1 else prefix
            for attempt in (attempts, attempts + 1)
        )
        resuming = resuming and path_exists(spark, f"{last_path}/_SUCCESS")
        docs = (
            spark.read.parquet(last_path)
            if resuming
            else write_table(stage(spark, docs, sf_dir), next_path)
        )
    return docs
