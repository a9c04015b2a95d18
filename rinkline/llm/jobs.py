"""Predefined corpus jobs. Each applies one operator, with its default settings, to a whole table in `data_dir`.

Jobs that train a model take a `model_path`. The first run saves the model there, and later runs load it and apply it to
their own `data_dir` without retraining.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from rinkline.llm.conversation_repair import plan_repairs
from rinkline.llm.decontamination import ERROR_RATE, flag_contaminated
from rinkline.llm.fitting import is_held_out
from rinkline.llm.language import LanguageModel, fit_language_model, identify_language
from rinkline.llm.lexical_search import DEFAULT_TOP_K, index_documents, search
from rinkline.llm.likelihood import NUM_STATES, TextModel, fit_text_model, score_texts
from rinkline.llm.main_text import extract_main_text
from rinkline.llm.packing import DEFAULT_CAPACITY, build_sequences, pack_documents
from rinkline.llm.personal_data import (
    PATTERNS,
    default_tagger,
    find_personal_data,
    fit_tagger,
)
from rinkline.llm.quality import GradeModel, fit_grade_model, grade_documents
from rinkline.llm.repetition import (
    COUNT_COLUMNS,
    DEFAULT_THRESHOLDS,
    add_repetition_metrics,
)
from rinkline.llm.sharding import DEFAULT_NUM_SHARDS, assign_shards
from rinkline.llm.simhash import MAX_DISTANCE, find_near_duplicate_groups
from rinkline.llm.span_tagger import SpanTagger
from rinkline.llm.stored_models import load_or_fit_model
from rinkline.llm.tables import read_table
from rinkline.llm.toxicity import (
    DEFAULT_THRESHOLD,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from rinkline.llm.vocabulary import (
    ENGLISH_RANKS_FILE,
    MULTILINGUAL_RANKS_FILE,
    build_encoding,
    read_ranks,
)
from rinkline.sources.folders import path_exists, write_table

JUNK, WELL_FORMED, WELL_FORMED_AND_CIVIL = 0, 1, 2


def benchmark_contamination(
    spark: SparkSession, data_dir: str, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Flag documents that contain benchmark items, verbatim or lightly edited.

    Training on such documents would inflate test scores. `closest_item` is the lowest id with the `fewest_edits`.
    """
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    closest_match = "array_min(transform(matches, found -> struct(found.edits as edits, found.item_id as item_id)))"
    return flag_contaminated(docs, benchmark, error_rate).selectExpr(
        "doc_id",
        "size(matches) > 0 as contaminated",
        "size(matches) as n_items",
        f"{closest_match}.item_id as closest_item",
        f"{closest_match}.edits as fewest_edits",
    )


def personal_data_report(
    spark: SparkSession,
    data_dir: str,
    examples_path: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """List each document's PII spans as kind:start:end, with counts and a SHA-256 digest of the pattern matches.

    The tagger is trained on the Parquet table of labelled spans at `examples_path`, or else on the default examples.
    """

    def fit() -> SpanTagger:
        return (
            fit_tagger(spark.read.parquet(examples_path))
            if examples_path
            else default_tagger()
        )

    tagger = load_or_fit_model(spark, model_path, SpanTagger, fit)
    tagged_df = find_personal_data(read_table(spark, data_dir, "documents"), tagger)
    return tagged_df.withColumn(
        "base", expr("filter(spans, span -> not span.learned)")
    ).select(
        "doc_id",
        *(
            expr(
                f"cast(size(filter(base, span -> span.kind = '{kind}')) as long) as n_{kind}"
            )
            for kind in PATTERNS
        ),
        sha2(_format_spans("base"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
        (size("spans") - size("base")).cast("long").alias("n_learned"),
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = DEFAULT_CAPACITY,
    tokenizer_dir: str | None = None,
    max_distance: int | None = None,
) -> DataFrame:
    """Pack documents into training sequences with little padding, separating duplicates and same-source documents.

    With `max_distance`, near-duplicates are separated too: documents linked within that SimHash Hamming distance.
    """
    docs = read_table(spark, data_dir, "documents")
    encoding = build_encoding(read_ranks(ENGLISH_RANKS_FILE, tokenizer_dir))
    groups = (
        None
        if max_distance is None
        else find_near_duplicate_groups(docs, max_distance=max_distance)
    )
    return pack_documents(docs, encoding, capacity, groups=groups)


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = DEFAULT_CAPACITY,
    tokenizer_dir: str | None = None,
    max_distance: int | None = MAX_DISTANCE,
) -> DataFrame:
    """Build packed token sequences, each with at most one document per source and per near-duplicate group."""
    docs = read_table(spark, data_dir, "documents")
    encoding = build_encoding(read_ranks(ENGLISH_RANKS_FILE, tokenizer_dir))
    return build_sequences(
        docs,
        packed_sequences(spark, data_dir, capacity, tokenizer_dir, max_distance),
        encoding,
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each document's language from its text. Held-out documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", is_held_out()
    )

    def fit() -> LanguageModel:
        return fit_language_model(
            docs.filter("not held_out"),
            read_ranks(MULTILINGUAL_RANKS_FILE, tokenizer_dir),
        )

    model = load_or_fit_model(spark, model_path, LanguageModel, fit)
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the repetition filter."""
    metrics_df = add_repetition_metrics(read_table(spark, data_dir, "documents"))
    return metrics_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", *DEFAULT_THRESHOLDS
    )


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = DEFAULT_NUM_SHARDS
) -> DataFrame:
    """Assign each document a slot in one of several shards of near-equal byte size, with a checksum of its text.

    The sharding strategy (`law`) is 'bytes'. Adding a shard moves every shard boundary, so `grown_shard` is null.
    """
    checksum = crc32(coalesce("text", lit("")).cast("binary"))
    docs = read_table(spark, data_dir, "documents").withColumn("text_crc32", checksum)
    return assign_shards(docs, shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' as law",
        "shard",
        "slot",
        "cast(null as int) as grown_shard",
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Score each document for toxicity. Labels of held-out documents are excluded from training.

    `predicted` uses a threshold of 0.5, and `flagged` uses the threshold calibrated for the document's language.
    """
    docs = read_table(spark, data_dir, "documents")

    def fit() -> ToxicityModel:
        return fit_toxicity_model(
            docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
        )

    model = load_or_fit_model(spark, model_path, ToxicityModel, fit)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def quality_grades(
    spark: SparkSession,
    data_dir: str,
    min_grade: int = WELL_FORMED,
    model_path: str | None = None,
) -> DataFrame:
    """Grade each document and mark those likely to reach `min_grade` as `kept`. Training excludes held-out documents.

    The labels rate a document 0 if it is junk, 1 if it is well formed but toxic, and 2 if it is well formed and civil.
    """
    grade_expr = f"""case when quality = 0 then {JUNK} when quality = 1 and toxic = 1 then {WELL_FORMED}
        when quality = 1 and toxic = 0 then {WELL_FORMED_AND_CIVIL} end"""
    docs = read_table(spark, data_dir, "documents")

    def fit() -> GradeModel:
        labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
        return fit_grade_model(
            docs, labels.selectExpr("doc_id", f"{grade_expr} as grade")
        )

    graded_df = grade_documents(
        docs, load_or_fit_model(spark, model_path, GradeModel, fit), min_grade
    )
    return graded_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "expected_grade",
        "tail_probability",
        "kept",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def benchmark_search(
    spark: SparkSession,
    data_dir: str,
    top: int = DEFAULT_TOP_K,
    index_path: str | None = None,
) -> DataFrame:
    """Rank documents by BM25 for each benchmark item to find its most likely sources, even if paraphrased.

    With `index_path`, the index is written there on the first run and reused on later runs.
    """
    index = index_documents(read_table(spark, data_dir, "documents"))
    if index_path:
        index_exists = path_exists(spark, f"{index_path}/_SUCCESS")
        index = (
            spark.read.parquet(index_path)
            if index_exists
            else write_table(index, index_path)
        )
    return search(index, read_table(spark, data_dir, "benchmark"), top)


def document_likelihoods(
    spark: SparkSession,
    data_dir: str,
    states: int = NUM_STATES,
    model_path: str | None = None,
) -> DataFrame:
    """Compute each document's log10 probability under a hidden Markov model. Training excludes held-out documents.

    A low `score` per token indicates unnatural text. `base_score` is the unigram baseline.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(fifth=1).alias("held_out"), "text"
    )
    train_df = docs.filter("not held_out")
    model = load_or_fit_model(
        spark, model_path, TextModel, lambda: fit_text_model(train_df, states=states)
    )
    return score_texts(docs, model).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L as train_tokens",
        "base_score",
        "score",
    )


def conversation_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each turn with its fault and its edit, if any, in the minimum-cost repair that makes turns alternate."""
    return plan_repairs(read_table(spark, data_dir, "conversations"))


def _format_spans(spans: str) -> Column:
    return expr(
        f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    )
