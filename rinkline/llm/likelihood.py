"""Text likelihood under a hidden Markov model (HMM) and under a unigram baseline.

Texts are split on ASCII whitespace, with A to Z lower-cased, and terminated by an end token. Hidden states emit
symbols: each of the most frequent words has its own symbol, and other words are hashed to a symbol by suffix. Within
a symbol, word probabilities use add-half smoothing, with all unseen words treated as one extra word. The HMM
therefore has a fixed size, while the vocabulary is a DataFrame that holds every word in the corpus.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
)

from rinkline.functions.sql import aggregate, literal
from rinkline.llm.batches import (
    MEGABYTE,
    Columns,
    add_text_columns,
    split_batches_by_bytes,
    quoted_col,
    columns_except,
)
from rinkline.llm.hidden_markov import END_SYMBOL, HiddenMarkov
from rinkline.llm.words import Words, hash_spans, to_utf8_buffer
from rinkline.operators.sums import sum_batches, get_task_count
from rinkline.runtime import BROADCAST_ROWS, checkpoint

NUM_STATES = 8
MAX_PASSES = 10
# Convergence threshold, in nats per token.
MIN_GAIN = 0.001
NUM_SYMBOLS = 2**14
NUM_SUFFIXES = 2**12
SUFFIX_BYTES = 3
MIN_SYMBOL_COUNT = 5
MAX_WORD_BYTES = 64
BATCH_BYTES = 2 * MEGABYTE

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")
_PARTIAL_SCORES_SCHEMA = """n_tokens bigint, n_known bigint, log_counts double, log_rest double,
    rare array<struct<word: string, repeats: bigint>>"""


@dataclass(frozen=True)
class CommonWords:
    """The most frequent words, shipped to each task: the end token ('') first, then words by descending count."""

    words: pa.Array
    counts: np.ndarray

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's symbol and count. The count is 0 for words that are not in this list."""
        ranks = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        counts = np.where(ranks >= 0, self.counts[ranks], 0)
        data, offsets = to_utf8_buffer(
            pc.binary_slice(words.cast(pa.binary()), -SUFFIX_BYTES)
        )
        suffix_buckets = (
            hash_spans(data, offsets[:-1], offsets[1:]) % NUM_SUFFIXES
        ).astype(np.int64)
        has_symbol = (ranks == END_SYMBOL) | (
            (counts >= MIN_SYMBOL_COUNT) & (ranks < NUM_SYMBOLS - NUM_SUFFIXES)
        )
        return (
            np.where(has_symbol, ranks, NUM_SYMBOLS - 1 - suffix_buckets).astype(
                np.uint16
            ),
            counts,
        )


@dataclass(frozen=True)
class TextModel:
    """A trained HMM language model and its vocabulary.

    `vocabulary` holds the `count` of each training token; `tokens` and `distinct` are the total and distinct token
    counts. `masses` holds the smoothed symbol counts, and `progress` the mean per-token log-likelihood before each pass.
    """

    vocabulary: DataFrame
    common: CommonWords
    masses: np.ndarray
    chain: HiddenMarkov
    tokens: int
    distinct: int
    progress: tuple[float, ...]


def fit_text_model(
    docs: DataFrame,
    text: str = "text",
    states: int = NUM_STATES,
    max_passes: int = MAX_PASSES,
    common_words: int = BROADCAST_ROWS,
) -> TextModel:
    """Count the words in `docs`, then train the HMM on all of them with Baum-Welch until convergence or `max_passes`.

    Rows are not deduplicated, and null texts are treated as empty. An empty table gives a model with an empty
    vocabulary. Only the `common_words` most frequent words are collected to the driver.
    """
    texts_df = docs.select(
        make_valid_utf8(coalesce(quoted_col(text), lit(""))).alias("text")
    )
    batch_counts_df = texts_df.mapInArrow(_count_tokens, "word string, count bigint")
    vocabulary = checkpoint(aggregate(batch_counts_df, ["word"], count="sum(count)"))
    top_words = (
        vocabulary.orderBy(col("word") != "", desc("count"), "word")
        .limit(1 + common_words)
        .toArrow()
    )
    top_words = top_words if len(top_words) else pa.table({"word": [""], "count": [0]})
    common = CommonWords(
        top_words["word"].cast(pa.string()).combine_chunks(),
        top_words["count"].to_numpy(),
    )

    def count_by_symbol(batch: pa.RecordBatch) -> np.ndarray:
        symbols, _ = common.look_up(batch["word"].cast(pa.string()))
        return np.concatenate(
            [
                np.bincount(symbols, counts, NUM_SYMBOLS)
                for counts in (batch["count"].to_numpy(), None)
            ]
        )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _tokenize_batches(batches):
            yield pa.record_batch(
                {
                    "stream": [
                        _build_symbol_stream(
                            words, common.look_up(words.distinct)[0]
                        ).tobytes()
                    ]
                }
            )

    frequencies, n_distinct = sum_batches(
        vocabulary, count_by_symbol, 2 * NUM_SYMBOLS, get_task_count(vocabulary)
    ).reshape(2, -1)
    streams_df = checkpoint(texts_df.mapInArrow(encode, "stream binary"))
    num_tokens = int(frequencies.sum())
    hmm, history = _run_baum_welch(
        streams_df,
        HiddenMarkov.first_guess(frequencies, states),
        num_tokens,
        max_passes,
    )
    return TextModel(
        vocabulary,
        common,
        frequencies + (n_distinct + 1) / 2,
        hmm,
        num_tokens,
        int(n_distinct.sum()),
        history,
    )


def score_texts(docs: DataFrame, model: TextModel, text: str = "text") -> DataFrame:
    """Score each row of `docs`, replacing the text column and any same-named columns with the `SCORE_COLUMNS`.

    `score` is the exact log10 probability of the whole text, regardless of length, and `base_score` is the same under
    a unigram model with add-half smoothing. `n_known` is the number of tokens seen in training. A null text is treated
    as empty, so only its end token is scored.

    Common words are scored map-side. Only the remaining words are joined to the vocabulary, once per document, which
    keeps the corpus's frequent words out of the shuffle.
    """
    # Smoothed counts are doubled (2 * count + 1), so that an unseen word contributes log(1) = 0.
    common = model.common
    hmm = model.chain
    log_masses = np.log10(2 * model.masses)
    # The end symbol emits only the end token.
    log_masses[END_SYMBOL] = end_log_count = math.log10(
        2 * common.counts[END_SYMBOL] + 1
    )

    def compute_partial_scores(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        symbols, counts = common.look_up(words.distinct)
        stream = _build_symbol_stream(words, symbols)
        lengths = words.counts() + 1
        log_rest = hmm.log_chances(stream) / math.log(10) - log_masses[stream]
        return {
            "n_tokens": lengths,
            "n_known": words.totals(counts > 0).astype(np.int64)
            + (common.counts[END_SYMBOL] > 0),
            "log_counts": words.totals(np.log10(2 * counts + 1)) + end_log_count,
            "log_rest": np.add.reduceat(log_rest, np.cumsum(lengths) - lengths),
            "rare": _count_words_per_text(words, counts == 0),
        }

    input_df = docs.select(
        struct(*columns_except(docs, [text, *SCORE_COLUMNS])).alias("kept"),
        quoted_col(text).alias("text"),
    )
    scored_df = add_text_columns(
        input_df, "text", _PARTIAL_SCORES_SCHEMA, compute_partial_scores, BATCH_BYTES
    ).drop("text")
    partial_df = checkpoint(scored_df.withColumn("row", monotonically_increasing_id()))
    rare_words_df = partial_df.selectExpr("row", "inline(rare)").join(
        model.vocabulary, "word"
    )
    rare_scores_df = aggregate(
        rare_words_df,
        ["row"],
        known="sum(repeats)",
        gain="sum(repeats * log10(2 * count + 1))",
    )
    log_counts_expr = "log_counts + nvl(gain, 0D)"
    log_total = math.log10(2 * model.tokens + model.distinct + 1)
    return partial_df.join(rare_scores_df, "row", "left").selectExpr(
        "kept.*",
        "n_tokens",
        "n_known + nvl(known, 0) as n_known",
        f"{log_counts_expr} - n_tokens * {literal(log_total)} as base_score",
        f"{log_counts_expr} + log_rest as score",
    )


def _run_baum_welch(
    streams_df: DataFrame, hmm: HiddenMarkov, num_tokens: int, max_passes: int
) -> tuple[HiddenMarkov, tuple[float, ...]]:
    def compute_expected_counts(batch: pa.RecordBatch) -> np.ndarray:
        return sum(
            hmm.expected_counts(np.frombuffer(stream.as_buffer(), np.uint16))
            for stream in batch["stream"]
        )

    history = []
    num_tasks = get_task_count(streams_df)
    for _ in range(max_passes if num_tokens else 0):
        counts = sum_batches(
            streams_df, compute_expected_counts, hmm.count_size, num_tasks
        )
        hmm = hmm.reestimated(counts)
        history.append(float(counts[0]) / num_tokens)
        # Gains are also small in early passes, while the states are still similar, so stop only once they are shrinking.
        gains = np.diff(history)
        if len(gains) > 2 and gains[-1] < min(gains[-2], MIN_GAIN):
            break
    return hmm, tuple(history)


def _tokenize(texts: pa.Array) -> Words:
    """Split texts into words. Words over `MAX_WORD_BYTES` become their digest, space-prefixed to avoid collisions."""
    words = Words.of(pc.ascii_lower(texts))
    is_long = pc.greater(pc.binary_length(words.distinct), MAX_WORD_BYTES)
    digests = [
        f" {hashlib.sha256(word.as_buffer()).hexdigest()}"
        for word in words.distinct.filter(is_long)
    ]
    distinct = (
        pc.replace_with_mask(words.distinct, is_long, pa.array(digests))
        if digests
        else words.distinct
    )
    return Words(distinct, words.codes, words.owners, words.text_count)


def _tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        yield from map(_tokenize, split_batches_by_bytes(batch["text"], BATCH_BYTES))
        pa.default_memory_pool().release_unused()


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for words in _tokenize_batches(batches):
        counts = np.append(words.text_count, np.bincount(words.codes))
        yield pa.record_batch(
            {
                "word": pa.concat_arrays([pa.array([""]), words.distinct]),
                "count": counts,
            }
        )


def _build_symbol_stream(words: Words, symbols: np.ndarray) -> np.ndarray:
    """Concatenate the texts' symbols, ending each text with `END_SYMBOL`. `symbols` has one entry per distinct word."""
    return np.insert(symbols[words.codes], np.cumsum(words.counts()), END_SYMBOL)


def _count_words_per_text(words: Words, word_mask: np.ndarray) -> pa.ListArray:
    """Return each text's distinct words that are selected by `word_mask`, with their counts as `repeats`."""
    token_mask = word_mask[words.codes]
    pairs, counts = np.unique(
        words.owners[token_mask].astype(np.int64) << 32 | words.codes[token_mask],
        return_counts=True,
    )
    word_counts = pa.StructArray.from_arrays(
        [words.distinct.take(pairs & 0xFFFFFFFF), counts], ["word", "repeats"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(words.text_count + 1)), word_counts
    )
