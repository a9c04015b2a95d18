"""Quality filters based on repetition coverage: the fraction of a text inside repeated n-grams and lines."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rinkline.functions.sql import with_columns, literal
from rinkline.llm.batches import Columns, add_text_columns
from rinkline.llm.words import (
    HASH_BASE,
    Words,
    to_code_points,
    combine_hashes,
    find_run_starts,
)

# Maximum allowed value of each metric. The first two catch repeats shorter than two words, such as menu
# separators and '$$$'. The others are from Rae et al., "Scaling Language Models" (2021), table A1.
DEFAULT_THRESHOLDS = {
    "char_run_coverage": 0.20,
    "top_word_share": 0.30,
    "dup_line_share": 0.30,
    "dup_line_coverage": 0.20,
    "top_2gram_coverage": 0.20,
    "top_3gram_coverage": 0.18,
    "top_4gram_coverage": 0.16,
    "dup_5gram_coverage": 0.15,
    "dup_6gram_coverage": 0.14,
    "dup_7gram_coverage": 0.13,
    "dup_8gram_coverage": 0.12,
    "dup_9gram_coverage": 0.11,
    "dup_10gram_coverage": 0.10,
}
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

SYMBOL_PATTERN = "[#*$%&|<>]"
MIN_RUN_LENGTH = 3
MAX_TOP_NGRAM_SIZE = 4
MAX_NGRAM_SIZE = 10
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def add_repetition_metrics(
    docs: DataFrame,
    limits: Mapping[str, float] = DEFAULT_THRESHOLDS,
    text: str = "text",
) -> DataFrame:
    """Add `COUNT_COLUMNS`, the metrics in `DEFAULT_THRESHOLDS`, `base_failed` and `kept`, computed on the full text.

    Words are split on ASCII whitespace. `word_chars` counts their code points and `n_symbols` those matching
    `SYMBOL_PATTERN`; `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` the
    words inside 8-word windows that occur at least twice. Coverage metrics are the fraction of `word_chars` inside
    duplicate lines, any repeated n-gram, the most frequent repeated n-gram (ties broken by highest coverage), or
    runs of three or more identical characters. `top_word_share` is the relative frequency of the most frequent
    repeated word.

    `base_failed` flags texts with fewer than 20 words or more than 30% repeat words. `kept` flags the remaining texts
    that are within all `limits`. A null text is treated as empty: all metrics are zero and it fails. Each input row,
    including duplicates, produces one output row; existing columns with the same names are replaced.
    """
    schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            *(f"{name} double" for name in DEFAULT_THRESHOLDS),
        ]
    )
    failed_expr = f"(n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words)"
    conditions = [
        f"not {failed_expr}",
        *(f"{name} <= {literal(limit)}" for name, limit in limits.items()),
    ]
    return with_columns(
        add_text_columns(docs, text, schema, measure_repetition),
        base_failed=failed_expr,
        kept=" and ".join(conditions),
    )


def measure_repetition(texts: pa.Array) -> Columns:
    words = Words.of(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    char_offsets = np.append(0, np.cumsum(lengths[words.codes]))
    word_chars = words.totals(lengths)
    line_counts, dup_line_counts, dup_line_chars = np.array(
        [_count_duplicate_lines(text) for text in texts.cast("binary")]
    ).T
    counts = {
        "n_words": words.counts(),
        "word_chars": word_chars,
        "n_symbols": words.totals(
            pc.count_substring_regex(words.distinct, SYMBOL_PATTERN).to_numpy()
        ),
        "n_dup_lines": dup_line_counts,
    }
    covered_chars = {
        "dup_line_coverage": dup_line_chars,
        "char_run_coverage": words.totals(_count_run_chars(words.distinct)),
    }
    for size, starts, hashes in _find_repeated_ngrams(words):
        if size <= MAX_TOP_NGRAM_SIZE:
            covered_chars[f"top_{size}gram_coverage"] = _count_top_ngram_chars(
                words, char_offsets, size, starts, hashes
            )
            continue
        text_ids = words.owners[starts]
        ends = np.minimum(starts + size, np.append(starts[1:], len(words.codes)))
        covered_chars[f"dup_{size}gram_coverage"] = np.bincount(
            text_ids, char_offsets[ends] - char_offsets[starts], len(texts)
        )
        if size == REPEAT_WINDOW:
            counts["n_repeat_words"] = np.bincount(text_ids, ends - starts, len(texts))
    return {
        **{name: values.astype(np.int64) for name, values in counts.items()},
        **{
            name: chars / np.maximum(word_chars, 1)
            for name, chars in covered_chars.items()
        },
        "dup_line_share": dup_line_counts / np.maximum(line_counts, 1),
        "top_word_share": _count_top_word(words) / np.maximum(words.counts(), 1),
    }


def _count_run_chars(words: pa.Array) -> np.ndarray:
    """Count each word's characters that are in runs of at least `MIN_RUN_LENGTH` identical characters."""
    code_points, offsets = to_code_points(words)
    starts = find_run_starts(code_points)
    lengths = np.diff(starts, append=len(code_points))
    is_long_run = lengths >= MIN_RUN_LENGTH
    return np.bincount(
        np.searchsorted(offsets, starts[is_long_run], "right") - 1,
        lengths[is_long_run],
        len(words),
    )


def _count_top_word(words: Words) -> np.ndarray:
    """Return the count of each text's most frequent word, or 0 if no word is repeated."""
    text_word_keys, counts = np.unique(
        words.owners.astype(np.int64) << 32 | words.codes, return_counts=True
    )
    max_counts = np.zeros(words.text_count, np.int64)
    np.maximum.at(max_counts, text_word_keys[counts > 1] >> 32, counts[counts > 1])
    return max_counts


def _find_repeated_ngrams(words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each n-gram size from 2, with the sorted start indices and hashes of n-grams repeated within a text.

    The rolling hash is seeded with the text's index and extended by one word per size. Only a repeated n-gram can
    be the prefix of a longer repeated one, so the others are pruned.
    """
    word_hashes = combine_hashes(np.arange(len(words.distinct)))[words.codes]
    text_ends = np.cumsum(words.counts())
    starts = np.arange(len(word_hashes))
    hashes = combine_hashes(word_hashes, words.owners)
    for size in range(2, MAX_NGRAM_SIZE + 1):
        in_bounds = starts + size <= text_ends[words.owners[starts]]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * HASH_BASE + word_hashes[starts + size - 1]
        order = np.argsort(hashes)
        equals_next = np.flatnonzero(np.diff(hashes[order]) == 0)
        is_repeated = np.zeros(len(starts), bool)
        is_repeated[order[equals_next]] = is_repeated[order[equals_next + 1]] = True
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield size, starts, hashes


def _count_top_ngram_chars(
    words: Words,
    char_offsets: np.ndarray,
    size: int,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> np.ndarray:
    """Count the characters covered by each text's most frequent n-gram, without double-counting overlaps."""
    order = np.argsort(hashes, kind="stable")
    starts, hashes = starts[order], hashes[order]
    ends = starts + size
    np.minimum(ends[:-1], starts[1:], out=ends[:-1], where=hashes[:-1] == hashes[1:])
    run_starts = find_run_starts(hashes)
    text_ids = words.owners[starts[run_starts]]
    occurrences = np.diff(run_starts, append=len(starts))
    chars = np.add.reduceat(char_offsets[ends] - char_offsets[starts], run_starts)
    max_occurrences, max_chars = np.zeros((2, words.text_count), np.int64)
    np.maximum.at(max_occurrences, text_ids, occurrences)
    np.maximum.at(
        max_chars, text_ids, chars * (occurrences == max_occurrences[text_ids])
    )
    return max_chars


def _count_duplicate_lines(text: pa.BinaryScalar) -> tuple[int, int, int]:
    """Count the non-blank lines, the duplicates among them, and the word characters in those duplicates."""
    seen, duplicates = set(), []
    for line in text.as_py().split(b"\n"):
        if line in seen:
            duplicates.append(line)
        elif line.strip():
            seen.add(line)
    return (
        len(seen) + len(duplicates),
        len(duplicates),
        len(b"".join(b"".join(duplicates).split()).decode()),
    )
