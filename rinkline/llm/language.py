"""Language identification with unigram models, marginalised over segmentations.

Each language is a probability distribution over the pieces of a fixed byte-level vocabulary. A text's likelihood is
the sum over all its segmentations, computed with the forward algorithm. Pieces don't cross word boundaries, so the
sum factorises over words, and each distinct word in a batch is scored once. Text without spaces is split into runs
of at most `MAX_RUN_BYTES` bytes, which keeps the recursion shallow and easy to vectorise.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from rinkline.llm.batches import (
    MEGABYTE,
    Columns,
    add_text_columns,
    split_batches_by_bytes,
    quoted_col,
    unique_column_name,
)
from rinkline.llm.fitting import SampleLimit, count_by_label, fit_each, sample_texts
from rinkline.llm.words import (
    Words,
    find_run_starts,
    from_utf8_buffer,
    to_utf8_buffer,
    split_long_spans,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5
EM_PASSES = 4
PSEUDO_COUNT = 0.01
BATCH_BYTES = 4 * MEGABYTE
LATTICE_BYTES = 2**16
MAX_RUN_BYTES = 256


@dataclass(frozen=True)
class PieceTrie:
    """Byte trie over the vocabulary pieces.

    `edges[i]` is the edge into node i + 1, encoded as parent * 256 + byte. `pieces[node]` is the node's piece id, or -1.
    """

    edges: pd.Index
    pieces: np.ndarray
    size: int

    @classmethod
    def of(cls, vocabulary: Iterable[bytes]) -> "PieceTrie":
        """Build a trie with piece ids in vocabulary order. Missing single bytes are added so any word can be segmented."""
        unique_pieces = dict.fromkeys(
            [*filter(None, vocabulary), *(bytes([byte]) for byte in range(256))]
        )
        piece_ids = {piece: piece_id for piece_id, piece in enumerate(unique_pieces)}
        nodes = {b"": 0}
        for piece in piece_ids:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
        edges = pd.Index(
            [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in nodes if prefix]
        )
        return cls(
            edges,
            np.array([piece_ids.get(prefix, -1) for prefix in nodes], np.int32),
            len(piece_ids),
        )


class Lattice:
    """Segmentation lattice for a batch of words. Each occurrence of a piece is an arc between two byte boundaries."""

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = to_utf8_buffer(words)
        byte_to_word = np.repeat(
            np.arange(len(words), dtype=np.int32), np.diff(offsets)
        )
        starts = ends = np.arange(len(data), dtype=np.int32)
        nodes, arcs = np.zeros(len(data), np.int64), []
        while len(starts):
            nodes = trie.edges.get_indexer(nodes * 256 + data[ends]) + 1
            ends = ends + 1
            pieces = trie.pieces[nodes]
            matched = np.flatnonzero(pieces >= 0)
            arcs.append((starts[matched], ends[matched], pieces[matched]))
            active = np.flatnonzero(
                (nodes > 0) & (ends < offsets[byte_to_word[starts] + 1])
            )
            starts = starts[active]
            ends = ends[active]
            nodes = nodes[active]
        starts, ends, self.pieces = map(np.concatenate, zip(*arcs, strict=True))
        self.words = byte_to_word[starts]
        # A word of n bytes has n + 1 boundaries, none shared with adjacent words.
        self.tails, self.heads = starts + self.words, ends + self.words
        self.first_cuts = offsets[:-1] + np.arange(len(words))
        self.last_cuts = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's marginal log-likelihood under each column of `log_probs` (pieces by models)."""
        return self._sweep(log_probs, self.first_cuts, self.tails, self.heads)[
            self.last_cuts
        ]

    def expected_uses(
        self, log_probs: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one model, given the word frequencies (the E-step)."""
        forward = self._sweep(log_probs, self.first_cuts, self.tails, self.heads)
        backward = self._sweep(log_probs, self.last_cuts, self.heads, self.tails)
        log_joint = forward[self.tails] + log_probs[self.pieces] + backward[self.heads]
        posteriors = np.exp(log_joint - forward[self.last_cuts][self.words])
        return np.bincount(
            self.pieces, posteriors * frequencies[self.words], len(log_probs)
        )

    def _sweep(
        self,
        log_probs: np.ndarray,
        origins: np.ndarray,
        tails: np.ndarray,
        heads: np.ndarray,
    ) -> np.ndarray:
        """Log-sum all paths from each word's origin to each of its boundaries, advancing all words a byte at a time."""
        log_sums = np.full((self.last_cuts[-1] + 1, *log_probs.shape[1:]), -np.inf)
        log_sums[origins] = 0
        depths = np.abs(tails - origins[self.words])
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        for arcs in np.split(order, find_run_starts(depths[order])[1:]):
            incoming = log_sums.take(tails[arcs], axis=0) + log_probs.take(
                self.pieces[arcs], axis=0
            )
            log_sums[heads[arcs]] = np.logaddexp(
                log_sums.take(heads[arcs], axis=0), incoming
            )
        return log_sums


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. `log_probs` has one column per language, plus a final uniform one for unknown languages."""

    trie: PieceTrie
    languages: tuple[str, ...]
    log_probs: np.ndarray
    log_priors: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = Words.of(texts).letters_only()
        runs, run_counts = split_into_byte_runs(words.distinct)
        lattices = (
            Lattice(self.trie, batch)
            for batch in split_batches_by_bytes(runs, LATTICE_BYTES)
        )
        run_scores = np.concatenate(
            [
                self.log_probs[:0],
                *(lattice.log_likelihoods(self.log_probs) for lattice in lattices),
            ]
        )
        word_scores = np.add.reduceat(run_scores, np.cumsum(run_counts) - run_counts)
        text_scores = np.column_stack(
            [words.totals(values) for values in np.ascontiguousarray(word_scores.T)]
        )
        # The words of a text aren't independent, so n words are weighted as sqrt(n) observations.
        logits = (
            text_scores / np.sqrt(np.maximum(words.counts(), 1))[:, None]
            + self.log_priors
        )
        score = np.exp(logits[:, :-1].max(axis=1) - np.logaddexp.reduce(logits, axis=1))
        best_language = np.array(self.languages, object)[logits[:, :-1].argmax(axis=1)]
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(has_letter, best_language, UNDETERMINED),
            "score": np.where(has_letter, score, 0.0),
        }


def fit_language_model(
    docs: DataFrame,
    vocabulary: Iterable[bytes],
    sample_limit: SampleLimit = SampleLimit(),
    text: str = "text",
    language: str = "lang",
) -> LanguageModel:
    """Estimate each language's piece probabilities by EM, from a sample of its texts capped by `sample_limit`.

    Rows with a null text or language are ignored, and duplicates count once, including in the language priors. An
    empty table gives a model with no languages. The vocabulary is fixed during training.
    """
    trie = PieceTrie.of(vocabulary)
    labelled_df = docs.select(
        quoted_col(language).alias("label"), quoted_col(text).alias("text")
    )
    label_counts = count_by_label(
        labelled_df.where("text is not null")
        .selectExpr("label", "xxhash64(text)")
        .distinct()
    )
    sample_df = sample_texts(labelled_df, label_counts, sample_limit)
    fitted = fit_each(
        sample_df,
        "label",
        lambda _, rows: estimate_piece_log_probs(trie, rows["text"].combine_chunks()),
    )
    languages = tuple(sorted(fitted))
    uniform = np.full(trie.size, -np.log(trie.size), np.float32)
    log_probs = np.column_stack([*(fitted[lang] for lang in languages), uniform])
    prior_counts = np.array(
        [
            *(label_counts[lang] for lang in languages),
            min(label_counts.values(), default=1),
        ]
    )
    return LanguageModel(
        trie, languages, log_probs, np.log(prior_counts / prior_counts.sum())
    )


def estimate_piece_log_probs(
    trie: PieceTrie, texts: pa.Array, passes: int = EM_PASSES
) -> np.ndarray:
    """Estimate the log-probability of each piece from `texts` by EM."""
    word_batches = (
        Words.of(batch).letters_only()
        for batch in split_batches_by_bytes(texts, MEGABYTE)
    )
    batch_counts = pa.concat_tables(
        pa.table({"word": words.distinct, "uses": np.bincount(words.codes)})
        for words in word_batches
    )
    word_counts = batch_counts.group_by("word", use_threads=False).aggregate(
        [("uses", "sum")]
    )
    runs, run_counts = split_into_byte_runs(word_counts["word"].combine_chunks())
    lattices = [
        Lattice(trie, batch) for batch in split_batches_by_bytes(runs, LATTICE_BYTES)
    ]
    lattice_ends = np.cumsum(
        [len(lattice.last_cuts) for lattice in lattices], dtype=int
    )
    frequencies = np.split(
        np.repeat(word_counts["uses_sum"].to_numpy(), run_counts), lattice_ends
    )
    log_probs = np.full(trie.size, -np.log(trie.size))
    for _ in range(passes):
        expected_counts = np.full(trie.size, PSEUDO_COUNT)
        for lattice, counts in zip(lattices, frequencies[:-1], strict=True):
            expected_counts += lattice.expected_uses(log_probs, counts)
        log_probs = np.log(expected_counts / expected_counts.sum())
    return log_probs.astype(np.float32)


def split_into_byte_runs(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split space-prefixed words into runs of at most `MAX_RUN_BYTES`. Return the runs and each word's run count."""
    data, offsets = to_utf8_buffer(pc.binary_join_element_wise("", words, " "))
    run_offsets = split_long_spans(offsets, MAX_RUN_BYTES)
    return from_utf8_buffer(data, run_offsets, pa.binary()), np.diff(
        np.searchsorted(run_offsets, offsets)
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, the most likely known language of the whole text, and its probability `score`.

    Text in a language the model wasn't trained on gets the closest one and a score near 0. Null texts, texts without
    letters and all texts under a model with no languages get 'und' and 0. Ties are broken by language name. The
    output has one row per input row, including duplicates, and is empty for empty input. Existing columns with these
    two names are replaced.
    """
    return add_text_columns(
        docs, text, "lang_pred string, score double", model.predict, BATCH_BYTES
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    text: str = "text",
    languages: Collection[str] | None = None,
    fill: str | None = None,
) -> DataFrame:
    """Keep rows predicted with at least `min_score` to be in one of `languages` (by default, any known language).

    Rows are unchanged, except that nulls in the `fill` column are set to the predicted language. Requesting a language
    the model wasn't trained on raises ValueError. A model with no languages drops only null texts and texts without
    letters.
    """
    if unknown := set(languages or ()).difference(model.languages):
        raise ValueError(f"The model has not learned {', '.join(sorted(unknown))}.")
    if not model.languages:
        return docs.where(quoted_col(text).rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "identified")

    def predict_confident(texts: pa.Array) -> Columns:
        predictions = model.predict(texts)
        is_confident = (predictions["lang_pred"] != UNDETERMINED) & (
            predictions["score"] >= min_score
        )
        return {pred_col: np.where(is_confident, predictions["lang_pred"], None)}

    is_allowed = col(pred_col).isin(
        list(model.languages if languages is None else languages)
    )
    filtered_df = add_text_columns(
        docs, text, f"{pred_col} string", predict_confident, BATCH_BYTES
    ).where(is_allowed)
    return (
        filtered_df.withColumn(fill, coalesce(quoted_col(fill), pred_col))
        if fill
        else filtered_df
    ).drop(pred_col)
