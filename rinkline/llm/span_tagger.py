"""Supervised span tagging with a conditional random field (CRF) over word-shape features."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rinkline.llm.batches import MEGABYTE, split_batches_by_bytes
from rinkline.llm.crf import PackedSequences, Crf
from rinkline.llm.token_classes import LATIN_LOWER_CASE_BIT, classify_tokens
from rinkline.llm.words import (
    SPACE,
    SYMBOL,
    classify_characters,
    to_code_points,
    combine_hashes,
    find_run_starts,
    hash_spans,
    encode_word_shapes,
)

# Maps each token attribute to the relative token offsets at which it is used as a feature.
FEATURE_TEMPLATES = {
    "word": (-3, -2, -1, 0, 1, 2),
    "sized_shape": (-2, -1, 0, 1, 2),
    "classed_shape": (-2, -1, 0, 1, 2),
    "class_run": (0,),
    "sized_prefix": (0,),
    "shape_run": (-1, 0, 1),
    "sized_shape_run": (-1, 0, 1),
    "word_pair": (-1,),
}
CONTEXT_RADIUS = 3
MIN_OCCURRENCES = 3
MAX_LENGTH_FEATURE = 24
PREFIX_CHARS = 4


class Span(NamedTuple):
    """A labelled range of code points, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


class Tokens:
    """A tokenised batch of texts. A token is an alphanumeric run or a run of one symbol; each line is a sequence."""

    def __init__(self, texts: pa.Array):
        code_points, self.text_starts = to_code_points(texts)
        char_classes = classify_characters(code_points)
        run_starts = find_run_starts(
            np.where(char_classes == SYMBOL, code_points + 2, char_classes != SPACE)
        )
        token_runs = np.flatnonzero(char_classes[run_starts] != SPACE)
        self.starts = run_starts[token_runs]
        self.ends = run_starts[token_runs + 1]
        line_lengths = np.diff(
            np.searchsorted(self.starts, np.flatnonzero(code_points == ord("\n"))),
            prepend=0,
        )
        line_lengths = line_lengths[line_lengths > 0]
        self.chains = PackedSequences(line_lengths)
        # Zero-pad the attributes around every line so that context windows never cross a line boundary.
        self.slots = np.arange(len(self.starts)) + CONTEXT_RADIUS * np.repeat(
            np.arange(len(line_lengths)) + 1, line_lengths
        )
        shape = encode_word_shapes(
            code_points, char_classes, self.starts, self.ends
        ) << 1 | (char_classes[self.starts - 1] == SPACE)
        token_lengths = np.minimum(self.ends - self.starts, MAX_LENGTH_FEATURE).astype(
            np.uint64
        )
        sized_shape = self._laid_out(shape << 8 | token_lengths)
        shape = self._laid_out(shape)
        word_and_prefix_ends = np.stack(
            [self.ends, np.minimum(self.ends, self.starts + PREFIX_CHARS)]
        )
        hashes = hash_spans(
            code_points | LATIN_LOWER_CASE_BIT, self.starts, word_and_prefix_ends
        )
        word, prefix = map(self._laid_out, hashes)
        token_class = self._laid_out(
            classify_tokens(texts, self.text_starts, self.starts, hashes[0])
        )
        leading_zero = self._laid_out(code_points[self.starts] == ord("0"))
        self.attributes = {
            "word": word,
            "sized_prefix": prefix + (sized_shape & 0xFF),
            "sized_shape": sized_shape,
            "classed_shape": (shape << 1 | leading_zero & (token_class == 0)) << 8
            | token_class,
            "class_run": combine_hashes(
                shape,
                token_class,
                np.roll(token_class, 1),
                np.maximum(np.roll(token_class, 2), np.roll(token_class, 3)),
            ),
            "shape_run": combine_hashes(np.roll(shape, 1), shape, np.roll(shape, -1)),
            "sized_shape_run": combine_hashes(
                np.roll(sized_shape, 1), sized_shape, np.roll(sized_shape, -1)
            ),
            "word_pair": combine_hashes(np.roll(word, 1), word),
        }

    def features(self, vocab: dict[str, pd.Index]) -> Iterator[np.ndarray]:
        """Yield each template's feature ids. A template has one id per `vocab` value and one out-of-vocabulary id."""
        base_id = 0
        for name, offsets in FEATURE_TEMPLATES.items():
            value_ids = vocab[name].get_indexer(self.attributes[name]) + 1
            for offset in offsets:
                yield value_ids[self.slots + offset] + base_id
                base_id += len(vocab[name]) + 1

    def _laid_out(self, values: np.ndarray) -> np.ndarray:
        padded = np.zeros(self.slots.max(initial=0) + CONTEXT_RADIUS + 1, np.uint64)
        padded[self.slots] = values
        return padded


@dataclass(frozen=True)
class SpanTagger:
    """A CRF tagger with BIO labels: span kind k uses 2k + 1 for its first token and 2k + 2 for the rest."""

    kinds: tuple[str, ...]
    known: dict[str, pd.Index]
    crf: Crf

    @classmethod
    def fit(cls, examples: Sequence[Example]) -> "SpanTagger":
        """Train a tagger. Each token is labelled by the span it overlaps; if spans overlap, the later one is used."""
        kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
        tokens = Tokens(pa.array([text for text, _ in examples], pa.string()))
        labels = np.zeros(len(tokens.starts), np.int64)
        for text_start, (text, spans) in zip(
            tokens.text_starts, examples, strict=False
        ):
            for kind, start, end in spans:
                first_token = np.searchsorted(
                    tokens.ends, text_start + max(start, 0), "right"
                )
                span_labels = labels[
                    first_token : np.searchsorted(
                        tokens.starts, text_start + min(end, len(text))
                    )
                ]
                span_labels[:1], span_labels[1:] = (
                    2 * kinds.index(kind) + 1,
                    2 * kinds.index(kind) + 2,
                )
        value_counts = {
            name: np.unique(values, return_counts=True)
            for name, values in tokens.attributes.items()
        }
        vocab = {
            name: pd.Index(values[counts >= MIN_OCCURRENCES])
            for name, (values, counts) in value_counts.items()
        }
        feature_count = sum(
            len(offsets) * (len(vocab[name]) + 1)
            for name, offsets in FEATURE_TEMPLATES.items()
        )
        crf = Crf.fit(
            list(tokens.features(vocab)),
            labels,
            tokens.chains,
            (feature_count, 2 * len(kinds) + 1),
        )
        return cls(kinds, vocab, crf)

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return each text's spans in order. Spans never cross a line break, so long texts are decoded in batches."""
        lines_by_text = pc.split_pattern(texts, "\n")
        lines = lines_by_text.flatten()
        line_counts = lines_by_text.value_lengths().to_numpy()
        text_ids = np.repeat(np.arange(len(texts)), line_counts)
        line_lengths = pc.utf8_length(lines).to_numpy() + 1
        line_starts = np.cumsum(line_lengths) - line_lengths
        line_starts -= line_starts[np.cumsum(line_counts) - line_counts][text_ids]
        spans = [[] for _ in range(len(texts))]
        batch_offset = 0
        for batch in split_batches_by_bytes(lines, MEGABYTE):
            for line_id, kind_id, start, end in self._decoded(batch).tolist():
                line_start = int(line_starts[batch_offset + line_id])
                spans[text_ids[batch_offset + line_id]].append(
                    Span(self.kinds[kind_id], line_start + start, line_start + end)
                )
            batch_offset += len(batch)
        return spans

    def _decoded(self, lines: pa.Array) -> np.ndarray:
        """Decode `lines` into one row per span: (line index, kind index, start, end)."""
        tokens = Tokens(lines)
        labels = self.crf.decode(tokens.features(self.known), tokens.chains)
        kind_ids = (labels - 1) // 2
        is_continuation = (
            (labels > 0) & (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        )
        is_continuation[tokens.chains.firsts] = False
        first_tokens, last_tokens = (
            np.flatnonzero((labels > 0) & ~mask)
            for mask in (is_continuation, np.roll(is_continuation, -1))
        )
        line_ids = (
            np.searchsorted(tokens.text_starts, tokens.starts[first_tokens], "right")
            - 1
        )
        starts, ends = (
            positions - tokens.text_starts[line_ids]
            for positions in (tokens.starts[first_tokens], tokens.ends[last_tokens])
        )
        return np.column_stack([line_ids, kind_ids[first_tokens], starts, ends])
