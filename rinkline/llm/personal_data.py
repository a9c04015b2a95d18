"""Personal data (PII) detection and redaction: validated regexes for standard formats, a trained tagger for the rest."""

import re
from collections.abc import Callable, Sequence
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length

from rinkline.llm.batches import (
    MEGABYTE,
    Columns,
    add_text_columns,
    quoted_col,
    unique_column_name,
)
from rinkline.llm.personal_data_examples import generate_synthetic_examples
from rinkline.llm.span_tagger import Span, SpanTagger
from rinkline.llm.token_classes import CARD_DIGITS, DIGIT_GROUPS, luhn_remainder

BATCH_BYTES = 8 * MEGABYTE
MAX_TRAINING_CHARS = 2_000_000
SPANS_TYPE = "array<struct<kind: string, start: long, end: long, learned: boolean>>"


def _is_email(match: re.Match) -> bool:
    return match[1] is not None


def _is_ip(match: re.Match) -> bool:
    return match[1] is not None and all(
        int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")
    )


def _is_card(match: re.Match) -> bool:
    """Check that the match has 12 to 19 digits and passes the Luhn check."""
    return (
        sum(map(str.isdigit, match[0])) in CARD_DIGITS and luhn_remainder(match[0]) == 0
    )


def _is_phone(match: re.Match) -> bool:
    return 9 <= sum(map(str.isdigit, match[0])) <= 15


# The regex and validator for each kind. The email and IP regexes also match a bare prefix, which the validator rejects:
# this consumes a long run of letters or digits in one match instead of retrying at every character.
PATTERNS: dict[str, tuple[re.Pattern, Callable[[re.Match], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": (re.compile(r"[0-9]+((?:\.[0-9]+){3})?"), _is_ip),
    "card": (DIGIT_GROUPS, _is_card),
    "phone": (re.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
}


@cache
def default_tagger() -> SpanTagger:
    """Return a tagger trained on synthetic emails, IP addresses, cards, phones, accounts, secrets and names."""
    return SpanTagger.fit(generate_synthetic_examples())


def fit_tagger(labelled: DataFrame, max_chars: int = MAX_TRAINING_CHARS) -> SpanTagger:
    """Train a tagger on a small DataFrame of `text` and `spans`, a list of (`kind`, `start`, `end`) in code points.

    Raises ValueError if the distinct rows exceed `max_chars` characters. Null texts and incomplete spans are skipped,
    and a null list is treated as empty. An input without spans gives a tagger that finds nothing.
    """
    valid_spans_expr = (
        "filter(spans, span -> span.kind is not null and span.start < span.end)"
    )
    spans_expr = f"transform({valid_spans_expr}, span -> struct(span.kind, span.start, span.end))"
    examples = (
        labelled.filter("text is not null")
        .selectExpr("text", f"{spans_expr} as spans")
        .distinct()
    )
    if (examples.agg(F.sum(length("text") + 1)).first()[0] or 0) > max_chars:
        raise ValueError(f"Expected at most {max_chars} characters of labelled text.")
    return SpanTagger.fit(
        sorted(
            (text, [Span(*span) for span in spans or ()])
            for text, spans in examples.collect()
        )
    )


def find_personal_data(
    docs: DataFrame, tagger: SpanTagger, text: str = "text"
) -> DataFrame:
    """Add `spans`: (`kind`, `start`, `end`, `learned`), with code point offsets into the full text and `end` exclusive.

    The leftmost non-overlapping matches of each regex in `PATTERNS` are always included if they pass validation.
    Tagger spans not contained in one of those are added with `learned` set. Spans are sorted by start, then by kind
    in `PATTERNS` order. Null and empty texts get an empty list. Each input row, including duplicates, produces one
    output row, so an empty input gives an empty result. An existing `spans` column is replaced.
    """
    return add_text_columns(
        docs,
        text,
        f"spans {SPANS_TYPE}",
        lambda texts: {"spans": _find_all_spans(texts, tagger)},
        BATCH_BYTES,
    )


def redact_personal_data(
    docs: DataFrame, tagger: SpanTagger, text: str = "text"
) -> DataFrame:
    """Replace the spans detected by `find_personal_data` with markers such as [EMAIL].

    Overlapping spans are merged under the first span's marker. Null texts, texts without personal data and all other
    columns are unchanged.
    """
    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(texts: pa.Array) -> Columns:
        texts_with_spans = zip(texts, _find_all_spans(texts, tagger), strict=True)
        return {
            redacted_col: [
                _mask_spans(value.as_py(), spans) if spans else None
                for value, spans in texts_with_spans
            ]
        }

    redacted_docs = add_text_columns(
        docs, text, f"{redacted_col} string", redact_batch, BATCH_BYTES
    )
    return redacted_docs.withColumn(
        text, coalesce(redacted_col, quoted_col(text))
    ).drop(redacted_col)


def find_pattern_spans(text: str) -> list[Span]:
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in filter(is_valid, pattern.finditer(text))
    ]


def _find_all_spans(
    texts: pa.Array, tagger: SpanTagger
) -> list[list[tuple[str, int, int, bool]]]:
    may_match = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
    matched = (
        find_pattern_spans(text.as_py()) if is_candidate else []
        for text, is_candidate in zip(texts, may_match, strict=True)
    )
    return list(map(_merge_spans, matched, tagger.tag(texts)))


def _merge_spans(
    matched: list[Span], tagged: list[Span]
) -> list[tuple[str, int, int, bool]]:
    candidates = [
        *((span, False) for span in matched),
        *((span, True) for span in tagged),
    ]
    spans, max_end = [], 0
    for span, learned in sorted(candidates, key=lambda candidate: candidate[0].start):
        if not learned or span.end > max_end:
            spans.append((*span, learned))
            max_end = max(max_end, span.end)
    return sorted(
        spans, key=lambda span: (span[1], [*PATTERNS, span[0]].index(span[0]))
    )


def _mask_spans(text: str, spans: Sequence[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
