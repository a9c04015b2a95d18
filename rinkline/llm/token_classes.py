"""Token features for the tagger beyond word shape: gazetteer classes and Luhn checksum validation of long numbers."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from rinkline.llm.words import to_code_points, hash_spans

LATIN_LOWER_CASE_BIT = 0x20
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])+")
CARD_DIGITS = range(12, 20)

# Common given names that are not also common English words.
GIVEN_NAMES = """
    Adam Ahmed Aisha Alan Alexander Ali Alice Amanda Amy Ana Andrea Andrew Angela Anna Anne Anthony Antonio Barbara
    Benjamin Brian Carlos Carmen Catherine Charles Charlotte Chris Christopher Claire Daniel David Deborah Diego Dmitri
    Edward Elena Elizabeth Emily Emma Eric Fatima Francesca Gary George Giovanni Hannah Hans Hassan Helen Henry Hiroshi
    Ibrahim Isabel Ivan Jacob James Jane Jason Jean Jennifer Jessica John Jonathan Jose Joseph Joshua Juan Julia Karen
    Kate Kevin Laura Linda Lisa Lucy Luis Margaret Maria Marie Martin Mary Matthew Mei Michael Michelle Mohammed Nancy
    Natalia Nicholas Olga Oliver Olivia Omar Patricia Patrick Paul Pedro Peter Pierre Priya Rachel Rahul Rebecca Richard
    Robert Ryan Samuel Sandra Sarah Simon Sofia Sophie Stephen Steven Susan Thomas Timothy Tom Wei William Yuki
""".split()
TITLES = (
    "Mr Mrs Ms Miss Dr Prof Professor Sir Herr Frau Mme Monsieur Madame Sr Sra".split()
)
# Common first and last words of place and organisation names.
PLACE_PREFIXES = "Great United New North South East West Saint St San Santa Los Lake Mount Port Fort Royal".split()
PLACE_SUFFIXES = """
    Airport Avenue Bank Bay Bridge City College Company Council County Foundation Hospital Inc Institute Island Kingdom
    Library Ltd Museum Nations Press Prize Republic River Road School Square States Station Street Union University
""".split()
# Context words that indicate a phone number, a payment card or a non-PII number, respectively.
PHONE_WORDS = "tel phone telephone mobile cell fax call ring dial".split()
CARD_WORDS = "card visa mastercard amex".split()
SERIAL_WORDS = (
    "order invoice serial tracking part isbn ticket batch scores totals results".split()
)

WORD_CLASSES = (
    GIVEN_NAMES,
    TITLES,
    PLACE_PREFIXES,
    PLACE_SUFFIXES,
    PHONE_WORDS,
    CARD_WORDS,
    SERIAL_WORDS,
)
FAILS_CHECKSUM = len(WORD_CLASSES) + 1
PASSES_CHECKSUM = len(WORD_CLASSES) + 2


def luhn_remainder(number: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a valid number. Non-digit characters are ignored."""
    digits = [int(character) for character in reversed(number) if character.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def classify_tokens(
    texts: pa.Array,
    text_starts: np.ndarray,
    token_starts: np.ndarray,
    token_hashes: np.ndarray,
) -> np.ndarray:
    """Return each token's 1-based word class, its checksum class, or 0. `token_hashes` must be case-insensitive."""
    code_points, offsets = to_code_points(
        pa.array([word for words in WORD_CLASSES for word in words])
    )
    gazetteer_index = pd.Index(
        hash_spans(code_points | LATIN_LOWER_CASE_BIT, offsets[:-1], offsets[1:] - 1)
    )
    class_ids = [
        class_id for class_id, words in enumerate(WORD_CLASSES, 1) for _ in words
    ]
    classes = np.array([*class_ids, 0], np.uint64)[
        gazetteer_index.get_indexer(token_hashes)
    ]
    has_long_number = pc.match_substring_regex(
        texts, f"([0-9][ -]?){{{CARD_DIGITS.start}}}"
    )
    for text_idx in pc.indices_nonzero(has_long_number).to_pylist():
        for match in DIGIT_GROUPS.finditer(texts[text_idx].as_py()):
            if sum(map(str.isdigit, match[0])) in CARD_DIGITS:
                start, end = np.searchsorted(
                    token_starts, text_starts[text_idx] + np.array(match.span())
                )
                classes[start:end] = (
                    FAILS_CHECKSUM if luhn_remainder(match[0]) else PASSES_CHECKSUM
                )
    return classes
