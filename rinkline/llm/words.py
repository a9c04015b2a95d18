"""Words, word shapes and hashes of a batch of texts, as flat numpy arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character class bit flags. Caseless letters count as lowercase.
SPACE, LOWER, UPPER, DIGIT, SYMBOL = 0, 1, 2, 4, 8

# The odd multiplier of the polynomial hashes, and the two multipliers of the SplitMix64 finaliser.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of `text_count` texts, in order: word i is `distinct[codes[i]]`, in text `owners[i]`."""

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    text_count: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.int32), word_lists.value_lengths().to_numpy()
        )
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), text_indices, len(texts)
        )._respelled(encoded.dictionary)

    def letters_only(self) -> "Words":
        """Lowercase the words and strip non-letters, dropping words that become empty."""
        return self._respelled(
            pc.replace_substring_regex(pc.utf8_lower(self.distinct), r"[^\pL\pM]+", "")
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(
            np.searchsorted(
                self.owners, np.arange(self.text_count + 1, dtype=self.owners.dtype)
            )
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, given per distinct word, over the words of each text."""
        return np.bincount(self.owners, values[self.codes], self.text_count)

    def _respelled(self, replacements: pa.Array) -> "Words":
        encoded = pc.if_else(
            pc.equal(replacements, ""), None, replacements
        ).dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()[self.codes]
        return Words(
            encoded.dictionary,
            codes[codes >= 0],
            self.owners[codes >= 0],
            self.text_count,
        )


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets: each text's start, then the end of the last."""
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ].astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffer(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a string or binary array over `data` without copying it. The inverse of `to_utf8_buffer`."""
    return pa.Array.from_buffers(
        data_type,
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)],
    )


def split_long_spans(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Add to the sorted `offsets` so that spans longer than `max_length` are split every `max_length` positions."""
    long_spans = np.flatnonzero(np.diff(offsets) > max_length)
    split_counts = (offsets[long_spans + 1] - offsets[long_spans] - 1) // max_length
    new_offsets = np.repeat(
        offsets[long_spans], split_counts
    ) + max_length * concat_ranges(np.ones_like(split_counts), split_counts)
    return np.insert(offsets, np.repeat(long_spans + 1, split_counts), new_offsets)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated code points and offsets, like `to_utf8_buffer`, with a newline appended to each text."""
    code_points = np.frombuffer(
        "\n".join([*texts.to_pylist(), ""]).encode("utf-32-le"), np.uint32
    )
    return code_points, np.append(0, np.cumsum(pc.utf8_length(texts).to_numpy() + 1))


def classify_characters(code_points: np.ndarray) -> np.ndarray:
    alphabet = np.arange(int(code_points.max(initial=0)) + 1, dtype=np.uint32).view(
        "U1"
    )
    predicates = (
        np.strings.isspace,
        np.strings.isupper,
        np.strings.isalpha,
        np.strings.isdigit,
    )
    lookup_table = np.select(
        [predicate(alphabet) for predicate in predicates],
        [SPACE, UPPER, LOWER, DIGIT],
        SYMBOL,
    )
    return lookup_table.astype(np.uint8)[code_points]


def encode_word_shapes(
    code_points: np.ndarray, classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Encode each word's shape: its character classes, the class of its first character, and any trailing symbol.

    Words must be separated only by whitespace.
    """
    trailing_symbols = np.where(
        classes[ends - 1] == SYMBOL, code_points[ends - 1], 0
    ).astype(np.uint64)
    return (
        trailing_symbols << 8
        | classes[starts] << 4
        | np.bitwise_or.reduceat(classes, starts)
    )


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a position-independent 64-bit hash of each `values[start:end]`."""
    powers = np.cumprod(np.full(len(values) + 1, HASH_BASE))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values + np.uint64(1)) * powers[:-1], out=prefix_sums[1:])
    # Shift every span to the end of the array, then back to the start with a single modular inverse.
    inverse_power = np.uint64(pow(int(HASH_BASE), -len(values), 2**64))
    return combine_hashes(
        (prefix_sums[ends] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse_power
    )


def combine_hashes(*parts: np.ndarray | int) -> np.ndarray:
    """Combine an integer array and any further arrays or constants into well-distributed 64-bit hashes."""
    value = parts[0].astype(np.uint64) + HASH_BASE
    for part in parts[1:]:
        value = value * HASH_BASE + np.asarray(part).astype(np.uint64)
    value = (value ^ value >> 30) * _HASH_MULTIPLIERS[0]
    value = (value ^ value >> 27) * _HASH_MULTIPLIERS[1]
    return value ^ value >> 31


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `start`, ..., `start + length - 1`."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
