"""Public tokenizer vocabularies, read from tiktoken rank files on the machine that submits the job."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from rinkline.llm.words import from_utf8_buffer, to_utf8_buffer, split_long_spans

ENGLISH_RANKS_FILE = "byte_bpe_50k.tiktoken"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization pattern that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_CHUNK_LENGTH = 2**13

# The UTF-8 encoding of each non-ASCII whitespace character, as an integer. The last is the ideographic space.
_MULTIBYTE_WHITESPACE = [
    int.from_bytes(chr(code_point).encode())
    for code_point in range(0x80, 0x3001)
    if chr(code_point).isspace()
]


def read_ranks(file_name: str, tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Read a byte-level vocabulary as a token-to-id mapping. The directory defaults to `$TOKENIZER_DIR`."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {file_name}, or set TOKENIZER_DIR."
        )
    entries = map(bytes.split, Path(directory, file_name).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in entries}


def build_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def count_tokens(texts: pa.Array, encoding: tiktoken.Encoding) -> np.ndarray:
    """Return the number of tokens that `tokenize` produces for each text."""
    chunks, text_offsets = _parts(texts)
    token_counts = np.fromiter(
        map(len, map(encoding.encode_ordinary, chunks.dictionary.to_numpy(False))),
        np.int64,
    )
    return np.diff(
        np.append(0, np.cumsum(token_counts[chunks.indices.to_numpy()]))[text_offsets]
    )


def tokenize(texts: pa.Array, encoding: tiktoken.Encoding) -> pa.ListArray:
    """Return the token ids of each text, treating special-token strings as ordinary text.

    The result matches encoding the whole text, unless a run of letters, digits, symbols or whitespace exceeds
    `MAX_CHUNK_LENGTH` bytes. Such a run would stall or crash the tokenizer, so it is encoded in chunks of that size.
    """
    chunks, text_offsets = _parts(texts)
    distinct_chunk_tokens = pa.array(
        map(encoding.encode_ordinary, chunks.dictionary.to_numpy(False)),
        pa.list_(pa.int32()),
    )
    chunk_tokens = distinct_chunk_tokens.take(chunks.indices)
    return pa.ListArray.from_arrays(
        chunk_tokens.offsets.take(text_offsets), chunk_tokens.values
    )


def _parts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently tokenizable chunks, and return them with each text's chunk offset.

    Chunks are dictionary-encoded so that each distinct one is tokenized once. Splitting between a word and the next
    space is safe because no token crosses that boundary. Oversized chunks are split further on `SPLIT_PATTERN`.
    """
    data, offsets = to_utf8_buffer(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] > ord(" "))
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    preceding_bytes = sum(
        data.take(after_multibyte - lag, mode="clip").astype(np.int64) << 8 * (lag - 1)
        for lag in (1, 2, 3)
    )
    is_boundary[after_multibyte] = ~(
        np.isin(preceding_bytes, _MULTIBYTE_WHITESPACE)
        | np.isin(preceding_bytes & 0xFFFF, _MULTIBYTE_WHITESPACE)
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    for chunk_idx in np.flatnonzero(np.diff(boundaries) > MAX_CHUNK_LENGTH):
        pre_tokens = regex.findall(
            SPLIT_PATTERN,
            data[boundaries[chunk_idx] : boundaries[chunk_idx + 1]].tobytes().decode(),
        )
        is_boundary[boundaries[chunk_idx] + to_utf8_buffer(pa.array(pre_tokens))[1]] = (
            True
        )
    boundaries = split_long_spans(np.flatnonzero(is_boundary), MAX_CHUNK_LENGTH)
    while len(inside_character := np.flatnonzero(data[boundaries[:-1]] >> 6 == 0b10)):
        boundaries[inside_character] -= 1
    return from_utf8_buffer(
        data, boundaries, pa.string()
    ).dictionary_encode(), np.searchsorted(boundaries, offsets)
