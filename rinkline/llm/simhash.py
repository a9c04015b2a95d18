"""Near-duplicate detection using SimHash fingerprints of word shingles (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    monotonically_increasing_id,
)

from rinkline.functions.sql import aggregate
from rinkline.llm.batches import (
    MEGABYTE,
    Columns,
    add_text_columns,
    quoted_col,
    unique_column_name,
)
from rinkline.llm.components import connected_components, compute_salt
from rinkline.llm.gray_index import PAGE_ROWS, find_similarity_edges
from rinkline.runtime import broadcast_if_small, checkpoint

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
HASH_BATCH_SIZE = 2**16

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.float64
)
_BYTE_OFFSETS = np.arange(8) * 256


def add_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text"
) -> DataFrame:
    """Add or replace the long column `fingerprint`, the bitwise strict majority of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Shingles are space-joined and weighted by
    frequency. A text with too few words forms a single shingle; an empty or null text has fingerprint 0.
    """
    return add_text_columns(
        docs,
        text,
        "fingerprint long",
        partial(_compute_fingerprints, shingle_words=shingle_words),
        MEGABYTE,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    page_rows: int = PAGE_ROWS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and no such pair is missed. Empty
    and null texts are matched like any others. Duplicate rows each produce an output row. A row with a null id adds
    no edges: it gets the component of documents with an identical fingerprint, or null if there are none. Long texts
    are not truncated, empty input gives empty output, and other input columns are ignored.

    Fingerprints are deduplicated before the search, and components are joined back with a salted join to avoid skew.
    """
    input_df = docs.select(
        quoted_col(doc_id).cast("long").alias("doc_id"), quoted_col(text).alias("text")
    )
    fingerprints_df = add_fingerprints(input_df, shingle_words).select(
        "doc_id", "fingerprint"
    )
    fingerprints_df = checkpoint(
        fingerprints_df.withColumn("salt", compute_salt(monotonically_increasing_id()))
    )
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), collect_set("salt").alias("salts")
    )
    distinct_df = checkpoint(distinct_df.filter("id is not null"))
    roots_df = connected_components(
        find_similarity_edges(
            distinct_df.select("id", "fingerprint"), max_distance, page_rows
        )
    )
    components_df = distinct_df.join(roots_df, col("id") == col("node"), "left").select(
        "fingerprint",
        explode("salts").alias("salt"),
        coalesce("root", "id").alias("component_id"),
    )
    return fingerprints_df.join(components_df, ["fingerprint", "salt"], "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Among rows that share an id, the first in text order is kept. Rows with a null id can't be ranked, so all are kept.
    Texts are shuffled only if the set of dropped ids is too large to broadcast.
    """
    groups_df = find_near_duplicate_groups(
        docs, shingle_words, max_distance, doc_id=doc_id, text=text
    )
    id_stats_df = aggregate(
        groups_df, ["doc_id"], stays="any(doc_id = component_id)", copies="count(*)"
    )
    flagged_ids_df = checkpoint(
        id_stats_df.filter("doc_id is not null and (copies > 1 or not stays)")
    )

    def filter_by_ids(ids_df: DataFrame, how: str) -> DataFrame:
        lookup_df = broadcast_if_small(ids_df.select(col("doc_id").alias(join_key_col)))
        return docs.join(lookup_df, quoted_col(doc_id) == col(join_key_col), how)

    join_key_col = unique_column_name(docs, "listed_id")
    row_number_col = unique_column_name(docs, "turn")
    unique_df = filter_by_ids(flagged_ids_df, "left_anti")
    duplicate_ids_df = flagged_ids_df.filter("stays")
    if duplicate_ids_df.isEmpty():
        return unique_df
    row_number = F.row_number().over(
        Window.partitionBy(quoted_col(doc_id)).orderBy(
            quoted_col(text).asc_nulls_last()
        )
    )
    return unique_df.union(
        filter_by_ids(duplicate_ids_df, "left_semi")
        .withColumn(row_number_col, row_number)
        .filter(col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    fingerprints = [
        _compute_simhash(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return {"fingerprint": fingerprints}


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash, deriving the bit counts from a histogram of each of the eight hash bytes."""
    words = text.lower().split()
    shifted_words = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_digest,
        map(b" ".join, zip(*shifted_words, strict=False)),
        repeat(HASH_SEED),
    )
    byte_counts = np.zeros((8, 256))
    while digests := b"".join(islice(hashes, HASH_BATCH_SIZE)):
        bin_indices = np.frombuffer(digests, np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
        byte_counts += np.bincount(
            bin_indices.ravel(), minlength=byte_counts.size
        ).reshape(8, 256)
    return int.from_bytes(
        np.packbits(byte_counts @ _BYTE_TO_BITS > byte_counts[0].sum() / 2), signed=True
    )
