"""Ranked lexical search: exact BM25 in integer arithmetic, over a document-partitioned inverted index.

Each task indexes its own documents in segments of a few megabytes, so no text is shuffled and no posting list spans
more than one segment. A search shuffles only the posting lists of its query terms. Each segment finds its top-k
documents per query with `ImpactLists.best`, using corpus-wide statistics, and the per-segment results are merged.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    col,
    explode,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
)

from rinkline.functions.sql import aggregate, with_columns
from rinkline.llm.batches import MEGABYTE, split_batches_by_bytes, quoted_col
from rinkline.llm.impact_lists import ImpactLists
from rinkline.llm.words import Words, find_run_starts, from_utf8_buffer, to_utf8_buffer
from rinkline.operators.ordering import top_n_per_group
from rinkline.operators.skew import look_up, prefilter_by_keys
from rinkline.runtime import BROADCAST_ROWS, checkpoint

DEFAULT_TOP_K = 10
SEGMENT_BYTES = 8 * MEGABYTE

# Terms are runs of digits, ASCII letters and non-ASCII characters. Only A to Z are lower-cased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

# `postings` holds a pair of 32-bit integers for each of the `documents`: its slot in the segment and the term frequency.
# The row for the empty term holds segment metadata: a 64-bit document id and length for each slot.
INDEX_SCHEMA = (
    "segment bigint, term string, documents bigint, occurrences bigint, postings binary"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in integer arithmetic: `saturation` is 10 * k1, and `length_percent` is 100 * b."""

    saturation: int = 8
    length_percent: int = 75

    def weight(self, doc_freq_expr: str, num_docs: int) -> str:
        """Return a SQL expression for the IDF weight of a term that occurs in `doc_freq_expr` of `num_docs` documents."""
        return f"floor(1000 * ln({2 * num_docs + 2}D / (2 * {doc_freq_expr} + 1)))"

    def norms(
        self, doc_lengths: np.ndarray, num_docs: int, total_terms: int
    ) -> np.ndarray:
        """Return length norms, about 100 for an average-length document. Intermediate products can exceed 64 bits."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.length_percent * num_docs) // total_terms
        )
        return 100 - self.length_percent + relative_lengths.astype(np.int64)

    def impacts(self, term_freqs: np.ndarray | int, norms: np.ndarray) -> np.ndarray:
        return 10**9 * term_freqs // (1000 * term_freqs + self.saturation * norms)


def index_documents(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Build the inverted index of `docs`, with one row per segment and term. Persist it to `search` it more than once.

    Each row is a document, so duplicate rows are counted and ranked separately. Rows with a null id, and texts that
    are null or have no terms, are skipped. Long texts are not truncated. Other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            doc_ids = batch["doc_id"].to_numpy()
            for texts in split_batches_by_bytes(batch["text"], segment_bytes):
                yield from _index_segment(segment_id, doc_ids[: len(texts)], texts)
                segment_id = segment_id + 1
                doc_ids = doc_ids[len(texts) :]

    texts_df = docs.select(
        quoted_col(doc_id).cast("long").alias("doc_id"),
        make_valid_utf8(quoted_col(text)).alias("text"),
    )
    return texts_df.dropna().mapInArrow(index_partition, INDEX_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    top: int = DEFAULT_TOP_K,
    scoring: Bm25 = Bm25(),
    text: str = "text",
    query_id: str = "item_id",
    block_terms: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return each query's `top` documents with a positive score, as `query_id`, `rank`, `doc_id` and `score`.

    Terms are weighted by their frequency in the query, and ties are broken by ascending id. Rows that share an id,
    including null, form one query made of their distinct texts. A query with no indexed terms returns no rows, as
    does an empty table. Other columns are ignored. Queries stay distributed: each task processes a block of queries
    with about `block_terms` terms, and they are broadcast only if they fit in a single block.
    """
    if top < 1:
        raise ValueError("Ask for at least one document per query.")
    texts_df = queries.select(
        quoted_col(query_id).alias("query"), quoted_col(text).alias("text")
    ).distinct()
    terms_df = texts_df.select(
        "query", explode(array_append(_extract_terms(col("text")), "")).alias("term")
    )
    query_terms_df = checkpoint(
        aggregate(terms_df, ["query", "term"], repeats="count(*)")
    )
    num_query_terms = query_terms_df.count()
    postings_df = checkpoint(
        prefilter_by_keys(index, query_terms_df.select("term"), num_query_terms)
    )
    corpus_stats_df = postings_df.filter("term = ''").selectExpr(
        "nvl(sum(documents), 0)", "nvl(sum(occurrences), 0)"
    )
    num_docs, total_terms = corpus_stats_df.first()

    def search_group(rows: pa.Table) -> pa.Table:
        return _search_segment(rows, scoring, num_docs, total_terms, top)

    num_blocks = max(math.ceil(num_query_terms / block_terms), 1)
    bucketed_df = with_columns(
        query_terms_df, block=f"pmod(xxhash64(query), {num_blocks})"
    )
    term_queries_df = aggregate(
        bucketed_df, ["term", "block"], askers="collect_list(struct(query, repeats))"
    )
    idf_df = aggregate(
        postings_df, ["term"], weight=scoring.weight("sum(documents)", num_docs)
    )
    joined_df = look_up(
        postings_df,
        term_queries_df.join(idf_df, "term"),
        "term",
        ["segment"],
        broadcast_rows=num_query_terms if num_blocks == 1 else 0,
    )
    schema = query_terms_df.selectExpr(
        "query", "bigint(null) as doc_id", "bigint(null) as score"
    ).schema
    hits_df = (
        joined_df.filter("block is not null")
        .groupBy("segment", "block")
        .applyInArrow(search_group, schema)
    )
    ranked_df = top_n_per_group(
        hits_df, ["query"], ["score desc", "doc_id"], top, "rank"
    )
    return ranked_df.select(col("query").alias(query_id), "rank", "doc_id", "score")


def _extract_terms(text: Column) -> Column:
    lowercased = translate(
        make_valid_utf8(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


def _index_segment(
    segment_id: int, doc_ids: np.ndarray, texts: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Yield one segment's index rows. Slots are assigned by ascending id, so slots and ids break ties the same way."""
    data, offsets = to_utf8_buffer(texts)
    words = Words.of(
        from_utf8_buffer(
            np.frombuffer(_TERM_TRANSLATION_TABLE, np.uint8)[data], offsets, pa.string()
        )
    )
    if not len(words.codes):
        return
    doc_lengths = words.counts()
    id_order = np.argsort(doc_ids)
    nonempty_docs = id_order[doc_lengths[id_order] > 0]
    slots = np.zeros(len(doc_ids), np.int64)
    slots[nonempty_docs] = np.arange(len(nonempty_docs))
    pairs, term_freqs = np.unique(
        words.codes.astype(np.int64) << 32 | slots[words.owners], return_counts=True
    )

    def build_batch(
        terms: pa.Array, starts: np.ndarray, postings: np.ndarray
    ) -> pa.RecordBatch:
        bounds = np.append(starts, len(postings))
        return pa.record_batch(
            {
                "segment": np.full(len(terms), segment_id),
                "term": terms,
                "documents": np.diff(bounds),
                "occurrences": np.add.reduceat(postings[:, 1], starts, dtype=np.int64),
                "postings": from_utf8_buffer(
                    postings, bounds * postings[0].nbytes, pa.binary()
                ),
            }
        )

    yield build_batch(
        pa.array([""]),
        np.zeros(1, np.int64),
        np.column_stack([doc_ids[nonempty_docs], doc_lengths[nonempty_docs]]),
    )
    yield build_batch(
        words.distinct,
        find_run_starts(pairs >> 32),
        np.column_stack([pairs, term_freqs]).astype(np.uint32),
    )


def _search_segment(
    rows: pa.Table, scoring: Bm25, num_docs: int, total_terms: int, top: int
) -> pa.Table:
    rows = rows.sort_by("term").combine_chunks().to_batches()[0]
    doc_ids, doc_lengths = (
        np.frombuffer(rows["postings"][0].as_buffer(), np.int64).reshape(-1, 2).T
    )
    norms = scoring.norms(doc_lengths, num_docs, total_terms)
    terms = rows[1:]
    slots, term_freqs = (
        to_utf8_buffer(terms["postings"])[0]
        .view(np.uint32)
        .astype(np.int64)
        .reshape(-1, 2)
        .T
    )
    impacts = scoring.impacts(term_freqs, norms[slots])
    min_impacts = scoring.impacts(1, norms)
    impact_lists = ImpactLists.of(
        terms["documents"].to_numpy(), slots, impacts, min_impacts
    )

    query_terms = terms["askers"].flatten()
    term_ids = np.repeat(
        np.arange(len(terms)), terms["askers"].value_lengths().to_numpy()
    )
    weights = (
        terms["weight"].to_numpy()[term_ids] * query_terms.field("repeats").to_numpy()
    )
    queries = query_terms.field("query").dictionary_encode(null_encoding="encode")
    order = np.argsort(queries.indices.to_numpy())
    query_groups = np.split(
        order, find_run_starts(queries.indices.to_numpy()[order])[1:]
    )
    top_slots, scores, _ = zip(
        *(impact_lists.best(term_ids[idx], weights[idx], top) for idx in query_groups),
        strict=True,
    )
    query_ids = queries.dictionary.take(
        np.repeat(np.arange(len(top_slots)), list(map(len, top_slots)))
    )
    return pa.table(
        {
            "query": query_ids,
            "doc_id": doc_ids[np.concatenate(top_slots)],
            "score": np.concatenate(scores),
        }
    )
