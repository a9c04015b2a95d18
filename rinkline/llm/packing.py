"""Conflict-constrained best-fit packing of documents into training sequences of a fixed number of tokens.

Only documents longer than a sequence are split (Ding et al., 2024). The pieces are placed longest first, each into
the fullest bin that has room and contains no piece from the same source or duplicate cluster.

That order packs the short pieces of a dominant source or cluster poorly: they come last, and each opens a bin that
no remaining piece can fill. A second packing therefore starts with those pieces, which need separate bins anyway
(Gendreau et al., 2004), and the packing with fewer bins is used.
"""

from collections import Counter
from collections.abc import Hashable, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from rinkline.functions.sql import aggregate, with_columns
from rinkline.llm.batches import MEGABYTE, add_text_columns, quoted_col
from rinkline.llm.vocabulary import count_tokens, tokenize
from rinkline.operators.ordering import first_per_group, with_group_position
from rinkline.operators.skew import look_up
from rinkline.runtime import checkpoint

DEFAULT_CAPACITY = 2048
POOL_PIECES = 2**13

_PIECE_COLUMNS = ("doc_id", "piece", "token_start", "n_tokens", "source", "cluster")


class OpenBins:
    """Bins that are not yet full, indexed by residual capacity.

    Bit r of `residuals` is set if some bin has exactly r tokens free. Those bins are grouped by their source and
    cluster bitmasks, so bins with the same conflicts are skipped together. The bits common to every bin added so far
    let a search exit early when no bin can be compatible.
    """

    def __init__(self):
        self.residuals = 0
        self.common_sources = self.common_clusters = -1
        self.filed: dict[int, dict[tuple[int, int], list[int]]] = {}

    def add(self, bin_id: int, residual: int, sources: int, clusters: int) -> None:
        if residual:
            self.filed.setdefault(residual, {}).setdefault(
                (sources, clusters), []
            ).append(bin_id)
            self.residuals |= 1 << residual
            self.common_sources &= sources
            self.common_clusters &= clusters

    def take_tightest(
        self, size: int, source: int, cluster: int
    ) -> tuple[int, int, int, int] | None:
        """Remove and return the compatible bin with the smallest residual capacity of at least `size`, if any."""
        if source & self.common_sources or cluster & self.common_clusters:
            return None
        residual = size
        while candidate_bits := self.residuals >> residual:
            residual += (candidate_bits & -candidate_bits).bit_length() - 1
            for sources, clusters in self.filed[residual]:
                if not (sources & source or clusters & cluster):
                    return (
                        self._remove(residual, (sources, clusters)),
                        residual,
                        sources,
                        clusters,
                    )
            residual += 1
        return None

    def _remove(self, residual: int, masks: tuple[int, int]) -> int:
        bins_by_masks = self.filed[residual]
        bin_id = bins_by_masks[masks].pop()
        if not bins_by_masks[masks]:
            del bins_by_masks[masks]
        if not bins_by_masks:
            self.residuals ^= 1 << residual
        return bin_id


def pack_documents(
    docs: DataFrame,
    encoding: tiktoken.Encoding,
    capacity: int = DEFAULT_CAPACITY,
    pool_pieces: int = POOL_PIECES,
    source: str | None = "source",
    cluster: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    groups: DataFrame | None = None,
) -> DataFrame:
    """Count the tokens of each full text in `docs` using `encoding`, then pack them with `pack_lengths`.

    Duplicate clusters come from `groups`, the output of `find_near_duplicate_groups`, which is joined to the lengths
    rather than the texts, or otherwise from the `cluster` column. Without either, identical texts form a cluster.
    `source=None` allows several documents from one source in a bin. Null texts are treated as empty, an empty input
    gives no rows, and all other columns are ignored.
    """
    projected = docs.select(
        quoted_col(doc_id).alias("doc_id"),
        quoted_col(text).alias("text"),
        (quoted_col(source) if source else lit(None)).cast("string").alias("source"),
        (quoted_col(cluster) if cluster else xxhash64(quoted_col(text))).alias(
            "cluster"
        ),
    )
    lengths = add_text_columns(
        projected,
        "text",
        "length long",
        lambda texts: {"length": count_tokens(texts, encoding)},
        4 * MEGABYTE,
    )
    if groups is not None:
        components = aggregate(groups, ["doc_id"], component="min(component_id)")
        joined = look_up(
            checkpoint(lengths.drop("text")),
            components,
            "doc_id",
            ["source", "cluster", "length"],
        )
        lengths = with_columns(joined, cluster="coalesce(component, cluster)")
    return pack_lengths(lengths, capacity, pool_pieces)


def pack_lengths(
    lengths: DataFrame, capacity: int = DEFAULT_CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Pack every token of `lengths` (`doc_id`, `source`, `cluster`, `length`) into bins of `capacity` tokens.

    Returns one row per piece: `doc_id`, the zero-based `piece`, its `token_start` in the document, `n_tokens`,
    `source`, `cluster`, `bin_id` and `bin_offset`. No bin contains two pieces from the same source or cluster; null
    values never conflict. A document with zero or null length gets one row with no bin. Duplicate rows and null ids
    are packed normally. Ties are broken by a row hash, so the result doesn't depend on the input partitioning.

    The pieces are shuffled into equal-sized pools of at most `pool_pieces`, which spreads large sources and clusters
    evenly, and each pool is packed independently. Bin ids are unique, with gaps between pools.
    """
    if capacity < 1 or pool_pieces < 1:
        raise ValueError("capacity and pool_pieces must be positive.")
    pieces = with_columns(
        lengths.selectExpr(
            "doc_id", "source", "cluster", "cast(greatest(length, 0) as long) as length"
        ),
        piece=f"explode(sequence(0L, greatest(length - 1, 0) div {capacity}))",
    )
    pieces = with_columns(
        pieces,
        token_start=f"piece * {capacity}",
        n_tokens=f"least(length - piece * {capacity}, {capacity})",
        draw="xxhash64(doc_id, source, cluster, length, piece)",
        copy="monotonically_increasing_id()",
    )
    shuffled = with_group_position(
        checkpoint(pieces.select(*_PIECE_COLUMNS, "draw", "copy")),
        [],
        ["draw", "doc_id", "copy"],
    )
    pool_size = f"ceil(group_size / ceil(group_size / {pool_pieces}))"
    pools = shuffled.selectExpr(
        *_PIECE_COLUMNS, "position", f"position - position % {pool_size} as pool"
    )
    output_schema = pools.selectExpr(
        *_PIECE_COLUMNS, "pool as bin_id", "n_tokens as bin_offset"
    ).schema.toNullable()
    return pools.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity), output_schema
    )


def build_sequences(
    docs: DataFrame,
    layout: DataFrame,
    encoding: tiktoken.Encoding,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Build the unpadded training sequences described by a `layout` from `pack_documents`.

    Returns one row per `bin_id`: its `tokens`, and the `doc_ids` and `lengths` of its pieces in order. Texts are
    joined by id, so a piece whose id is null, missing or shared with a shorter text raises an error.
    """
    projected = docs.select(
        quoted_col(doc_id).alias("doc_id"), quoted_col(text).alias("text")
    )
    texts = first_per_group(projected.filter("text is not null"), ["doc_id"], ["text"])
    pieces = layout.filter("bin_id is not null")
    token_ranges = aggregate(
        pieces, ["doc_id"], cuts="collect_set(struct(token_start, n_tokens))"
    )
    tokenized = add_text_columns(
        texts.join(token_ranges, "doc_id"),
        "text",
        "tokens array<int>",
        lambda batch: {"tokens": tokenize(batch, encoding)},
    )
    slice_expr = "struct(cut.token_start as token_start, slice(tokens, cut.token_start + 1, cut.n_tokens) as tokens)"
    piece_tokens = tokenized.selectExpr(
        "doc_id", f"inline(transform(cuts, cut -> {slice_expr}))"
    )
    validation_expr = "if(size(tokens) = n_tokens, tokens, raise_error('The layout does not match the documents.'))"
    validated = with_columns(
        pieces.join(piece_tokens, ["doc_id", "token_start"], "left"),
        tokens=validation_expr,
    )
    bins = aggregate(
        validated,
        ["bin_id"],
        held="sort_array(collect_list(struct(bin_offset, doc_id, n_tokens, tokens)))",
    )
    return bins.selectExpr(
        "bin_id",
        "flatten(held.tokens) tokens",
        "held.doc_id doc_ids",
        "held.n_tokens lengths",
    )


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> list[tuple[int, int]]:
    """Pack items of positive size in the given order and return each item's zero-based bin id and offset."""
    bins, num_bins, placements = OpenBins(), 0, []
    for size, source, cluster in zip(
        sizes,
        _build_conflict_masks(sources),
        _build_conflict_masks(clusters),
        strict=True,
    ):
        best_bin = bins.take_tightest(size, source, cluster)
        bin_id, residual, bin_sources, bin_clusters = best_bin or (
            num_bins,
            capacity,
            0,
            0,
        )
        num_bins = max(num_bins, bin_id + 1)
        placements.append((bin_id, capacity - residual))
        bins.add(bin_id, residual - size, bin_sources | source, bin_clusters | cluster)
    return placements


def pack_fewest_bins(
    sizes: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    capacity: int,
) -> np.ndarray:
    """Run `pack_best_fit` in the given order or, if it uses fewer bins, with the most common source and cluster first."""
    priorities = np.maximum(
        _most_common_value_counts(sources), _most_common_value_counts(clusters)
    )
    packings = []
    for order in (np.arange(len(sizes)), np.argsort(-priorities, kind="stable")):
        reordered = (
            [values[i] for i in order.tolist()] for values in (sizes, sources, clusters)
        )
        packings.append(
            np.array(pack_best_fit(*reordered, capacity), np.int64).reshape(-1, 2)[
                np.argsort(order)
            ]
        )
    return min(packings, key=lambda placements: placements[:, 0].max(initial=0))


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    pool = pool.sort_by([("n_tokens", "descending"), ("position", "ascending")])
    is_empty = pool["n_tokens"].to_numpy() == 0
    non_empty = pool.slice(0, np.count_nonzero(~is_empty))
    placements = pack_fewest_bins(
        *(non_empty[name].to_pylist() for name in ("n_tokens", "source", "cluster")),
        capacity,
    )
    bin_ids, offsets = np.pad(placements, [(0, np.count_nonzero(is_empty)), (0, 0)]).T
    packed = pool.select(_PIECE_COLUMNS).append_column(
        "bin_id", pa.array(bin_ids + pool["pool"][0].as_py(), mask=is_empty)
    )
    return packed.append_column("bin_offset", pa.array(offsets, mask=is_empty))


def _most_common_value_counts(values: Sequence[Hashable]) -> np.ndarray:
    """Map each occurrence of the most common non-null value to its count, and all other values to 0."""
    counts = Counter(value for value in values if value is not None)
    most_common = max(counts, key=counts.get, default=None)
    return np.array(
        [counts[value] * (value == most_common) for value in values], np.int64
    )


def _build_conflict_masks(values: Sequence[Hashable]) -> list[int]:
    """Assign a distinct bit to each repeated non-null value. Other values can't conflict and map to 0."""
    repeated = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    masks = {value: 1 << i for i, value in enumerate(repeated)}
    return [masks.get(value, 0) for value in values]
