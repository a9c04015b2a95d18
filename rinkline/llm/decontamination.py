"""Benchmark decontamination by approximate string matching with a pigeonhole filter.

If an item occurs in a text with at most k edits and is split into k + 1 pieces, at least one piece matches exactly.
Texts are therefore scanned for exact pieces, and only the window around each hit is verified with Myers's
bit-parallel edit distance. The same argument applies to sections of a few pieces: at least one must occur with fewer
edits than it has pieces. A section fits in a machine word, so checking it first filters out spurious hits in bulk.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import chain, pairwise, starmap
from typing import TypeVar

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    concat,
    get,
    inline,
    octet_length,
    size,
    sort_array,
    struct,
    xxhash64,
)

from rinkline.functions.sql import quote_identifier
from rinkline.llm.batches import (
    MEGABYTE,
    Columns,
    add_text_columns,
    split_batches_by_bytes,
    quoted_col,
    unique_column_name,
)
from rinkline.llm.words import (
    DIGIT,
    LOWER,
    UPPER,
    classify_characters,
    to_code_points,
    concat_ranges,
    find_run_starts,
)
from rinkline.operators.ordering import with_running_totals
from rinkline.runtime import BROADCAST_ROWS, checkpoint

ERROR_RATE = 0.1
EXACT_MATCH_THRESHOLD = 30
BLOCK_CHARS = 2_000_000
BROADCAST_BYTES = 128 * MEGABYTE
BATCH_BYTES = 2 * MEGABYTE
BATCHES_PER_INDEX = 12
SECTION_PIECES = 3
WORD_BITS = 64
HIT_BATCH_SIZE = 2**13

# Bytes needed for an item's id and the offset of its text.
_ITEM_OVERHEAD_BYTES = 12
_MATCHES_TYPE = "array<struct<item_id: long, edits: int>>"

Bits = TypeVar("Bits", int, np.ndarray)
NormalisedTexts = tuple[np.ndarray, np.ndarray, np.ndarray]
Matches = list[list[tuple[int | None, int]]]


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    exact_below: int = EXACT_MATCH_THRESHOLD,
    block_chars: int = BLOCK_CHARS,
    doc_id: str = "doc_id",
    text: str = "text",
    output: str = "matches",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add an `output` column listing the `benchmark` items (`item_id`, `text`) in each text as (item_id, edits).

    Both sides are lowercased, and every run of non-alphanumeric characters is collapsed to one space. An item of n
    characters matches if some substring of the text is within floor(n * `error_rate`) insertions, deletions and
    substitutions of it; `edits` is the minimum edit distance. The list is sorted by item id, and is empty for clean,
    empty and null texts. Items shorter than `exact_below` would produce false positives, so they must match exactly
    and not as part of a longer word. Items with no letters or digits never match, and duplicate item ids are listed
    once. Each row of `docs` produces exactly one output row, regardless of text length or a missing id, so empty
    input gives empty output. An existing column named `output` is replaced.

    A benchmark of up to `broadcast_bytes` needs one scan and no shuffle: texts are normalised once and matched against
    one block of `block_chars` characters at a time, so a task only holds one block's index in memory. A larger
    benchmark is split into shards of that size. Each extra shard needs another scan, whose hits are joined back.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1.")
    join_key = unique_column_name(docs, f"{output}_key")
    extra_matches_col = unique_column_name(docs, f"{output}_further")
    keyed_df = docs.withColumn(
        join_key,
        struct(
            quoted_col(doc_id).alias("id"), xxhash64(quoted_col(text)).alias("hash")
        ),
    )
    build_index = partial(PieceIndex, error_rate=error_rate, exact_below=exact_below)
    shards = _split_benchmark(benchmark, broadcast_bytes)
    scans = (
        _search_items(keyed_df, items, block_chars, build_index, text, output)
        for items in shards
    )
    flagged_df = next(scans)
    if hit_dfs := [
        checkpoint(scan.select(join_key, inline(quoted_col(output)))) for scan in scans
    ]:
        flagged_df = flagged_df.join(
            _collect_matches(
                reduce(DataFrame.union, hit_dfs), join_key, extra_matches_col
            ),
            join_key,
            "left",
        )
        flagged_df = flagged_df.withColumn(
            output, concat(quoted_col(output), coalesce(extra_matches_col, array()))
        )
    result_df = flagged_df.drop(join_key, extra_matches_col).withColumn(
        output, sort_array(quoted_col(output))
    )
    return result_df.withColumn(output, _deduplicate_matches(quoted_col(output)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows in which `flag_contaminated` finds no benchmark item, unchanged."""
    matches_col = unique_column_name(docs, "matches")
    return (
        flag_contaminated(docs, benchmark, output=matches_col, **options)
        .filter(size(matches_col) == 0)
        .drop(matches_col)
    )


class PieceIndex:
    """An Aho-Corasick index over the pieces of a set of benchmark items.

    The occurrences of piece p are rows `first_use[p]` to `first_use[p + 1]` of `uses`. Each row holds the item, the
    piece's end, the section's start and end, and the section's edit budget. Positions are offsets into `points`.
    """

    def __init__(self, items: pa.Table, error_rate: float, exact_below: int):
        self.item_ids = items["item_id"].to_pylist()
        self.points, self.starts, self.ends = normalised(items["text"].combine_chunks())
        self.is_short = self.ends - self.starts < exact_below
        self.budgets = ((self.ends - self.starts) * error_rate + 1e-9).astype(
            np.int64
        ) * ~self.is_short
        decoded = _decode_code_points(self.points)
        occurrences = defaultdict(list)
        for item in np.flatnonzero(self.ends > self.starts).tolist():
            start = self.starts[item]
            length = self.ends[item] - self.starts[item]
            num_pieces = self.budgets[item] + 1
            piece_bounds = (
                start + np.arange(num_pieces + 1) * length // num_pieces
            ).tolist()
            for section in np.array_split(
                np.arange(num_pieces), math.ceil(num_pieces / SECTION_PIECES)
            ):
                bounds = piece_bounds[section[0] : section[-1] + 2]
                for begin, end in pairwise(bounds):
                    occurrences[decoded[begin:end]].append(
                        (item, end, bounds[0], bounds[-1], len(section) - 1)
                    )
        self.uses = np.array(
            list(chain.from_iterable(occurrences.values())), np.int64
        ).reshape(-1, 5)
        self.first_use = np.cumsum([0, *map(len, occurrences.values())])
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(occurrences):
            self.automaton.add_word(piece, piece_id)
        self.automaton.make_automaton()

    def search(self, texts: pa.Array) -> Columns:
        return {"matches": self.matches(*normalised(texts))}

    def matches(
        self, code_points: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Matches:
        """Return the (item id, edits) matches for each text, given the output of `normalised`."""
        alignments = defaultdict(set)
        for items, hit_positions, match_starts in self._promising_hits(code_points):
            text_indices = np.searchsorted(starts, hit_positions, "right") - 1
            for text_idx, item, match_start in zip(
                text_indices.tolist(),
                items.tolist(),
                match_starts.tolist(),
                strict=True,
            ):
                alignments[text_idx, item].add(match_start)
        matches = [[] for _ in range(len(starts))]
        for (text_idx, item), match_starts in alignments.items():
            pattern, max_edits = (
                _decode_code_points(self.points[self.starts[item] : self.ends[item]]),
                self.budgets[item],
            )
            windows = _merge_windows(
                (match_start - max_edits, match_start + len(pattern) + max_edits)
                for match_start in sorted(match_starts)
            )
            substrings = (
                _decode_code_points(
                    code_points[max(begin, starts[text_idx]) : min(end, ends[text_idx])]
                )
                for begin, end in windows
            )
            if (
                edits := min(map(partial(fewest_edits, pattern), substrings))
            ) <= max_edits:
                matches[text_idx].append((self.item_ids[item], edits))
        return matches

    def _promising_hits(
        self, code_points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (items, hit positions, implied item starts) for piece hits that pass the section filter."""
        if not len(self.uses):
            return
        piece_hits = np.fromiter(
            chain.from_iterable(self.automaton.iter(_decode_code_points(code_points))),
            np.int64,
        ).reshape(-1, 2)
        occurrence_counts = np.diff(self.first_use)[piece_hits[:, 1]]
        splits = (
            np.flatnonzero(np.diff(np.cumsum(occurrence_counts) // HIT_BATCH_SIZE)) + 1
        )
        for batch, counts in zip(
            np.split(piece_hits, splits),
            np.split(occurrence_counts, splits),
            strict=True,
        ):
            items, piece_ends, begins, ends, max_edits = self.uses[
                concat_ranges(self.first_use[batch[:, 1]], counts)
            ].T
            hit_positions = np.repeat(batch[:, 0], counts)
            shifts = hit_positions + 1 - piece_ends
            is_candidate = (
                self._section_edits(code_points, begins, ends, shifts) <= max_edits
            )
            if (is_short := self.is_short[items]).any():
                is_candidate[is_short] &= ~_splits_word(
                    code_points,
                    np.stack([begins, ends])[:, is_short] + shifts[is_short],
                ).any(axis=0)
            yield items[is_candidate], hit_positions[is_candidate], (
                self.starts[items] + shifts
            )[is_candidate]

    def _section_edits(
        self,
        code_points: np.ndarray,
        begins: np.ndarray,
        ends: np.ndarray,
        shifts: np.ndarray,
    ) -> np.ndarray:
        """Vectorise `fewest_edits` over sections, searching `code_points` near each one's position plus its shift.

        A section longer than a machine word is truncated to its prefix, which gives a lower bound on its edits.
        """
        lengths = np.minimum(ends - begins, WORD_BITS)
        slack = SECTION_PIECES - 1
        sections = self.points.take(
            begins[:, None] + np.arange(WORD_BITS), mode="clip"
        ).astype(np.uint8)
        last_row = (lengths - 1).astype(np.uint64)
        vert_pos = np.full(len(begins), 2**WORD_BITS - 1, np.uint64)
        vert_neg = np.zeros(len(begins), np.uint64)
        edits = min_edits = lengths.astype(np.uint64)
        for step in range(-slack, lengths.max(initial=0) + slack):
            # Comparing only the low byte can add false positives, but never misses a match.
            text_chars = code_points.take(begins + shifts + step, mode="clip").astype(
                np.uint8
            )
            match_mask = np.packbits(
                sections == text_chars[:, None], bitorder="little"
            ).view("<u8")
            vert_pos, vert_neg, horiz_pos, horiz_neg = _advance_edit_column(
                match_mask, vert_pos, vert_neg
            )
            edits = edits + (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
            min_edits = np.minimum(min_edits, edits)
        return min_edits.astype(np.int64)


def fewest_edits(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text` (Myers, 1999)."""
    char_masks = defaultdict(int)
    for row, character in enumerate(pattern):
        char_masks[character] |= 1 << row
    all_rows_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = all_rows_mask
    vert_neg = 0
    edits = len(pattern)
    min_edits = len(pattern)
    for character in text:
        vert_pos, vert_neg, horiz_pos, horiz_neg = _advance_edit_column(
            char_masks[character], vert_pos & all_rows_mask, vert_neg
        )
        edits += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        min_edits = min(min_edits, edits)
    return min_edits


def normalised(texts: pa.Array) -> NormalisedTexts:
    """Normalise texts to lowercase, single-spaced words. Return the code points and each text's start and end."""
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    in_word = classify_characters(code_points) & (LOWER | UPPER | DIGIT) != 0
    keep_mask = in_word | np.roll(in_word, 1)
    bounds = np.append(
        0, np.cumsum(np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64))
    )
    return (
        np.where(in_word, code_points, np.uint32(ord(" ")))[keep_mask],
        bounds[:-1],
        np.maximum(bounds[1:] - 1, bounds[:-1]),
    )


def _splits_word(code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Check whether each boundary has a digit or cased letter on both sides.

    Uncased scripts are excluded because they may not separate words with spaces.
    """
    adjacent_chars = code_points[np.stack([boundaries - 1, boundaries])].view("U1")
    return (
        np.strings.islower(adjacent_chars) | np.strings.isdigit(adjacent_chars)
    ).all(axis=0)


def _advance_edit_column(
    match_mask: Bits, vert_pos: Bits, vert_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Advance the edit distance matrix by one text character, which matches the pattern rows set in `match_mask`.

    A column is encoded as bit vectors of its +1 and -1 vertical deltas. Return the new vertical deltas, followed by
    the +1 and -1 horizontal deltas relative to the previous column.
    """
    diag_zero = (
        (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
    )
    horiz_pos = vert_neg | ~(diag_zero | vert_pos)
    horiz_neg = vert_pos & diag_zero
    return (
        horiz_neg << 1 | ~(diag_zero | horiz_pos << 1),
        horiz_pos << 1 & (match_mask | vert_neg),
        horiz_pos,
        horiz_neg,
    )


def _split_benchmark(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more shards, each exceeding `shard_bytes` by at most its last item."""
    items_df = benchmark.filter("text is not null").selectExpr(
        "cast(item_id as long)", "make_valid_utf8(text) as text"
    )
    items_df = items_df.distinct().withColumn(
        "size", octet_length("text") + _ITEM_OVERHEAD_BYTES
    )
    total_bytes = items_df.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= shard_bytes:
        yield items_df.drop("size").toArrow()
        return
    cumulative_df = checkpoint(
        with_running_totals(items_df, [], ["item_id", "text"], ["size"])
    )
    for shard in range(math.ceil(total_bytes / shard_bytes)):
        shard_items = (
            cumulative_df.filter(f"size_before div {shard_bytes} = {shard}")
            .select("item_id", "text")
            .toArrow()
        )
        if shard_items.num_rows:
            yield shard_items


def _search_items(
    docs: DataFrame,
    items: pa.Table,
    block_chars: int,
    build_index: Callable[[pa.Table], PieceIndex],
    text: str,
    output: str,
) -> DataFrame:
    """Add an `output` column listing the `items` found in each text.

    A single block is indexed on the driver. An index is many times larger than its items, so multiple blocks are
    broadcast as text and indexed on the executors.
    """
    schema = f"{quote_identifier(output)} {_MATCHES_TYPE}"
    sizes = pc.utf8_length(items["text"]).to_numpy() + 1
    block_bounds = [
        *find_run_starts((np.cumsum(sizes) - sizes) // block_chars).tolist(),
        len(items),
    ]
    if len(block_bounds) <= 2:
        index = build_index(items)
        return add_text_columns(
            docs,
            text,
            schema,
            lambda texts: {output: index.search(texts)["matches"]},
            BATCH_BYTES,
        )
    broadcast_items = docs.sparkSession.sparkContext.broadcast(items)

    def search_blocks(texts: pa.Array) -> Columns:
        batches = list(map(normalised, split_batches_by_bytes(texts, BATCH_BYTES)))
        matches = [[] for _ in range(len(texts))]
        for begin, end in pairwise(block_bounds):
            block_matches = chain.from_iterable(
                starmap(build_index(broadcast_items.value[begin:end]).matches, batches)
            )
            for text_matches, new_matches in zip(matches, block_matches, strict=True):
                text_matches += new_matches
        return {output: matches}

    return add_text_columns(
        docs, text, schema, search_blocks, BATCHES_PER_INDEX * BATCH_BYTES
    )


def _collect_matches(hits_df: DataFrame, join_key: str, matches_col: str) -> DataFrame:
    """Aggregate hits into a `matches_col` list per `join_key`, with a broadcast hint only if the total is small."""
    min_edits_df = hits_df.groupBy(join_key, "item_id").agg(
        F.min("edits").alias("edits")
    )
    matches_df = checkpoint(
        min_edits_df.groupBy(join_key).agg(
            collect_list(struct("item_id", "edits")).alias(matches_col)
        )
    )
    match_count = matches_df.agg(F.sum(size(matches_col))).first()[0] or 0
    return broadcast(matches_df) if match_count <= BROADCAST_ROWS else matches_df


def _deduplicate_matches(matches: Column) -> Column:
    return F.filter(
        matches,
        lambda match, i: (i == 0)
        | ~match.item_id.eqNullSafe(get(matches, i - 1).item_id),
    )


def _merge_windows(windows: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping windows. The input must be sorted in ascending order and of equal length."""
    merged = []
    for begin, end in windows:
        merged.append(
            (merged.pop()[0], end)
            if merged and begin <= merged[-1][1]
            else (begin, end)
        )
    return merged


def _decode_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")
