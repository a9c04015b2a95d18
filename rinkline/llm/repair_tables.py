"""Minimum-cost edits that make conversation turns alternate, using block lookup tables ("Four Russians").

A valid conversation is either empty, or an optional system turn followed by user/assistant pairs.
A *cost vector* holds, for each state of that automaton, the cost of repairing the remaining turns. After subtracting
the minimum there are only a few dozen distinct vectors, so a table can map the vector after any block of `BLOCK_SIZE`
symbols to the vector before it. A conversation is solved in a backward pass with one lookup per block.

Each block is then expanded backward into the vectors after its individual symbols. With all remaining costs known,
the traceback breaks ties at every turn in ASCII order, which yields the lexicographically smallest optimal edit script.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa

from rinkline.llm.words import concat_ranges

# Costs to keep, relabel, delete or insert an (empty) turn, and the extra penalty for retaining a truncated turn.
EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATION_COST = 1

# A turn's symbol is twice the 1-based index of its role's initial here (0 for other roles), plus 1 if it is truncated.
ROLE_INITIALS = "sua"
MUST_GO, LAST, PADDING = range(8, 11)
BLOCK_SIZE = 4

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_NUM_SYMBOLS = PADDING + 1

# A move is the sequence of edits applied for one symbol, each paired with the role it assigns, if any.
Move = tuple[tuple[str, str | None], ...]
_MOVE_TYPE = pa.list_(pa.struct({"edit": pa.string(), "role": pa.string()}))


@dataclass(frozen=True)
class RepairTables:
    """Lookup tables indexed by the cost vector after a symbol or block, the symbol or block, and the state before it.

    The `*_vectors` tables hold the preceding cost vector (and need no state index), the `*_states` tables hold the
    next state, and `choices` holds an index into `moves`.
    """

    moves: pa.Array
    choices: np.ndarray
    symbol_vectors: np.ndarray
    symbol_states: np.ndarray
    block_vectors: np.ndarray
    block_states: np.ndarray

    @classmethod
    def build(cls) -> "RepairTables":
        vectors = [(0,) * len(STATES)]
        moves = []
        entries = []
        for next_vector in vectors:
            for symbol in range(_NUM_SYMBOLS):
                best_moves = [
                    min(_iter_moves_with_cost(state, symbol, next_vector))
                    for state in STATES
                ]
                min_cost = min(cost for cost, *_ in best_moves)
                prev_vector = _get_or_add_index(
                    vectors, tuple(cost - min_cost for cost, *_ in best_moves)
                )
                entries += [
                    (_get_or_add_index(moves, move), prev_vector, state)
                    for _, _, move, state in best_moves
                ]
        choices, prev_vector, states = np.array(entries, np.uint8).T.reshape(
            3, len(vectors), _NUM_SYMBOLS, len(STATES)
        )

        blocks = np.array(list(product(range(_NUM_SYMBOLS), repeat=BLOCK_SIZE)))[
            :, None
        ]
        next_vector = _expand_block_vectors(
            prev_vector[..., 0], np.arange(len(vectors))[:, None, None], blocks
        )
        end_states = np.array(STATES)
        for position in range(BLOCK_SIZE):
            end_states = states[
                next_vector[position + 1], blocks[..., position], end_states
            ]
        return cls(
            pa.array(moves, _MOVE_TYPE),
            choices,
            prev_vector[..., 0],
            states,
            next_vector[0][..., 0],
            end_states,
        )

    def trace(
        self, chunks: pa.ListArray, vectors: np.ndarray, states: np.ndarray
    ) -> pa.ListArray:
        """Return the move for every symbol, given the cost vector after each chunk and the state before it."""
        blocks, offsets = _pad_to_blocks(chunks)
        next_vectors, entry_states, _, _ = self._look_up(
            blocks, offsets, vectors[:, None], states[:, None]
        )
        expanded = _expand_block_vectors(
            self.symbol_vectors, next_vectors[:, 0], blocks
        )
        state = entry_states[:, 0]
        move_ids = []
        for vector, symbol in zip(expanded[1:], blocks.T, strict=True):
            move_ids.append(self.choices[vector, symbol, state])
            state = self.symbol_states[vector, symbol, state]
        return pa.ListArray.from_arrays(
            offsets * BLOCK_SIZE, self.moves.take(np.column_stack(move_ids).ravel())
        )

    def summarise(self, chunks: pa.ListArray) -> list[bytes]:
        """Serialise each chunk's transition table: the preceding vector and next state for every (vector, state) pair."""
        combinations = (
            np.indices((len(self.block_vectors), len(STATES)))
            .reshape(2, 1, -1)
            .repeat(len(chunks), axis=1)
        )
        _, _, vectors, states = self._look_up(*_pad_to_blocks(chunks), *combinations)
        return [summary.tobytes() for summary in np.stack([vectors, states], axis=1)]

    def link(self, summaries: list[bytes]) -> tuple[list[int], list[int]]:
        """Return the cost vector after and the state before each chunk, given one conversation's ordered summaries."""
        tables = np.frombuffer(b"".join(summaries), np.uint8).reshape(
            len(summaries), 2, -1, len(STATES)
        )
        vectors, states = [0], [START]
        for table in tables[:0:-1]:
            vectors.append(int(table[0, vectors[-1], START]))
        vectors.reverse()
        for table, vector in zip(tables, vectors[:-1], strict=False):
            states.append(int(table[1, vector, states[-1]]))
        return vectors, states

    def _look_up(
        self,
        blocks: np.ndarray,
        offsets: np.ndarray,
        vectors: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Propagate `vectors` backward and `states` forward through all chunks at once, one block at a time.

        Returns each block's input vectors and states, followed by each chunk's output vectors and states.
        """
        block_codes = (blocks @ _NUM_SYMBOLS ** np.arange(BLOCK_SIZE)[::-1])[:, None]
        lengths = np.diff(offsets)
        vectors = vectors.astype(np.uint8)
        states = states.astype(np.uint8)
        next_vectors, entry_states = np.empty(
            (2, len(blocks), vectors.shape[1]), np.uint8
        )
        active_chunks = [
            np.flatnonzero(lengths > depth) for depth in range(lengths.max(initial=0))
        ]
        layers = [
            (chunk_ids, offsets[chunk_ids] + depth)
            for depth, chunk_ids in enumerate(active_chunks)
        ]
        for chunk_ids, block_ids in reversed(layers):
            next_vectors[block_ids] = vectors[chunk_ids]
            vectors[chunk_ids] = self.block_vectors[
                next_vectors[block_ids], block_codes[block_ids]
            ]
        for chunk_ids, block_ids in layers:
            entry_states[block_ids] = states[chunk_ids]
            states[chunk_ids] = self.block_states[
                next_vectors[block_ids], block_codes[block_ids], entry_states[block_ids]
            ]
        return next_vectors, entry_states, vectors, states


def _iter_moves(state: int, symbol: int) -> Iterator[tuple[Move, int]]:
    """Yield each candidate move for a symbol with its next state. A third insertion would only undo the second."""
    if symbol == PADDING:
        yield (), state
        return
    insertions: Move = ()
    for _ in range(3):
        expected_role, next_state = (
            ("assistant", AFTER_ASSISTANT)
            if state == AFTER_USER
            else ("user", AFTER_USER)
        )
        if symbol != LAST:
            yield (*insertions, ("D", None)), state
        elif state in (START, AFTER_ASSISTANT):
            yield insertions, START
        if symbol < MUST_GO:
            role_initial = f" {ROLE_INITIALS}"[symbol // 2]
            yield (*insertions, ("R", expected_role)), next_state
            if role_initial == expected_role[0] or (role_initial, state) == (
                "s",
                START,
            ):
                yield (*insertions, ("K", None)), (
                    AFTER_SYSTEM if role_initial == "s" else next_state
                )
        insertions = (*insertions, ("I", expected_role))
        state = next_state


def _iter_moves_with_cost(
    state: int, symbol: int, next_vector: tuple[int, ...]
) -> Iterator[tuple[int, str, Move, int]]:
    """Yield the results of `_iter_moves`, prefixed with their sort key: total cost, then edit codes."""
    for move, next_state in _iter_moves(state, symbol):
        edit_codes = "".join(edit for edit, _ in move)
        penalty = (
            TRUNCATION_COST * (symbol % 2) if edit_codes.endswith(("K", "R")) else 0
        )
        yield sum(map(EDIT_COSTS.get, edit_codes)) + penalty + next_vector[
            next_state
        ], edit_codes, move, next_state


def _get_or_add_index(items: list, value: tuple) -> int:
    if value not in items:
        items.append(value)
    return items.index(value)


def _expand_block_vectors(
    symbol_vectors: np.ndarray, next_vectors: np.ndarray, blocks: np.ndarray
) -> list[np.ndarray]:
    """Return the cost vector before each block and after each of its symbols, given the vector after the block."""
    vectors = [next_vectors]
    for position in reversed(range(BLOCK_SIZE)):
        vectors.insert(0, symbol_vectors[vectors[0], blocks[..., position]])
    return vectors


def _pad_to_blocks(chunks: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Pad chunks to whole blocks. Return the blocks, one per row, and the row offsets that delimit the chunks."""
    lengths = chunks.value_lengths().to_numpy()
    offsets = np.append(0, np.cumsum(-(-lengths // BLOCK_SIZE)))
    padded = np.full(offsets[-1] * BLOCK_SIZE, PADDING)
    padded[concat_ranges(offsets[:-1] * BLOCK_SIZE, lengths)] = (
        chunks.flatten().to_numpy()
    )
    return padded.reshape(-1, BLOCK_SIZE), offsets
