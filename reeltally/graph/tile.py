"""Executor-side functions that build and multiply the tiles of the movie-by-movie overlap matrix.

A tile receives packed messages. One per block, with a null ``sender``, lists the block's movies.
The others hold edges, each encoded as its movie's index in that list plus a bit marking a user's
first edge. A sender's two messages for a tile have the same users in the same order, so user ids
do not need to be sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.operators.packed import pack, unpack
from reeltally.session import register_module_by_value

register_module_by_value(__name__)

# A similarity measure scores two movies from their shared user count and audience sizes. It must
# be symmetric and use only arithmetic, so that it works on both arrays and Spark columns.
Numbers = TypeVar("Numbers")
SimilarityMeasure = Callable[[Numbers, Numbers, Numbers], Numbers]

NEIGHBOR_SCHEMA = "movie_id bigint, other_id bigint, n_shared bigint, similarity double"
MESSAGE_SCHEMA = "block int, other int, sender int, data binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"block": "int32", "other": "int32", "sender": "int32", "data": "binary"}
)

# A task processes its tile in slices of about this many products to bound memory usage.
SLICE_PRODUCTS = 250_000


def shared_users(shared: Numbers, size_a: Numbers, size_b: Numbers) -> Numbers:
    """Return the raw overlap count, which favors popular movies."""
    return shared * 1.0


def jaccard(shared: Numbers, size_a: Numbers, size_b: Numbers) -> Numbers:
    """Return the Jaccard similarity (intersection over union) of two audiences."""
    return shared / (size_a + size_b - shared)


class _Block(NamedTuple):
    """A block's movies, and its edges as parallel arrays sorted by user and movie."""

    ids: np.ndarray
    sizes: np.ndarray
    flags: np.ndarray
    link_user: np.ndarray
    link_movie: np.ndarray


class _TopKNeighbors:
    """Running top ``k`` neighbors for each movie in a block. Ties go to the lower id."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.rows: list[list[np.ndarray]] = []
        # Maximum score in each of k neighbor buckets. Scores below all k are pruned before sorting.
        self.heat_winners = np.full((k, len(ids)), -np.inf)

    def offer(
        self,
        movie: np.ndarray,
        other_id: np.ndarray,
        shared: np.ndarray,
        score: np.ndarray,
    ):
        """Add candidate neighbors. ``movie`` holds indices into the block."""
        np.maximum.at(
            self.heat_winners.ravel(), other_id % self.k * len(self.ids) + movie, score
        )
        candidate_idx = np.flatnonzero(score >= self.heat_winners.min(axis=0)[movie])
        candidate_cols = (column[candidate_idx] for column in (other_id, shared, score))
        self.rows.append([self.ids[movie[candidate_idx]], *candidate_cols])
        if sum(len(batch[0]) for batch in self.rows) > 4 * self.heat_winners.size:
            self.rows = [self.best()]

    def best(self) -> list[np.ndarray]:
        """Return the current top ``k`` per movie as the columns of ``NEIGHBOR_SCHEMA``."""
        movie_id, other_id, shared, score = map(np.concatenate, zip(*self.rows))
        order = np.lexsort((other_id, -score, movie_id))
        rank = np.arange(len(order)) - np.searchsorted(movie_id[order], movie_id[order])
        return [
            column[order[rank < self.k]]
            for column in (movie_id, other_id, shared, score)
        ]


def build_movie_messages(movies: pa.Table, n_blocks: int) -> pa.Table:
    """Pack one block's movie list into a message for each of its tiles."""
    movies, block = movies.sort_by("place"), movies["block"][0].as_py()
    columns = [movies[name].to_numpy() for name in ("movie_id", "size", "flags")]
    data = pack(np.array(columns, np.int64).view(np.uint64))
    return _to_message_table(
        [(block, other_block, None, data) for other_block in range(n_blocks)]
    )


def build_edge_messages(edges: pa.Table, n_blocks: int) -> pa.Table:
    """Pack one sender's edges for each tile in which they pair with other edges of the same user.

    A negative sender is one hot user split across tasks, so each block goes to all of its tiles.
    """
    sender, edges = edges["sender"][0].as_py(), edges.select(
        ["block", "user_id", "place"]
    )
    edges = edges.sort_by([(name, "ascending") for name in edges.column_names])
    blocks, user_ids, movie_idx = (column.to_numpy() for column in edges)
    user_idx = np.unique(user_ids, return_inverse=True)[1]
    is_run_start = np.append(True, (np.diff(blocks) != 0) | (np.diff(user_idx) != 0))
    encoded = 2 * movie_idx + is_run_start
    block_offsets = np.searchsorted(blocks, np.arange(n_blocks + 1))
    has_pair_in_block = ~(is_run_start & np.append(is_run_start[1:], True))

    messages = []
    for other_block in range(n_blocks):
        other_slice = slice(*block_offsets[other_block : other_block + 2])
        in_other_block = np.full(user_idx.max() + 1, sender < 0)
        in_other_block[user_idx[other_slice]] = True
        send_mask = in_other_block[user_idx]
        send_mask[other_slice] = has_pair_in_block[other_slice]
        send_idx = np.flatnonzero(send_mask)
        chunks = enumerate(
            np.split(encoded[send_idx], np.searchsorted(send_idx, block_offsets[1:-1]))
        )
        messages += [
            (block, other_block, sender, pack(chunk))
            for block, chunk in chunks
            if len(chunk)
        ]
    return _to_message_table(messages)


def find_top_k_in_tile(
    tile: pa.Table, k: int, min_shared: int, measure: SimilarityMeasure
) -> pa.Table:
    """Return, for each movie in the tile's two blocks, its top ``k`` neighbors in the other block."""
    block_ids = {tile["block"][0].as_py(), tile["other"][0].as_py()}
    sides = [
        tile.filter(pc.field("block") == block_id).sort_by("sender")
        for block_id in block_ids
    ]
    senders = np.intersect1d(
        *(side["sender"].drop_null() for side in (sides[0], sides[-1]))
    )
    column_names = ["movie_id", "other_id", "n_shared", "similarity"]
    if not len(senders):
        return pa.table([*np.empty((3, 0), np.int64), np.empty(0)], names=column_names)
    blocks = [_block(side, senders) for side in sides]
    top_k_by_block = [_TopKNeighbors(block.ids, k) for block in blocks]
    a, b = blocks[0], blocks[-1]
    for idx_a, idx_b, shared in _iter_overlaps(a, b):
        shared += np.bitwise_count(a.flags[idx_a] & b.flags[idx_b])
        qualifying = np.flatnonzero(shared >= min_shared)
        idx_a = idx_a[qualifying]
        idx_b = idx_b[qualifying]
        shared = shared[qualifying]
        score = measure(shared, a.sizes[idx_a], b.sizes[idx_b])
        top_k_by_block[0].offer(idx_a, b.ids[idx_b], shared, score)
        top_k_by_block[-1].offer(idx_b, a.ids[idx_a], shared, score)
    return pa.concat_tables(
        pa.table(top_k.best(), names=column_names) for top_k in top_k_by_block
    )


def _to_message_table(rows: list[tuple]) -> pa.Table:
    return (
        pa.table(list(zip(*rows)), schema=_MESSAGE_ARROW_SCHEMA)
        if rows
        else _MESSAGE_ARROW_SCHEMA.empty_table()
    )


def _block(messages: pa.Table, senders: np.ndarray) -> _Block:
    (packed_movies,) = messages.filter(pc.field("sender").is_null())["data"].to_pylist()
    packed_edges = messages.filter(pc.field("sender").isin(senders))["data"].to_pylist()
    encoded = np.concatenate([unpack(data) for data in packed_edges], dtype=np.int64)
    return _Block(
        *unpack(packed_movies).astype(np.int64).reshape(3, -1),
        np.cumsum(encoded & 1),
        encoded >> 1,
    )


def _iter_overlaps(a: _Block, b: _Block) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the non-zero entries of the matrix product, one slice of complete rows at a time."""
    # Each edge in one block pairs with the same user's contiguous run of edges in the other.
    ends = np.searchsorted(b.link_user, a.link_user, side="right")
    starts = (
        np.arange(len(ends)) + 1
        if a is b
        else np.searchsorted(b.link_user, a.link_user)
    )
    movie_order = np.argsort(a.link_movie)
    rows, starts, lengths = (
        a.link_movie[movie_order],
        starts[movie_order],
        (ends - starts)[movie_order],
    )

    slice_ids = np.cumsum(np.bincount(rows, lengths)) // SLICE_PRODUCTS
    split_points = np.flatnonzero(np.diff(slice_ids[rows])) + 1
    for row, start, length in zip(
        *(np.split(values, split_points) for values in (rows, starts, lengths))
    ):
        matched_idx = np.arange(length.sum()) + np.repeat(
            start - np.cumsum(length) + length, length
        )
        flat_idx = np.repeat(row * len(b.ids), length) + b.link_movie[matched_idx]
        cells, shared = np.unique(flat_idx, return_counts=True)
        yield *np.divmod(cells, len(b.ids)), shared
