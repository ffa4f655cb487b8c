"""Map side of a top-k join: find each query's best items within a single partition."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from askframe.functions.batches import (
    to_contiguous_array,
    in_parts,
    list_fingerprints,
    positions_in_runs,
    slices_by_weight,
    to_lists,
    factorize,
)
from askframe.functions.scoring import Cosine, Scorer
from askframe.functions.vectors import SCORE_STEP, round_scores

# A query with a GROUPS list is only compared with items whose GROUP is in that list.
GROUPS = "search_groups"
GROUP = "search_group"
# The rounded score, signed so that higher is always better.
CLOSENESS = "closeness"

_QUERY = "_query"
_PAIRS_PER_PRODUCT = 2**21
_PAIRS_PER_RESCORING = 2**13
_MAX_GROUP_ENTRIES = 2**19
# Items are copied several times before the matrix multiplication, so larger batches are split.
_ITEM_BLOCK_BYTES = 6 * 1024**2
# More segments give a tighter lower bound, but below this size the overhead outweighs the savings.
_ITEMS_PER_SEGMENT = 96
# Sampling stride used to decide whether pruning queries without candidates is worth a pass over the scores.
_ROWS_PER_GLANCE = 16


@dataclass(frozen=True)
class Ranking:
    """Ranking options: select each query's top `k` items by rounded score, breaking ties by `order` ascending.

    With `k=None`, all items that meet `min_score` are selected. The item columns in `order` and `carry` appear in the
    result. With `distinct`, results are deduplicated on the first column of `order`. `allowed` maps a query table and
    an item table to a boolean mask of the pairs that may match.
    """

    k: int | None = 4
    scorer: Callable[[pa.Table], Scorer] = Cosine
    order: tuple[str, ...] = ("chunk_id",)
    carry: tuple[str, ...] = ()
    min_score: float | None = None
    distinct: bool = False
    allowed: Callable[[pa.Table, pa.Table], np.ndarray] | None = None

    def __post_init__(self) -> None:
        if self.k is None and self.min_score is None:
            raise ValueError(
                "a ranking needs k or min_score; it would return every pair otherwise"
            )
        if self.k is not None and self.k < 1:
            raise ValueError(f"k must be at least 1, not {self.k}")

    @property
    def item_columns(self) -> list[str]:
        return [*self.order, *self.carry]


def partition_top_k(
    queries: pa.Table,
    item_batches: Iterable[pa.RecordBatch],
    key: Sequence[str],
    ranking: Ranking,
) -> Iterator[pa.RecordBatch]:
    """Score item batches against the queries and yield `key, item columns, score, closeness` for the top matches.

    Memory usage is bounded by the queries, their running top-k candidates and one batch of items.
    """
    accumulator = _TopKAccumulator(queries, ranking)
    query_keys = queries.select(key)
    for block in _iter_blocks(item_batches):
        for candidates in accumulator.candidates(block):
            if ranking.k is None:
                yield from accumulator.for_all_copies(candidates, query_keys)
            else:
                accumulator.enter(candidates)
    if accumulator.entries:
        accumulator.cut_to_leaders()
        yield from accumulator.for_all_copies(accumulator.entries[0], query_keys)


def _iter_blocks(item_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in item_batches:
        for columns in in_parts(batch.columns, _ITEM_BLOCK_BYTES):
            yield pa.Table.from_arrays(columns, schema=batch.schema)


class _TopKAccumulator:
    """Track the running top-k items per query in a task. Duplicate queries are scored once and share their hits."""

    def __init__(self, queries: pa.Table, ranking: Ranking):
        self.queries = queries
        self.ranking = ranking
        self.tie_order = [(name, "ascending") for name in ranking.order]
        self.scorer = ranking.scorer(queries)
        self.least = (
            -np.inf
            if ranking.min_score is None
            else self.scorer.sign * ranking.min_score
        )
        # Per-query lower bound on closeness. Items below it cannot enter the top k.
        self.floors = np.full(len(queries), self.least)
        self.entries: list[pa.Table] = []
        self.entry_count = 0
        self.kinds = self._kinds()
        self.copies = _positions_by_code(self.kinds)
        self.originals = self.scorer.arrange(
            np.unique(self.kinds, return_index=True)[1]
        )
        self.originals_by_group = (
            self._originals_by_group() if GROUPS in queries.column_names else None
        )

    def candidates(self, items: pa.Table) -> Iterator[pa.Table]:
        """Yield the scored query-item pairs that could still enter their query's top k."""
        for query_idx, block in self._meetings(items):
            block = self._without_spare_copies(block.sort_by(self.tie_order))
            self.scorer.offer(block)
            segment_starts = self._segments(block)
            step = max(1, _PAIRS_PER_PRODUCT // len(block))
            for start in range(0, len(query_idx), step):
                yield from self._scored(
                    *self._screened(
                        query_idx[start : start + step], block, segment_starts
                    ),
                    block,
                )

    def enter(self, candidates: pa.Table) -> None:
        """Buffer candidates, pruning to the top k per query when the buffer grows too large."""
        self.entries.append(candidates)
        self.entry_count += len(candidates)
        if (
            self.entry_count
            > 3 * self.ranking.k * len(self.originals) + _PAIRS_PER_RESCORING
        ):
            self.cut_to_leaders()

    def cut_to_leaders(self) -> None:
        """Compact the buffer to one table of each query's top k, and raise its lower bound to the k-th closeness."""
        sort_keys = [(_QUERY, "ascending"), (CLOSENESS, "descending"), *self.tie_order]
        entries = pa.concat_tables(self.entries).combine_chunks()
        self.entries = [entries]
        # Sort indices only, to avoid copying rows that will be discarded.
        row_idx = pc.sort_indices(entries, sort_keys).to_numpy()
        query_idx = entries[_QUERY].to_numpy()
        if self.ranking.distinct:
            dedup_keys = query_idx * len(entries) + factorize(
                entries[self.ranking.order[0]]
            )
            row_idx = row_idx[
                np.sort(np.unique(dedup_keys[row_idx], return_index=True)[1])
            ]
        ranks = positions_in_runs(query_idx[row_idx])
        kth_idx = row_idx[ranks == self.ranking.k - 1]
        np.maximum.at(
            self.floors, query_idx[kth_idx], entries[CLOSENESS].to_numpy()[kth_idx]
        )
        self.entries = [entries.take(row_idx[ranks < self.ranking.k])]
        self.entry_count = len(self.entries[0])

    def for_all_copies(
        self, matches: pa.Table, query_keys: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        """Fan out each scored query's hits to all identical queries, in batches of bounded size."""
        query_codes = self.kinds[matches[_QUERY].to_numpy()]
        cum_counts = np.cumsum(
            self.copies.value_lengths().take(query_codes).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(np.diff(cum_counts // _PAIRS_PER_RESCORING)) + 1
        for match_idx in np.split(np.arange(len(matches)), split_points):
            queries_by_match = self.copies.take(query_codes[match_idx])
            hits = matches.drop_columns(_QUERY).take(
                match_idx[queries_by_match.value_parent_indices().to_numpy()]
            )
            keys = query_keys.take(queries_by_match.flatten())
            yield from pa.table(
                keys.columns + hits.columns, keys.column_names + hits.column_names
            ).to_batches()

    def _kinds(self) -> np.ndarray:
        """Return a deduplication code per query. Queries that share a code always get the same hits."""
        if self.ranking.allowed:
            return np.arange(len(self.queries))
        query_codes = factorize(self.scorer.query_prints())
        if GROUPS in self.queries.column_names:
            group_codes = factorize(
                list_fingerprints(to_contiguous_array(self.queries[GROUPS]))
            )
            query_codes = factorize(
                pa.array(query_codes * len(query_codes) + group_codes)
            )
        return query_codes

    def _originals_by_group(self) -> dict[object, np.ndarray]:
        """Build an inverted index from each group to the deduplicated queries that search it.

        Works in slices and with narrow integers to limit memory, since each query may search hundreds of groups.
        """
        query_groups = to_contiguous_array(self.queries[GROUPS])
        slices_by_group = defaultdict(list)
        unique_idx = self.originals.astype(np.min_scalar_type(len(self.queries)))
        for query_slice in slices_by_weight(
            query_groups.value_lengths().fill_null(0).to_numpy()[unique_idx],
            _MAX_GROUP_ENTRIES,
        ):
            groups = query_groups.take(unique_idx[query_slice])
            query_idx = unique_idx[query_slice][
                groups.value_parent_indices().to_numpy()
            ]
            for group, positions in _positions_by_value(groups.flatten()):
                slices_by_group[group].append(query_idx[positions])
        return {
            group: np.concatenate(slices_by_group.pop(group))
            for group in list(slices_by_group)
        }

    def _meetings(self, items: pa.Table) -> Iterator[tuple[np.ndarray, pa.Table]]:
        """Pair the items of each group with the indices of the queries that search it."""
        if self.originals_by_group is not None:
            for group, positions in _positions_by_value(
                to_contiguous_array(items[GROUP])
            ):
                if group in self.originals_by_group:
                    yield self.originals_by_group[group].astype(np.int64), items.take(
                        positions
                    )
        elif len(items):
            yield self.originals, items

    def _without_spare_copies(self, block: pa.Table) -> pa.Table:
        """Keep only the first k copies of each item. Identical items always tie, so the rest cannot reach the top k."""
        if self.ranking.k is None or self.ranking.allowed:
            return block
        item_codes = factorize(self.scorer.item_prints(block))
        dedup_keys = (
            factorize(block[self.ranking.order[0]])
            if self.ranking.distinct
            else np.arange(len(block))
        )
        first_idx = np.unique(item_codes * len(block) + dedup_keys, return_index=True)[
            1
        ]
        keep_idx = first_idx[positions_in_runs(item_codes[first_idx]) < self.ranking.k]
        return block if len(keep_idx) == len(block) else block.take(np.sort(keep_idx))

    def _segments(self, block: pa.Table) -> np.ndarray:
        """Return start offsets that split a sorted block into several times k segments.

        With `distinct`, items that share a deduplication key stay in the same segment.
        """
        starts = np.arange(len(block))
        if self.ranking.distinct:
            starts = np.flatnonzero(
                np.diff(factorize(block[self.ranking.order[0]]), prepend=-1)
            )
        k = self.ranking.k or 1
        num_segments = np.clip(len(block) // _ITEMS_PER_SEGMENT, 2 * k, 6 * k)
        return starts[:: max(1, len(starts) // num_segments)]

    def _screened(
        self, query_idx: np.ndarray, block: pa.Table, segment_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune pairs by approximate score and return the query and item indices of the remaining candidates."""
        approx_scores, errors = self.scorer.screen(query_idx)
        if self.ranking.allowed:
            np.putmask(
                approx_scores,
                ~self.ranking.allowed(self.queries.take(query_idx), block),
                self.scorer.no_match,
            )
        cutoffs = self._cuts(query_idx, errors, approx_scores.dtype)

        # As a task processes more items, fewer queries have any candidates in the next block.
        if (approx_scores[::_ROWS_PER_GLANCE] > cutoffs[::_ROWS_PER_GLANCE]).any(
            axis=1
        ).mean() < 0.25:
            is_active = ~(approx_scores.max(axis=1) <= cutoffs[:, 0])
            query_idx = query_idx[is_active]
            approx_scores = approx_scores[is_active]
            errors = errors[is_active]
            cutoffs = cutoffs[is_active]
        is_candidate = approx_scores > cutoffs
        # Bounds from segment maxima leave about k pairs per query, so they only help if the current bounds leave more.
        if self.ranking.k and np.count_nonzero(
            is_candidate
        ) > 1.5 * self.ranking.k * len(query_idx):
            self._raise_floors(
                query_idx,
                np.maximum.reduceat(approx_scores, segment_starts, axis=1),
                errors,
            )
            np.greater(
                approx_scores,
                self._cuts(query_idx, errors, approx_scores.dtype),
                out=is_candidate,
            )
        row_idx, item_idx = np.divmod(_sparse_flatnonzero(is_candidate), len(block))
        return query_idx[row_idx], item_idx

    def _cuts(
        self, query_idx: np.ndarray, errors: np.ndarray, dtype: np.dtype
    ) -> np.ndarray:
        """Return a column vector of per-query cutoffs that a candidate's approximate score must exceed."""
        cutoffs = (
            self.scorer.rating_of(self.floors[query_idx] - 2 * SCORE_STEP) - errors
        )
        with np.errstate(over="ignore"):
            return np.maximum(cutoffs, self.scorer.no_match).astype(dtype)[:, None]

    def _raise_floors(
        self, query_idx: np.ndarray, segment_maxima: np.ndarray, errors: np.ndarray
    ) -> None:
        """Tighten each query's lower bound using its k-th largest segment maximum, which at least k items reach."""
        k = self.ranking.k
        if segment_maxima.shape[1] >= k:
            lower_bounds = np.partition(segment_maxima, -k, axis=1)[:, -k] - errors
            self.floors[query_idx] = np.maximum(
                self.floors[query_idx], self.scorer.closeness_of(lower_bounds)
            )

    def _scored(
        self, query_idx: np.ndarray, item_idx: np.ndarray, block: pa.Table
    ) -> Iterator[pa.Table]:
        """Yield the given pairs with their item columns and exact scores, dropping those that fail `min_score`."""
        for start in range(0, len(query_idx), _PAIRS_PER_RESCORING):
            pair_slice = slice(start, start + _PAIRS_PER_RESCORING)
            scores = self.scorer.exact(query_idx[pair_slice], item_idx[pair_slice])
            closeness = round_scores(self.scorer.sign * scores)
            candidates = block.select(self.ranking.item_columns).take(
                item_idx[pair_slice]
            )
            for name, values in (
                ("score", scores),
                (CLOSENESS, closeness),
                (_QUERY, query_idx[pair_slice]),
            ):
                candidates = candidates.append_column(name, pa.array(values))
            yield (
                candidates
                if self.ranking.min_score is None
                else candidates.filter(closeness >= self.least)
            )


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` for a sparse mask, using bit packing to scan eight values at a time for speed."""
    packed = np.packbits(mask)
    nonzero_idx = np.flatnonzero(packed != 0)
    byte_idx, bit_idx = np.nonzero(np.unpackbits(packed[nonzero_idx, None], axis=1))
    return 8 * nonzero_idx[byte_idx] + bit_idx


def _positions_by_code(codes: np.ndarray) -> pa.ListArray:
    # NumPy sorts narrow integers in linear time.
    downcast_codes = codes.astype(np.min_scalar_type(codes.max(initial=0)))
    return to_lists(np.argsort(downcast_codes, kind="stable"), np.bincount(codes))


def _positions_by_value(values: pa.Array) -> Iterator[tuple[object, np.ndarray]]:
    encoded = values.dictionary_encode(null_encoding="encode")
    for value, positions in zip(
        encoded.dictionary.to_pylist(), _positions_by_code(encoded.indices.to_numpy())
    ):
        if value is not None:
            yield value, positions.values.to_numpy()
