"""Assign shingle sets to blocks by prefix filtering, so that any two similar sets share at least one block.

Under any fixed shingle order, similar sets have several shingles in common within their prefixes (Wang et al.,
SIGMOD 2012). Spark counts the sets that contain each prefix shingle and picks one as the shingle's *leader*, whose
fingerprint is the blocking key. Each set is assigned to the blocks of its rarer shared shingles, skipping as many
common ones as the guarantee allows. As a result, most sets get no block, near-duplicates get a few, and boilerplate
shared by unrelated texts creates none.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from askframe.functions.batches import (
    broadcast_bounded,
    map_batches,
    map_groups,
    positions_in_runs,
    to_lists,
)
from askframe.llm.frames import top_rows_by_weight, shuffle_partitions
from askframe.llm.shingles import ShingleSets, JaccardThreshold
from askframe.llm.texts import SLICE_BYTES, run_positions, slices_by_bytes

# The most frequent shingles sort last and are salted across buckets to avoid skew. The list is broadcast, so its size
# is capped. Its contents affect performance only, never the result.
MAX_FREQUENT = 1 << 20
MIN_FREQUENT_COUNT = 256

_MIN_REPEATS_IN_SLICE = 3
_POSTINGS_PER_BUCKET = 1 << 20
# Added to the counts of frequent shingles to flag them and rank them above all others.
_FREQUENT_FLAG = 1 << 48


def iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.RecordBatch, ShingleSets]]:
    """Yield slices of the input batches, each paired with the shingle sets of its `text` column."""
    for batch in batches:
        for span in slices_by_bytes(batch["text"], 2 * SLICE_BYTES):
            yield batch[span], ShingleSets.of(batch["text"][span], width)


def summarize_sets(texts: DataFrame, width: int) -> DataFrame:
    """Return the shingle set `size` and fingerprint (`print, check`) for each `doc_id`.

    `repeats` holds the counts of shingles that recur within a slice, each reported on the first row that contains it.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in iter_shingle_sets(batches, width):
            summary = {
                "doc_id": batch["doc_id"],
                "size": sets.sizes,
                **sets.fingerprints(),
                "repeats": _count_repeated_shingles(sets),
            }
            yield pa.record_batch(summary)

    repeats_field = "repeats array<struct<shingle: bigint, n: bigint>>"
    return map_batches(
        texts,
        summarize,
        f"doc_id bigint, size bigint, print bigint, check bigint, {repeats_field}",
    )


def _count_repeated_shingles(sets: ShingleSets) -> pa.ListArray:
    sorted_shingles = np.sort(sets.shingles)
    lag = _MIN_REPEATS_IN_SLICE - 1
    repeated = pa.array(
        sorted_shingles[lag:][sorted_shingles[lag:] == sorted_shingles[:-lag]]
    )
    indices = np.flatnonzero(
        pc.is_in(sets.shingles, repeated).to_numpy(zero_copy_only=False)
    )
    _, first_indices, counts = np.unique(
        sets.shingles[indices], return_index=True, return_counts=True
    )
    order = np.argsort(first_indices)
    entries = pa.StructArray.from_arrays(
        [sets.shingles[indices[first_indices[order]]], counts[order]], ["shingle", "n"]
    )
    return to_lists(
        entries, np.diff(np.searchsorted(indices[first_indices[order]], sets.edges))
    )


class _FrequentShingles(NamedTuple):
    """Sorted lookup table of frequent shingles with flagged counts and leaders. Misses map to a trailing sentinel."""

    shingles: np.ndarray
    holders: np.ndarray
    leaders: np.ndarray

    def places(self, shingles: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self.shingles[:-1], shingles)
        return np.where(self.shingles[indices] == shingles, indices, -1)


def _collect_frequent_shingles(summaries: DataFrame) -> _FrequentShingles:
    repeats = summaries.select("print", F.inline("repeats"))
    counts = repeats.groupBy("shingle").agg(
        F.sum("n").alias("n"), F.min("print").alias("leader")
    )
    top_shingles = top_rows_by_weight(
        counts.filter(F.col("n") >= MIN_FREQUENT_COUNT),
        F.col("n"),
        "shingle",
        MAX_FREQUENT,
    )
    frequent = top_shingles.withColumn("n", F.col("n") + _FREQUENT_FLAG).toArrow()
    return _FrequentShingles(
        *(
            np.append(column.to_numpy(), 0)
            for column in frequent.sort_by("shingle").columns
        )
    )


def assign_blocks(
    texts: DataFrame, summaries: DataFrame, total_size: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return one `print, size, block` row per set and block, given the `summarize_sets` output and its total `size`."""
    spark = texts.sparkSession
    frequent = _collect_frequent_shingles(summaries)
    frequent_broadcast = broadcast_bounded(frequent, 3 * frequent.shingles.nbytes)
    num_buckets = max(
        shuffle_partitions(spark),
        math.ceil(threshold.prefix_length(total_size) / _POSTINGS_PER_BUCKET),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in iter_shingle_sets(batches, threshold.width):
            yield _build_postings(
                sets, threshold, frequent_broadcast.value, num_buckets
            )

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _count_shared_shingles(
            pa.Table.from_batches(batches), frequent_broadcast.value
        )

    postings = map_batches(
        texts.select("text"),
        emit_postings,
        "bucket int, shingles array<bigint>, prints array<bigint>",
    )
    schema = "print bigint, holders bigint, block bigint, n bigint"
    num_partitions = min(num_buckets, 2 * shuffle_partitions(spark))
    bucket_counts = map_groups(
        postings.repartitionById(num_partitions, "bucket"),
        ["bucket"],
        count_shared,
        schema,
    )
    # Every duplicate of a set reports all its frequent shingles, so take the max. Other shingles are reported once.
    shingle_count = F.when(F.col("holders") >= _FREQUENT_FLAG, F.max("n")).otherwise(
        F.sum("n")
    )
    sizes = summaries.select("print", "size").distinct().hint("merge")
    shared_counts = (
        bucket_counts.groupBy("print", "holders", "block")
        .agg(shingle_count.alias("n"))
        .join(sizes, "print")
    )

    frequency_window = Window.partitionBy("print").orderBy(
        F.desc("holders"), F.desc("block")
    )
    min_matches = threshold.prefix_matches(threshold.least_overlap(F.col("size")))
    required_blocks = shared_counts.withColumn(
        "n", F.sum("n").over(frequency_window)
    ).filter(F.col("n") >= min_matches)
    return required_blocks.select("print", "size", "block").distinct()


def _build_postings(
    sets: ShingleSets,
    threshold: JaccardThreshold,
    frequent: _FrequentShingles,
    num_buckets: int,
) -> pa.RecordBatch:
    """Build (prefix shingle, set fingerprint) postings for a slice's distinct sets, packed into one row per bucket."""
    fingerprints = sets.fingerprints()["print"]
    prefix_lengths = np.zeros(len(fingerprints), np.int64)
    distinct_indices = np.unique(fingerprints, return_index=True)[1]
    prefix_lengths[distinct_indices] = threshold.prefix_length(
        sets.sizes[distinct_indices]
    )

    set_ids = np.repeat(np.arange(len(fingerprints)), sets.sizes)
    frequencies = frequent.holders[frequent.places(sets.shingles)]
    rare = np.flatnonzero(frequencies == 0)
    common = np.flatnonzero(frequencies)
    rare_counts = np.bincount(set_ids[rare], minlength=len(fingerprints))
    rare = rare[run_positions(rare_counts)[1] < prefix_lengths[set_ids[rare]]]
    common = common[np.lexsort((frequencies[common], set_ids[common]))]
    common = common[
        positions_in_runs(set_ids[common])
        < (prefix_lengths - rare_counts)[set_ids[common]]
    ]

    # All of a set's frequent shingles go to the same bucket, which is salted per slice.
    bucket_ids = (
        np.concatenate(
            [sets.shingles[rare], fingerprints[set_ids[common]] ^ fingerprints.sum()]
        )
        % num_buckets
    )
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(num_buckets)), kind="stable"
    )
    indices = np.concatenate([rare, common])[order]
    starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
    counts = np.diff(starts, append=len(indices))
    columns = {
        "shingles": to_lists(sets.shingles[indices], counts),
        "prints": to_lists(fingerprints[set_ids[indices]], counts),
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int32), **columns}
    )


def _count_shared_shingles(
    postings: pa.Table, frequent: _FrequentShingles
) -> Iterator[pa.RecordBatch]:
    """Count a bucket's shingles by set, frequency (`holders`) and leader, ignoring those found in only one set."""
    shingles, fingerprints = (
        pc.list_flatten(postings[name]).to_numpy() for name in ("shingles", "prints")
    )
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    indices = np.flatnonzero(
        (np.bincount(codes)[codes] > 1)
        | (frequent.holders[frequent.places(shingles)] > 0)
    )
    indices = indices[np.lexsort((fingerprints[indices], codes[indices]))]
    indices = indices[
        (np.diff(codes[indices], prepend=-1) != 0)
        | (fingerprints[indices] != np.roll(fingerprints[indices], 1))
    ]

    lookup_indices = frequent.places(shingles[indices])
    codes = codes[indices]
    fingerprints = fingerprints[indices]
    is_frequent = frequent.holders[lookup_indices] > 0
    frequencies = np.where(
        is_frequent, frequent.holders[lookup_indices], np.bincount(codes)[codes]
    )
    leaders = np.where(
        is_frequent,
        frequent.leaders[lookup_indices],
        fingerprints[np.searchsorted(codes, codes)],
    )
    shared = pa.table(
        {"print": fingerprints, "holders": frequencies, "block": leaders}
    ).filter(frequencies > 1)
    counts = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    yield from counts.rename_columns({"count_all": "n"}).to_batches()
