"""Group documents by the Jaccard similarity of their word shingles, using R-trees over count vectors.

A single tree over the corpus would need a nearly full self-join, because the bounding boxes of unrelated count vectors
overlap. Shingle sets are therefore assigned to blocks first, without losing any similar pair, and each block is indexed
separately. The top level of the index is a Spark table of bounded pages, sorted by set size. For each pair of pages
with compatible set sizes, a task builds and joins the subtrees, verifies candidate pairs, and emits one row per set.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askframe.functions.batches import map_batches, to_lists
from askframe.llm.components import connected_components
from askframe.llm.count_tree import CountTree, IntersectionCounter, count_vectors
from askframe.llm.frames import (
    checkpoint,
    checkpoint_with_metrics,
    shuffle_partitions,
    iter_sorted_groups,
    with_exclusive_prefix_sum,
)
from askframe.llm.shingle_blocks import assign_blocks, iter_shingle_sets, summarize_sets
from askframe.llm.shingles import JaccardThreshold
from askframe.llm.texts import sanitize_text
from askframe.operators.joins import skew_join

PAGE_SHINGLES = 1 << 19
# Each set takes up at least 1 / _SETS_PER_PAGE of a page, which bounds the comparisons per page pair.
_SETS_PER_PAGE = 1024
_SET_KEY = ["print", "check"]
_LINK_COLUMNS = [*_SET_KEY, "doc_id", "root", "n"]
_PAGE_PAIRS_PER_BATCH = 256


def find_similar_groups(
    documents: DataFrame,
    min_similarity: float = 0.75,
    width: int = 5,
    count_links: bool = True,
    page_shingles: int = PAGE_SHINGLES,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, n_links` for each document. Exact barring 64-bit hash collisions.

    A document's shingle set holds its distinct n-grams of `width` words, with A-Z lowercased; a shorter document is a
    single shingle. Two documents are linked if their Jaccard similarity is at least `min_similarity`. `component_id` is
    the smallest id in the connected component. Texts that are null or have no words get no links. Rows with a null id
    are dropped and duplicate rows count once. An id with several distinct sets gets a row for each, in one component.

    Counting links compares every pair of distinct near-duplicates, though pairs are never materialized as rows. If
    `count_links` is false, `n_links` is omitted, and members of a large block that link to its pivot are not compared
    with each other.
    """
    threshold = JaccardThreshold.of(min_similarity, width)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).dropna(subset="doc_id")
    summaries, metrics = checkpoint_with_metrics(
        summarize_sets(texts, width), size=F.sum("size")
    )
    doc_sets = summaries.drop("repeats").distinct()
    aggregates = [F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")]
    unique_sets = checkpoint(
        doc_sets.filter(F.col("size") > 0).groupBy(_SET_KEY).agg(*aggregates)
    )

    members = _weighted_members(
        checkpoint(assign_blocks(texts, summaries, metrics["size"], threshold)),
        unique_sets,
        page_shingles,
    )
    candidates = _candidate_sets(texts, members, width)
    pivot_links = _link_to_pivots(
        members.limit(0) if count_links else members.filter("is_large"),
        candidates,
        threshold,
    )
    paged_members = _assign_pages(
        members.join(
            pivot_links.hint("merge"), ["block", *_SET_KEY, "first_doc"], "left"
        ),
        page_shingles,
    )
    page_links = checkpoint(_join_pages(paged_members, candidates, threshold))

    docs = skew_join(doc_sets, unique_sets.hint("merge"), _SET_KEY, "left")
    similarity_edges = page_links.select("doc_id", "root").union(
        pivot_links.select("first_doc", "pivot")
    )
    roots = connected_components(
        docs.select("doc_id", "first_doc").union(similarity_edges).toDF("a", "b")
    )
    with_components = docs.join(
        roots.withColumnRenamed("node", "doc_id").hint("merge"), "doc_id", "left"
    )
    columns = [
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
    ]
    if not count_links:
        return with_components.select(columns)
    with_counts = skew_join(
        with_components,
        page_links.groupBy(_SET_KEY).agg(F.sum("n").alias("n")).hint("merge"),
        _SET_KEY,
        "left",
    )
    return with_counts.select(
        *columns,
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("n")).alias("n_links"),
    )


def drop_near_duplicates(
    documents: DataFrame, min_similarity: float = 0.75, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each `find_similar_groups` component. Rows with a null id are dropped.

    If several rows share that id, the one with the longest text in bytes is kept. Ties are broken by a hash of the
    whole row, so the result does not depend on input order or partitioning.
    """
    groups = find_similar_groups(documents, min_similarity, width, count_links=False)
    canonical_ids = checkpoint(
        groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id")
    )
    candidates = documents.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids.hint("merge"), "doc_id", "left_semi"
    )
    sort_key = F.struct(
        F.octet_length("row.text"), F.xxhash64(F.col("row").cast("string"))
    )
    return (
        candidates.groupBy("doc_id")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def _weighted_members(
    members: DataFrame, unique_sets: DataFrame, page_shingles: int
) -> DataFrame:
    """Drop singleton blocks, and add each member's `weight` and its block's `is_large` flag."""
    weight = F.col("size") + page_shingles // _SETS_PER_PAGE
    weighted = members.join(unique_sets.hint("merge"), "print").withColumn(
        "weight", weight
    )
    is_large = F.sum("weight") > page_shingles
    blocks = weighted.groupBy("block").agg(
        F.count("*").alias("sets"), is_large.alias("is_large")
    )
    return checkpoint(
        skew_join(
            weighted,
            blocks.filter(F.col("sets") > 1).drop("sets").hint("merge"),
            "block",
        )
    )


def _candidate_sets(texts: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Return one row per distinct set in `members`, with its `shingles` and all its `blocks`."""
    set_blocks = members.groupBy(*_SET_KEY, F.col("first_doc").alias("doc_id")).agg(
        F.collect_list("block").alias("blocks")
    )

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in iter_shingle_sets(batches, width):
            shingled = batch.select([*_SET_KEY, "blocks"]).append_column(
                "shingles", to_lists(sets.shingles, sets.sizes)
            )
            yield shingled.filter(
                batch["print"].to_numpy() == sets.fingerprints()["print"]
            )

    def shingle_and_deduplicate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        previous_checksum = None
        for batch in filter(len, with_shingles(batches)):
            checksums = batch["check"].to_numpy()
            yield batch.filter(
                np.append(
                    checksums[0] != previous_checksum, checksums[1:] != checksums[:-1]
                )
            )
            previous_checksum = checksums[-1]

    # Sort so that a document's duplicate rows are adjacent.
    sorted_texts = (
        texts.join(set_blocks.hint("shuffle_hash"), "doc_id")
        .repartition(*_SET_KEY)
        .sortWithinPartitions(_SET_KEY)
    )
    schema = "print bigint, check bigint, blocks array<bigint>, shingles array<bigint>"
    return checkpoint(map_batches(sorted_texts, shingle_and_deduplicate, schema))


def _link_to_pivots(
    members: DataFrame, candidates: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return the members that are similar to their block's `pivot`, the document with the smallest id."""
    shingled = members.join(candidates.drop("blocks").hint("merge"), _SET_KEY)
    pivot = F.min(F.struct("first_doc", "shingles")).alias("pivot")
    paired = skew_join(
        shingled, shingled.groupBy("block").agg(pivot).hint("merge"), "block"
    )
    overlap = F.size(F.array_intersect("shingles", "pivot.shingles")).cast("bigint")
    matches = paired.filter(
        threshold.is_reached(overlap, F.col("size") + F.size("pivot.shingles"))
    )
    return checkpoint(
        matches.select(
            "block", *_SET_KEY, "first_doc", F.col("pivot.first_doc").alias("pivot")
        )
    )


def _assign_pages(members: DataFrame, page_shingles: int) -> DataFrame:
    """Split each block into pages by ascending set size. Members `connected` to the pivot go on separate pages."""
    keyed = members.withColumn("connected", F.col("pivot").isNotNull())
    keyed = keyed.withColumn("shelf", F.xxhash64("block", "connected"))
    with_offsets = with_exclusive_prefix_sum(
        keyed, ["size", *_SET_KEY], "weight", "before", within="shelf"
    )
    return checkpoint(
        with_offsets.withColumn(
            "page", F.xxhash64("shelf", F.floor(F.col("before") / page_shingles))
        )
    )


def _meetings(paged_members: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each block's candidate page pairs, including self-pairs, as one row per pair id (`meeting`) and `page`."""
    pages = paged_members.groupBy("block", "page", "connected").agg(
        F.min("size").alias("low"), F.max("size").alias("high")
    )
    left, right = (
        pages.select("block", F.struct("*").alias(name)) for name in ("one", "other")
    )
    pairs = skew_join(
        left.filter(~F.col("one.connected")), right.hint("merge"), "block"
    ).filter(
        ((F.col("one.page") <= F.col("other.page")) | F.col("other.connected"))
        & (
            F.least("one.high", "other.high")
            >= threshold.least_overlap(F.greatest("one.low", "other.low"))
        )
    )
    page_id = F.explode(F.array_distinct(F.array("one.page", "other.page")))
    return pairs.select(
        F.xxhash64("one.page", "other.page").alias("meeting"), page_id.alias("page")
    )


def _join_pages(
    paged_members: DataFrame, candidates: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return a row per page pair and linked set: its smallest `doc_id`, local `root` and linked document count `n`."""
    pair_members = skew_join(
        paged_members, _meetings(paged_members, threshold).hint("merge"), "page"
    )
    earlier_blocks = F.filter("blocks", lambda block: block < F.col("block")).alias(
        "earlier_blocks"
    )
    pair_sets = skew_join(pair_members, candidates.hint("merge"), _SET_KEY).select(
        "meeting", "page", *_SET_KEY, "first_doc", "copies", earlier_blocks, "shingles"
    )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page_pairs = (
            pa.concat_batches(list(group))
            for group in iter_sorted_groups(batches, "meeting")
        )
        for results in batched(
            (_link_page_pair(sets, threshold) for sets in page_pairs),
            _PAGE_PAIRS_PER_BATCH,
        ):
            yield pa.record_batch(list(np.hstack(results)), _LINK_COLUMNS)

    # Page pairs are compute-heavy for their size, so set the partition count explicitly to prevent AQE coalescing.
    partitioned = pair_sets.repartition(
        shuffle_partitions(paged_members.sparkSession), "meeting"
    ).sortWithinPartitions("meeting")
    return map_batches(
        partitioned,
        join_partition,
        ", ".join(f"{name} bigint" for name in _LINK_COLUMNS),
    )


def _link_page_pair(sets: pa.RecordBatch, threshold: JaccardThreshold) -> np.ndarray:
    """Return the linked sets of one page pair as a matrix with one row per column in `_LINK_COLUMNS`.

    A pair of sets that shares several blocks is counted only in the first.
    """
    (shingles, sizes), earlier_blocks = (
        (
            sets[name].flatten().to_numpy(),
            sets[name].value_lengths().to_numpy().astype(np.int64),
        )
        for name in ("shingles", "earlier_blocks")
    )
    points = count_vectors(shingles, sizes)
    pages = sets["page"].to_numpy()
    doc_counts = sets["copies"].to_numpy()
    trees = [
        CountTree(points, np.flatnonzero(pages == page))
        for page in {pages.min(), pages.max()}
    ]
    shared_shingles = IntersectionCounter(shingles, sizes)
    shared_blocks = IntersectionCounter(*earlier_blocks)

    roots = np.arange(len(sets))
    link_counts = np.zeros(len(sets), np.int64)
    for left, right in trees[0].join(trees[-1], threshold):
        is_first_shared_block = shared_blocks.between(left, right) == 0
        left = left[is_first_shared_block]
        right = right[is_first_shared_block]
        is_link = threshold.is_reached(
            shared_shingles.between(left, right), sizes[left] + sizes[right]
        )
        left, right = left[is_link], right[is_link]
        np.add.at(
            link_counts, np.append(left, right), doc_counts[np.append(right, left)]
        )
        roots = _union_components(roots, left, right)
    doc_ids = sets["first_doc"].to_numpy()
    return np.stack(
        [
            *(sets[name].to_numpy() for name in _SET_KEY),
            doc_ids,
            doc_ids[roots],
            link_counts,
        ]
    )[:, link_counts > 0]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each `left`, `right` pair with union-find and return each row's updated root."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
