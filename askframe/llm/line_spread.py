"""Remove boilerplate: lines that occur on many distinct sites, regardless of how often each site repeats them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.llm.frames import join_as_struct, temp_column_name, checkpoint
from askframe.operators.joins import skew_join

# Use an exact count for lines whose estimate is within this many standard errors of the threshold.
_MARGIN_STD_ERRORS = 6
_WHITE_SPACE = " \t\v\f\r"


def _lines() -> Column:
    return F.split("text", "\n")


def _row_key() -> Column:
    """Build a join key from the id and text hash. Rows with the same key have the same lines removed."""
    return F.struct(
        F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash")
    )


def line_occurrences(documents: DataFrame, site: str = "source") -> DataFrame:
    """Return `row, site, place, line` for each non-blank line; `site` and the trimmed `line` are 64-bit hashes."""
    key_cols = [_row_key().alias("row"), F.xxhash64(site).alias("site")]
    trimmed = F.transform(_lines(), lambda line: F.btrim(line, F.lit(_WHITE_SPACE)))
    line_hashes = F.transform(
        trimmed, lambda line: F.when(line != "", F.xxhash64(line))
    )
    hashed = documents.select(*key_cols, line_hashes.alias("lines"))
    return hashed.select(
        "row", "site", F.posexplode_outer("lines").alias("place", "line")
    ).dropna(subset="line")


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, precision: int = 10
) -> DataFrame:
    """Return `line, sites, is_exact, first_doc_id` for lines from `line_occurrences` on at least `min_sites` sites.

    Each task builds one HyperLogLog sketch of at most 2 ** `precision` registers per line, and the aggregation merges
    them, so even a line on every page costs one sketch per task. Only lines near the threshold get an exact site count.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be at least 1")
    margin = math.ceil(min_sites * _MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision))
    estimates = occurrences.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("sites"),
        F.min("row.doc_id").alias("first_doc_id"),
        F.count("*").alias("occurrences"),
    )
    is_candidate = (F.col("sites") >= min_sites - margin) & (
        F.col("occurrences") >= min_sites
    )
    candidates = checkpoint(
        estimates.filter(is_candidate).withColumn(
            "is_exact", F.col("sites") <= min_sites + margin
        )
    )
    borderline = candidates.filter("is_exact").select(
        "line", "is_exact", "first_doc_id"
    )
    exact_counts = (
        skew_join(occurrences.select("line", "site"), borderline.hint("merge"), "line")
        .groupBy(borderline.columns)
        .agg(F.count_distinct("site").alias("sites"))
        .filter(F.col("sites") >= min_sites)
    )
    return (
        candidates.filter(~F.col("is_exact"))
        .select("line", "sites", "is_exact", "first_doc_id")
        .unionByName(exact_counts)
    )


def remove_boilerplate_lines(
    documents: DataFrame,
    min_sites: int = 10,
    site: str = "source",
    keep_first: bool = False,
    precision: int = 10,
    count_as: str | None = "n_removed_lines",
) -> DataFrame:
    """Remove lines found on at least `min_sites` sites from each `text`, and add the number removed as `count_as`.

    Lines are split on newlines and compared with surrounding ASCII whitespace trimmed; blank lines are always kept.
    With `keep_first`, each line is kept in the lowest-id document containing it, preserving one copy of duplicated
    text. Null sites count as one site, null texts stay null, and a text with all lines removed becomes empty. Duplicate
    rows are all cleaned and do not affect site counts. Texts are shuffled once, by document; all other steps shuffle
    only hashes.
    """
    occurrences = checkpoint(line_occurrences(documents, site))
    boilerplate = find_boilerplate_lines(occurrences, min_sites, precision)
    matches = skew_join(
        occurrences, boilerplate.select("line", "first_doc_id").hint("merge"), "line"
    )
    if keep_first:
        matches = matches.filter(~F.col("row.doc_id").eqNullSafe(F.col("first_doc_id")))
    removals = checkpoint(
        matches.groupBy("row").agg(F.sort_array(F.collect_set("place")).alias("places"))
    )

    temp_col = temp_column_name(documents)
    positions = F.col(temp_col)["places"]
    text = F.when(positions.isNull(), F.col("text")).otherwise(
        F.array_join(_drop_lines_at(_lines(), positions), "\n")
    )
    output_cols = {"text": text} | (
        {count_as: F.zeroifnull(F.array_size(positions)).cast("bigint")}
        if count_as
        else {}
    )
    return (
        join_as_struct(documents, _row_key(), removals.hint("merge"), "row", temp_col)
        .withColumns(output_cols)
        .drop(temp_col)
    )


def _drop_lines_at(lines: Column, positions: Column) -> Column:
    """Drop the lines at the sorted `positions`, in time linear in the number of lines."""
    starts = F.concat(
        F.array(F.lit(0)), F.transform(positions, lambda position: position + 1)
    )

    def concat_remaining_lines(line_array: Column) -> Column:
        stops = F.array_append(positions, F.size(line_array))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(line_array, start + 1, stop - start),
            )
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per slice.
    return F.transform(F.array(lines), concat_remaining_lines)[0]
