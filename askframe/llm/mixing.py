"""Mix sources to target weights: shuffle each source by hash and truncate it to its exact word budget."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.llm.frames import (
    join_as_struct,
    temp_column_name,
    checkpoint,
    checkpoint_with_metrics,
    with_exclusive_prefix_sum,
)
from askframe.llm.texts import SPACES, WORD, sanitize_text, word_count
from askframe.operators.joins import MaterializedFrame


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return `source, weight`, cycling through `pattern` over the sources sorted by code point, nulls last."""
    sources = (
        documents.select("source")
        .distinct()
        .withColumns({"is_null": F.isnull("source"), "one": F.lit(1)})
    )
    ranked = with_exclusive_prefix_sum(sources, ["is_null", "source"], "one", "place")
    weight = F.lit([float(weight) for weight in pattern])[F.col("place") % len(pattern)]
    return ranked.select("source", weight.alias("weight"))


@dataclass(frozen=True)
class Mix:
    """A weighted mix of `doc_id, source, text` rows, with a budget of `share` times their total word count.

    The budget is split by `weights`, which has the columns `source, weight`. Each source is capped at `max_epochs`
    times its word count, and any shortfall is redistributed to the others by weight. Null is treated as a regular
    source, and sources without a positive weight contribute nothing. Null text counts as zero words. Duplicate rows
    count as separate documents, and null ids are allowed. The result is deterministic for the same rows and `seed`,
    regardless of partitioning.
    """

    weights: DataFrame
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs <= 0:
            raise ValueError(
                "share must not be negative, and max_epochs must be positive"
            )

    def plan(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, source` for every row, with sizes in words.

        `taken` includes repeated epochs, and its sum per source equals `target` rounded to a whole word.
        """
        partial_epoch_words = F.greatest(F.lit(0), F.least("size", "words_left"))
        sampled_words = (F.col("epochs") * F.col("size") + partial_epoch_words).alias(
            "taken"
        )
        return self._placed(documents).select(
            "doc_id", "size", "source_size", "target", sampled_words, "source"
        )

    def apply(self, documents: DataFrame, epoch_as: str | None = "epoch") -> DataFrame:
        """Return the mixed corpus: one row per sampled document and epoch, with the zero-based epoch in `epoch_as`.

        Documents without words are dropped. In each source, the document that crosses the budget is truncated after
        the last word that fits. Only the per-source cutoffs are joined to the documents, so text is not shuffled as
        long as the cutoffs can be broadcast.
        """
        boundary = F.max(
            F.when(F.col("words_left") > 0, F.struct("draw", "words_left"))
        ).alias("last")
        cutoffs = MaterializedFrame(
            self._placed(documents).groupBy("source", "epochs").agg(boundary)
        )
        temp_col = temp_column_name(documents)
        cutoff = F.col(temp_col)
        epoch_col = epoch_as or f"{temp_col}_epoch"
        joined = join_as_struct(
            documents.filter(sanitize_text().rlike(WORD)),
            F.col("source"),
            cutoffs.join_side(),
            "source",
            temp_col,
        )

        num_copies = cutoff["epochs"] + F.when(
            self._draw() < cutoff["last"]["draw"], 1
        ).otherwise(0)
        full_docs = joined.filter(num_copies > 0).withColumn(
            epoch_col, F.explode(F.sequence(F.lit(0), num_copies - 1))
        )

        # Duplicate rows have the same hash, so any number of them can tie at the cutoff.
        words = F.regexp_extract_all(sanitize_text(), F.lit(rf"\G[{SPACES}]*{WORD}"), 0)
        size_col = f"{temp_col}_size"
        offset_col = f"{temp_col}_before"
        boundary_docs = joined.filter(
            self._draw() == cutoff["last"]["draw"]
        ).withColumn(size_col, F.size(words))
        word_limit = F.least(size_col, cutoff["last"]["words_left"] - F.col(offset_col))
        truncated_docs = (
            with_exclusive_prefix_sum(
                boundary_docs, ["doc_id"], size_col, offset_col, within="source"
            )
            .filter(word_limit > 0)
            .withColumns(
                {
                    "text": F.array_join(F.slice(words, 1, word_limit.cast("int")), ""),
                    epoch_col: cutoff["epochs"],
                }
            )
            .drop(size_col, offset_col)
        )
        return full_docs.union(truncated_docs).drop(temp_col, f"{temp_col}_epoch")

    def _draw(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "doc_id", "text")

    def _placed(self, documents: DataFrame) -> DataFrame:
        """Return each row with its source's full `epochs` and `words_left`, the partial-epoch budget left before it."""
        doc_sizes = checkpoint(
            documents.select(
                "doc_id",
                "source",
                self._draw().alias("draw"),
                word_count().alias("size"),
            )
        )
        budgets = MaterializedFrame(
            self._budgets(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )
        )
        offsets = with_exclusive_prefix_sum(
            doc_sizes, ["draw", "doc_id", "size"], "size", "before", within="source"
        )
        joined = join_as_struct(
            offsets, F.col("source"), budgets.join_side(), "source", "budget"
        ).select("*", "budget.*")
        return joined.withColumn("words_left", F.col("remainder") - F.col("before"))

    def _budgets(self, source_sizes: DataFrame) -> DataFrame:
        """Compute each source's `target` word count and split it into full `epochs` and a `remainder` of words."""
        weights = (
            self.weights.groupBy("source")
            .agg(F.max("weight").cast("double").alias("weight"))
            .hint("merge")
        )
        weighted = join_as_struct(
            source_sizes, F.col("source"), weights, "source", "given"
        ).select(
            "source",
            "source_size",
            F.greatest("given.weight", F.lit(0.0)).alias("weight"),
            (F.col("source_size") * float(self.max_epochs)).alias("most"),
        )
        sources, metrics = checkpoint_with_metrics(weighted, words=F.sum("source_size"))
        target = F.least(
            "most",
            F.col("weight") * _words_per_weight(sources, self.share * metrics["words"]),
        )
        budget = F.least(F.floor(target + 0.5), F.floor("most"))
        divisor = F.greatest("source_size", F.lit(1))
        return sources.select(
            "source",
            "source_size",
            target.alias("target"),
            F.call_function("div", budget, divisor).alias("epochs"),
            (budget % divisor).alias("remainder"),
        )


def _words_per_weight(sources: DataFrame, total_budget: float) -> float:
    """Compute the words allocated per unit of weight by water-filling.

    The shortfall of capped sources is redistributed until no more sources reach their cap. Each iteration collects
    two scalars to the driver.
    """
    rate = 0.0
    while True:
        is_capped = F.col("weight") * rate >= F.col("most")
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, F.col("most")).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (total_budget - capped_words) / uncapped_weight <= rate
        ):
            return rate
        rate = (total_budget - capped_words) / uncapped_weight
