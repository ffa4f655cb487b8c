"""Store token ids as Parquet list columns, optimized for selective document reads and length-only scans."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.functions.batches import broadcast_bounded, to_lists
from askframe.llm.frames import with_exclusive_prefix_sum
from askframe.llm.texts import make_sliced_udf, sanitize_text
from askframe.llm.word_encoding import load_word_encoder
from askframe.sources.storage import escape_glob


@dataclass(frozen=True)
class ParquetLayout:
    """Parquet row group, page and encoding settings.

    `dictionary` bit-packs ids based on the number of distinct ids in the row group; `delta` packs differences and
    suits vocabularies too large for a dictionary page. A selective read costs at least one page.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 32 * 1024**2
    page_bytes: int = 256 * 1024
    page_rows: int = 256

    def writer_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )
        return {
            # The Parquet v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Row sizes can vary by 1000x, so check the page size frequently instead of extrapolating.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
            "compression": "snappy",
        }


def token_ids(
    tokenizer_file: str | Path,
    eos_id: int,
    by_word: bool = False,
    text: Column | str = "text",
) -> Column:
    """Encode the full text with a Hugging Face tokenizer file and append `eos_id`. Null is treated as empty.

    `by_word` produces the same ids several times faster by encoding each distinct word once. It requires a tokenizer
    that discards whitespace and encodes words independently. Raises `ValueError` if a probe text shows otherwise.
    """
    definition = Path(tokenizer_file).read_text("utf-8")
    if by_word and not load_word_encoder(definition).drops_white_space():
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot be applied word by word"
        )
    broadcast_definition = broadcast_bounded(definition, len(definition))

    def make_encoder() -> Callable[[pa.Array], pa.Array]:
        encoder = load_word_encoder(broadcast_definition.value)

        def encode(texts: pa.Array) -> pa.ListArray:
            ids = (
                encoder.encode_by_word(texts)
                if by_word
                else encoder.encode_whole(texts)
            )
            lengths = ids.value_lengths().to_numpy()
            return to_lists(
                np.insert(ids.flatten().to_numpy(), np.cumsum(lengths), eos_id),
                lengths + 1,
            )

        return encode

    return make_sliced_udf(make_encoder, "array<int>")(sanitize_text(text))


@dataclass(frozen=True)
class TokenFiles:
    """A Parquet dataset with columns `doc_id, n_tokens, ids`, sorted by ascending `doc_id` within and across files.

    Sorting lets filters on `doc_id` skip most of the data using row group statistics and page indexes.
    Null `doc_id` values sort first. Rows with duplicate `doc_id` values are all kept, ordered by text hash.
    """

    spark: SparkSession
    location: str

    def write(
        self, documents: DataFrame, ids: Column, layout: ParquetLayout = ParquetLayout()
    ) -> None:
        """Write `ids`, an expression over `text` such as `token_ids`, for every row. The output path must not exist.

        Texts are sorted before encoding to avoid shuffling the token ids.
        """
        sort_keys = [F.col("doc_id"), F.xxhash64("text")]
        sorted_df = (
            documents.select("doc_id", "text")
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        encoded_df = sorted_df.select("doc_id", ids.alias("ids"))
        output_df = encoded_df.select(
            "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
        )
        output_df.write.options(**layout.writer_options()).parquet(
            self.location, mode="errorifexists"
        )

    def read(self) -> DataFrame:
        """Read the dataset. The result supports predicate pushdown and column pruning."""
        return self.spark.read.parquet(escape_glob(self.location))

    def positions(self, **summaries: Column) -> DataFrame:
        """Return `doc_id, start, n_tokens` and the named `summaries` of `ids`; `start` is the global token offset.

        Without summaries, the `ids` column is not read.
        """
        stored_df = self.read().select(
            "doc_id",
            "n_tokens",
            "_metadata.file_name",
            "_metadata.row_index",
            *(summary.alias(name) for name, summary in summaries.items()),
        )
        offsets_df = with_exclusive_prefix_sum(
            stored_df, ["doc_id", "file_name", "row_index"], "n_tokens", "start"
        )
        return offsets_df.select("doc_id", "start", "n_tokens", *summaries)
