"""Encode a corpus with byte-level BPE, looking up frequent words in a memory-mapped transducer."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.functions.batches import broadcast_bounded, map_batches
from askframe.llm.byte_pairs import BytePairModel, load_byte_pairs
from askframe.llm.frames import top_rows_by_weight, with_struct_fields
from askframe.llm.texts import (
    SLICE_BYTES,
    make_sliced_udf,
    slices_by_bytes,
    sanitize_text,
)
from askframe.llm.transducer import Transducer
from askframe.runtime import new_scratch_path
from askframe.sources.storage import Storage

# Longer words are encoded on the fly instead of being precompiled, which bounds the lexicon's size.
MAX_LEXICON_WORD_BYTES = 48


class BytePairCodec:
    """A byte-level BPE encoder and decoder that matches the `tokenizers` library for the same tokenizer file.

    No special tokens are added, and nothing is truncated or padded. Special tokens in the input text map to their ids.
    """

    def __init__(self, tokenizer_file: str | Path):
        definition = Path(tokenizer_file).read_text("utf-8")
        load_byte_pairs(definition)
        self._definition = broadcast_bounded(definition, len(definition))

    def compile_lexicon(
        self, documents: DataFrame, max_words: int = 200_000
    ) -> Transducer:
        """Compile a lexicon of token ids for the `max_words` most frequent words that occur more than once.

        The lexicon is only a cache: any lexicon from this codec, even an empty one, produces the same ids.
        """
        definition = self._definition

        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = load_byte_pairs(definition.value)
            for batch in batches:
                for span in slices_by_bytes(batch["text"], 4 * SLICE_BYTES):
                    words = model.split(batch["text"][span])
                    yield pa.record_batch(
                        {
                            "word": words.distinct.cast(pa.binary()),
                            "n": np.bincount(words.codes),
                        }
                    )

        partial_counts = map_batches(
            documents.select(sanitize_text().alias("text")),
            count_words,
            "word binary, n bigint",
        )
        word_counts = (
            partial_counts.filter(F.length("word") <= MAX_LEXICON_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        top_words = top_rows_by_weight(
            word_counts.filter(F.col("n") > 1), F.col("n"), "word", max_words
        )
        top_words = top_words.repartition(
            documents.sparkSession.sparkContext.defaultParallelism
        )
        encode_words_udf = make_sliced_udf(
            lambda: load_byte_pairs(definition.value).encode_words, "array<int>"
        )
        entries = top_words.select(
            "word", encode_words_udf("word").alias("ids")
        ).toArrow()
        return Transducer.compile(
            dict(zip(entries["word"].to_pylist(), entries["ids"].to_pylist()))
        )

    def encode(self, documents: DataFrame, lexicon: Transducer) -> DataFrame:
        """Add the token `ids` of each full `text`, without a shuffle. Null and empty texts produce no tokens.

        Words missing from the lexicon fall back to BPE merging, regardless of length. Duplicate rows are preserved.
        """
        encode_udf = make_sliced_udf(
            self._encoder(documents.sparkSession, lexicon), "array<int>"
        )
        return documents.withColumn("ids", encode_udf(sanitize_text()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode each row's `ids` into a `decoded` column, including special tokens.

        A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        definition = self._definition
        decode_udf = make_sliced_udf(
            lambda: load_byte_pairs(definition.value).decode, "string"
        )
        return df.withColumn("decoded", decode_udf("ids"))

    def round_trip(self, documents: DataFrame, lexicon: Transducer) -> DataFrame:
        """Encode and then decode in a single UDF, using one Python worker per task instead of two."""
        definition = self._definition
        load_encoder = self._encoder(documents.sparkSession, lexicon)

        def load_codec() -> Callable[[pa.Array], pa.Array]:
            encode = load_encoder()
            decode = load_byte_pairs(definition.value).decode
            return lambda texts: pa.StructArray.from_arrays(
                [ids := encode(texts), decode(ids)], ["ids", "decoded"]
            )

        return with_struct_fields(
            documents,
            make_sliced_udf(load_codec, "ids array<int>, decoded string")(
                sanitize_text()
            ),
        )

    def _encoder(
        self, spark: SparkSession, lexicon: Transducer
    ) -> Callable[[], Callable[[pa.Array], pa.ListArray]]:
        definition = self._definition
        filename = _distribute_lexicon(spark, lexicon)
        return lambda: partial(
            _encode,
            load_byte_pairs(definition.value),
            Transducer.memory_map(SparkFiles.get(filename)),
        )


def _encode(pairs: BytePairModel, lexicon: Transducer, texts: pa.Array) -> pa.ListArray:
    words = pairs.split(texts)
    in_lexicon, cached_ids = lexicon.look_up(words.distinct)
    computed_ids = pairs.encode_words(words.distinct.filter(~in_lexicon))
    indices = np.where(
        in_lexicon,
        np.arange(len(cached_ids)),
        len(cached_ids) + np.cumsum(~in_lexicon) - 1,
    )
    return words.concatenate(pa.concat_arrays([cached_ids, computed_ids]).take(indices))


def _distribute_lexicon(spark: SparkSession, lexicon: Transducer) -> str:
    """Write the lexicon to shared storage and return its `SparkFiles` name.

    Every executor, including replacements, fetches its own copy.
    """
    path = new_scratch_path(spark, "lexicon") + ".arrow"
    storage = Storage(spark, path)
    storage.create(path, lexicon.to_bytes())
    spark.sparkContext.addFile(storage.qualified(path))
    return path.rpartition("/")[2]
