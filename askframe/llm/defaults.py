"""Default inputs and data mix shared by the built-in jobs and the corpus pipeline."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from askframe.llm.mixing import Mix, assign_cyclic_weights
from askframe.sources.storage import escape_glob


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` using its stored schema."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{table}.parquet"))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read quality labels as `doc_id, label`, where 1 is high quality and 0 is low quality."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("quality").alias("label")
    )


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to a vocabulary file in `folder` (default: `$TOKENIZER_DIR`)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def standard_mix(documents_df: DataFrame) -> Mix:
    """Build the default mix: 150% of the total word count, cyclic source weights 3, 1, 2, and at most 2 epochs each."""
    return Mix(assign_cyclic_weights(documents_df, (3, 1, 2)), share=1.5, max_epochs=2)
