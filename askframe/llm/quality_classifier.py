"""Score the quality of whole documents with a byte-level convolutional network trained on labelled examples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from askframe.functions.batches import to_contiguous_array
from askframe.llm.byte_network import ByteNetwork, TrainingConfig
from askframe.llm.frames import sample_labelled_documents
from askframe.llm.texts import make_sliced_udf, sanitize_text


def train_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    max_bytes: int = 32 * 1024**2,
    config: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Train a network on the documents labelled 0 or 1 in `labels` (`doc_id, label`).

    Training uses a sample of untruncated texts, capped at `max_examples` and `max_bytes`. See
    `sample_labelled_documents` for how null, duplicate and conflicting labels are handled. If there are no valid
    labels, every text scores 0.5.
    """
    sample = (
        sample_labelled_documents(documents, labels, max_examples, max_bytes)
        .toArrow()
        .sort_by("draw")
    )
    return config.fit(to_contiguous_array(sample["text"]), sample["label"].to_numpy())


def score_quality(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add `score`, the probability of label 1, to every row without a shuffle.

    The score depends only on the text, which is never truncated. Null text is scored as an empty string.
    """
    score_udf = make_sliced_udf(
        lambda: lambda texts: pa.array(network.probabilities(texts)), "double"
    )
    return documents.withColumn("score", score_udf(sanitize_text()))
