"""Logistic regression reranker that scores question-chunk pairs using embedding and lexical features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askframe.functions.text import distinct_words
from askframe.operators.chunking import deduplicate_chunks
from askframe.operators.evaluation import with_cosine
from askframe.operators.joins import fetch, skew_join
from askframe.operators.search import DEFAULT_HITS, rank_by_score


def _build_feature_columns() -> list[Column]:
    """Build a pair's feature columns. Long words tend to be rare, so weighting overlap by length approximates IDF."""

    def count_chars(words_col: str) -> Column:
        return F.length(F.concat_ws("", words_col))

    return [
        F.col("cosine"),
        F.col("cosine").isNotNull(),
        F.try_divide(F.size("shared"), F.size("asked")),
        F.try_divide(count_chars("shared"), count_chars("asked")),
        F.log1p(F.size("asked")),
        F.log1p(F.size("offered")),
    ]


def add_pair_features(
    pairs: DataFrame,
    questions: DataFrame,
    chunks: DataFrame,
    question_vectors: DataFrame,
    chunk_vectors: DataFrame,
) -> DataFrame:
    """Add `features` to the pairs whose question and chunk exist. Null texts and missing vectors are allowed.

    Each text is tokenized once, not once per pair. Chunk tokens are joined last to avoid shuffling them with the
    pairs.
    """
    question_tokens = questions.select(
        "question_id", distinct_words(F.coalesce("question", F.lit(""))).alias("asked")
    )
    chunk_tokens = deduplicate_chunks(chunks).select(
        "chunk_id", distinct_words("chunked_text").alias("offered")
    )
    scored = skew_join(
        with_cosine(pairs, question_vectors, chunk_vectors),
        question_tokens,
        "question_id",
    )
    with_overlap = fetch(scored, chunk_tokens, "chunk_id").withColumn(
        "shared", F.array_intersect("offered", "asked")
    )
    features = F.array(
        *(F.zeroifnull(feature.cast("double")) for feature in _build_feature_columns())
    )
    return with_overlap.select(*pairs.columns, features.alias("features"))


@dataclass(frozen=True)
class Reranker:
    """A fitted logistic regression model with one weight per feature and an intercept."""

    weights: tuple[float, ...]
    intercept: float

    def score(self, pairs: DataFrame) -> DataFrame:
        """Replace each pair's `features` with its predicted relevance `probability`."""
        margin = self.intercept + sum(
            weight * F.col("features")[i] for i, weight in enumerate(self.weights)
        )
        return pairs.withColumn("probability", 1 / (1 + F.exp(-margin))).drop(
            "features"
        )

    def rerank(self, pairs: DataFrame, k: int = DEFAULT_HITS) -> DataFrame:
        """Return the top k pairs per question, using the probability predicted from `features` as the `score`."""
        return rank_by_score(
            self.score(pairs).withColumn("score", F.col("probability")), k
        )


def train_reranker(examples: DataFrame) -> Reranker:
    """Fit the model on rows of `features` and a `relevant` label.

    One low-weight, all-zero example per class acts as a prior, so small or single-class training sets can still be fit.
    """
    prior = examples.sparkSession.range(0, 2, 1, 1).select(
        F.array_repeat(F.lit(0.0), len(_build_feature_columns())),
        F.col("id").cast("double"),
        F.lit(0.1),
    )
    weighted = examples.select(
        "features",
        F.col("relevant").cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-3, maxIter=40, tol=1e-4
    )
    model = estimator.fit(
        weighted.union(prior).withColumn("features", array_to_vector("features"))
    )
    return Reranker(tuple(model.coefficients.toArray().tolist()), model.intercept)


def area_under_roc(scored: DataFrame) -> float:
    """Return the ROC AUC of `probability` against the `relevant` label: 0.5 is chance, 1 is perfect."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return evaluator.evaluate(
        scored.withColumn("label", F.col("relevant").cast("double"))
    )
