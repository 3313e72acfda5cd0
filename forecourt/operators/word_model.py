"""A Naive Bayes text classifier, stored as two tables so that it scales to any number of labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    count,
    explode,
    expr,
    lit,
    ln,
    log1p,
    lower,
    regexp_extract_all,
    sha2,
    size,
)

from forecourt.operators.frames import skew_aware_join
from forecourt.sources.folders import escape_glob, write_success_marker

SMOOTHING = 0.01
# The vocabulary size assumed for additive smoothing.
ASSUMED_VOCABULARY_SIZE = 2**16
# Scores are summed as decimals so that the result does not depend on task order.
SCORE_TYPE = "decimal(18, 9)"


@dataclass(frozen=True)
class NaiveBayesModel:
    """Classifier that scores a label as `prior + word count * per_word + sum of each word's gain`.

    A `gain` is stored only for word-label pairs seen in training, so the tables grow with the training data
    rather than with vocabulary size times label count.
    """

    labels: DataFrame
    words: DataFrame

    @classmethod
    def fit(cls, training_df: DataFrame, model_dir: str) -> NaiveBayesModel:
        """Train on the `text` and `label` columns and save the model to a new directory."""
        tokenized_df = training_df.select("label", _tokenize("text").alias("words"))
        labels_df = tokenized_df.groupBy("label").agg(
            ln(count("*")).cast(SCORE_TYPE).alias("prior"),
            (-ln(F.sum(size("words")) / SMOOTHING + ASSUMED_VOCABULARY_SIZE))
            .cast(SCORE_TYPE)
            .alias("per_word"),
        )
        word_groups = tokenized_df.select(
            "label", explode("words").alias("word")
        ).groupBy("word", "label")
        labels_df.write.parquet(f"{model_dir}/labels")
        word_groups.agg(
            log1p(count("*") / SMOOTHING).cast(SCORE_TYPE).alias("gain")
        ).write.parquet(f"{model_dir}/words")
        write_success_marker(training_df.sparkSession, model_dir)
        return cls.load(training_df.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> NaiveBayesModel:
        return cls(
            *(
                spark.read.parquet(f"{escape_glob(model_dir)}/{table}")
                for table in ("labels", "words")
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `predicted` column with the highest-scoring label among those that share a word with `text`.

        Ties go to the smallest label. A text with no known words falls back to the most frequent label.
        """
        tokenized_df = (
            df.select("text")
            .distinct()
            .select(sha2("text", 256).alias("digest"), _tokenize("text").alias("words"))
        )
        predictions_df = (
            tokenized_df.select(
                "digest", size("words").alias("size"), explode("words").alias("word")
            )
            # Force a sort-merge join: Spark uses the pre-explode size estimate and would otherwise broadcast.
            .join(self.words.hint("merge"), "word")
            .groupBy("digest", "size", "label")
            .agg(F.sum("gain").alias("gain"))
            .join(self.labels, "label")
            .groupBy("digest")
            .agg(
                expr(
                    "min(struct(-(prior + size * per_word + gain), label)).label AS predicted"
                )
            )
        )
        most_frequent_label = self.labels.selectExpr(
            "min(struct(-prior, label)).label"
        ).scalar()
        joined_df = skew_aware_join(
            df.withColumn("digest", sha2("text", 256)),
            predictions_df,
            ["digest"],
            "left",
        )
        return joined_df.select(
            *df.columns, coalesce("predicted", most_frequent_label).alias("predicted")
        )


def _tokenize(text_col: str) -> Column:
    return array_distinct(regexp_extract_all(lower(text_col), lit(r"\p{L}+"), 0))
