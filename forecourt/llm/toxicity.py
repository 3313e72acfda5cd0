"""Lexicon-based toxicity scoring that handles misspellings and accounts for quotations.

`lexicon.py` matches terms, `abuse.py` scores each match by its context window, and logistic calibration
maps the sum and density of those scores to the probability that the document is toxic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, inline
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forecourt.llm.abuse import SPAN_SCHEMA, Lexicon, SpanFinder
from forecourt.llm.batches import TextFunction, map_texts, with_struct_fields
from forecourt.llm.lexicon import Term
from forecourt.llm.lexicon_learning import learn_lexicon
from forecourt.llm.training import sample_per_label, minimize, sigmoid

# Intercept and coefficients for abuse amount and density, used as the default and as the prior mean when fitting.
DEFAULT_CALIBRATION = (-4.0, 5.0, 3.0)
CALIBRATION_PRECISION = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    curve: Sequence[float] = DEFAULT_CALIBRATION

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seeds: Sequence[Term] = (),
        per_label: int = 20_000,
        max_terms: int = 5_000,
        max_benign_words: int = 100_000,
    ) -> ToxicityModel:
        """Fit the lexicon and calibration curve to `labels`, which has `doc_id` and `toxic` (0 or 1).

        Samples at most `per_label` documents per class and uses only their text. `seeds` are terms
        known in advance. If either class is missing, the model falls back to the seed terms
        and the default calibration.
        """
        sample = sample_per_label(
            docs, labels.selectExpr("doc_id", "int(boolean(toxic)) AS label"), per_label
        )
        model = cls(learn_lexicon(sample, seeds, max_terms, max_benign_words))
        features_df = with_struct_fields(
            sample, model._measures(), "amount", "density"
        ).drop("text")
        examples = features_df.toArrow().sort_by("doc_id").to_pandas()
        if examples["label"].nunique() < 2:
            return model

        features = np.c_[
            np.ones(len(examples)), examples["amount"], examples["density"]
        ]
        targets = examples["label"].to_numpy()
        sample_weights = (examples["weight"] / examples["weight"].mean()).to_numpy()

        def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features @ coefficients
            delta = coefficients - DEFAULT_CALIBRATION
            loss = (
                sample_weights @ (np.logaddexp(0, log_odds) - targets * log_odds)
                + CALIBRATION_PRECISION * (delta @ delta) / 2
            )
            return (
                loss,
                (sample_weights * (sigmoid(log_odds) - targets)) @ features
                + CALIBRATION_PRECISION * delta,
            )

        return cls(
            model.lexicon,
            tuple(minimize(objective, np.array(DEFAULT_CALIBRATION)).tolist()),
        )

    def score(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Add `score` (0 to 1), `predicted` (1 if `score` >= `threshold`) and `n_matches` for each full text.

        Texts without matches, including null or empty ones, get the calibration curve's lowest score.
        Returns one row per input row, including duplicates and rows without an id. Existing columns with
        these names are overwritten. No shuffle is needed.
        """
        features, (intercept, amount_coef, density_coef) = self._measures(), self.curve
        log_odds = (
            intercept
            + amount_coef * features["amount"]
            + density_coef * features["density"]
        )
        scored = docs.withColumns(
            {"score": 1 / (1 + exp(-log_odds)), "n_matches": features["n_matches"]}
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return one row per matched word, for explaining scores or masking words.

        Each row has the `doc_id`, the `word` with its zero-based `start` and `end` code point offsets, the matched
        `term` and its edit distance (`edits`), the surrounding `cues`, their `context_score` and the `span_score`.
        """
        lexicon = self.lexicon
        arrow_type = pa.list_(to_arrow_type(DataType.fromDDL(SPAN_SCHEMA)))

        def make_span_extractor() -> TextFunction:
            finder = SpanFinder(lexicon)
            return lambda texts: pa.array(
                [finder.find(text)[1] for text in texts.to_pylist()], arrow_type
            )

        return docs.select(
            "doc_id",
            inline(map_texts("text", make_span_extractor, f"array<{SPAN_SCHEMA}>")),
        )

    def _measures(self) -> Column:
        lexicon = self.lexicon

        def make_feature_extractor() -> TextFunction:
            finder = SpanFinder(lexicon)

            def extract_features(texts: pa.StringArray) -> pa.StructArray:
                results = map(finder.find, texts.to_pylist())
                stats = [
                    (size, len(spans), sum(span["span_score"] for span in spans))
                    for size, spans in results
                ]
                n_words, n_matches, total_score = map(np.array, zip(*stats))
                features = [
                    n_matches,
                    np.log1p(total_score),
                    np.log1p(100 * total_score / np.maximum(n_words, 100)),
                ]
                return pa.StructArray.from_arrays(
                    features, ["n_matches", "amount", "density"]
                )

            return extract_features

        return map_texts(
            "text",
            make_feature_extractor,
            "struct<n_matches: long, amount: double, density: double>",
        )
