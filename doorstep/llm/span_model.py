"""Gradient-boosted trees that tell personal data from look-alikes, turned into one SQL expression."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    lit,
    pmod,
    sqrt,
    struct,
    when,
    xxhash64,
)

from doorstep.llm.columns import text_or_empty
from doorstep.llm.span_candidates import candidate_spans, weak_label
from doorstep.llm.span_examples import generate_synthetic_examples
from doorstep.storage.scratch import ScratchDir

_HOLDOUT_MODULUS = 3
_EXAMPLES_PER_TASK = 20_000


@dataclass(frozen=True)
class SpanModel:
    """``margin`` is a SQL expression over ``candidate``; ``calibration`` holds sorted (margin, probability) pairs."""

    margin: str = "0D"
    calibration: tuple[tuple[float, float], ...] = ((0.0, 0.0),)

    def probability(self, margin: Column) -> Column:
        """Convert a margin to a probability by linear interpolation, clamping outside the calibrated range."""
        result = when(margin <= self.calibration[0][0], self.calibration[0][1])
        for (low, p_low), (high, p_high) in zip(
            self.calibration, self.calibration[1:], strict=False
        ):
            result = result.when(
                margin <= high,
                p_low + (margin - low) * ((p_high - p_low) / (high - low)),
            )
        return result.otherwise(self.calibration[-1][1])


def _tree_sql(lines: Iterator[str]) -> str:
    """Consume one subtree of MLlib debug lines (``If (feature 3 <= 0.5)``, ``Predict: 0.2``) and return it as SQL."""
    tokens = next(lines).strip(" )").split()
    if tokens[0] == "Predict:":
        return f"{tokens[1]}D"
    left_sql = _tree_sql(lines)
    _ = next(lines)
    right_sql = _tree_sql(lines)
    return (
        f"IF(candidate.features[{tokens[2]}] <= {tokens[4]}D, {left_sql}, {right_sql})"
    )


def _margin_sql(model: GBTClassificationModel) -> str:
    trees = [
        _tree_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    ]
    return " + ".join(
        f"{weight}D * {tree}"
        for weight, tree in zip(model.treeWeights, trees, strict=True)
    )


def _sample_training_texts(
    documents: DataFrame, annotations: Column | None, max_documents: int
) -> DataFrame:
    """Return a sample of ``text`` and ``truth``. ``truth`` is null for texts that need weak labels."""
    sample = documents.filter(
        pmod(xxhash64("doc_id", "text"), lit(max(documents.count(), 1))) < max_documents
    )
    text = text_or_empty().alias("text")
    if annotations is not None:
        return sample.select(text, annotations.alias("truth")).filter(
            "truth IS NOT NULL"
        )
    return generate_synthetic_examples(documents.sparkSession).unionByName(
        sample.select(text), allowMissingColumns=True
    )


def _build_training_examples(texts: DataFrame, max_spans: int) -> DataFrame:
    """Group a bounded sample by ``candidate`` features, ``label`` and ``is_held_out``, with counts as ``weight``."""
    candidate = col("candidate")

    def matches_candidate(span: Column) -> Column:
        field_matches = [
            span[name] == candidate[name] for name in ("start", "end", "kind")
        ]
        return field_matches[0] & field_matches[1] & field_matches[2]

    exploded_spans = explode(candidate_spans(col("text"))).alias("candidate")
    labeled = (
        texts.withColumn("text_hash", xxhash64("text"))
        .select("text_hash", "truth", exploded_spans)
        .select(
            "text_hash",
            candidate,
            col("truth").isNull().alias("is_guess"),
            coalesce(exists("truth", matches_candidate), weak_label(candidate)).alias(
                "label"
            ),
        )
    )
    sample = (
        labeled.dropna(subset="label")
        .orderBy("is_guess", xxhash64("text_hash", "candidate"))
        .limit(max_spans)
    )
    return sample.groupBy(
        struct("candidate.features").alias("candidate"),
        col("label").cast("double").alias("label"),
        (pmod("text_hash", lit(_HOLDOUT_MODULUS)) == 0).alias("is_held_out"),
    ).agg(count("*").cast("double").alias("weight"))


def train_span_model(
    documents: DataFrame,
    annotations: Column | None = None,
    max_documents: int = 50_000,
    max_spans: int = 100_000,
    num_trees: int = 12,
    max_depth: int = 5,
) -> SpanModel:
    """Fit and calibrate trees on at most ``max_spans`` candidates from about ``max_documents``, both sampled by hash.

    ``annotations`` is an array of each document's ground-truth spans, with ``start``, ``end`` and ``kind``; documents
    where it is null are skipped. If omitted, training uses :func:`generate_synthetic_examples` plus the candidates
    that :func:`weak_label` can label, so even empty input produces a working model. A third of the texts are held out
    to fit an isotonic regression that maps margins to probabilities.

    If the annotations leave either split without positive or negative examples, the model always predicts zero.
    """
    with ScratchDir(documents.sparkSession) as scratch:
        examples = scratch.store(
            _build_training_examples(
                _sample_training_texts(documents, annotations, max_documents), max_spans
            )
        )
        counts = [
            row["count"]
            for row in examples.groupBy("is_held_out", "label").count().collect()
        ]
        if len(counts) < 4:
            return SpanModel()
        examples = examples.coalesce(
            sum(counts) // _EXAMPLES_PER_TASK + 1
        ).sortWithinPartitions(examples.columns)
        # Dampen weights so the most common formats don't dominate tree splits. Calibration uses the original weights.
        input_cols = {
            "features": array_to_vector("candidate.features"),
            "weight": sqrt("weight"),
        }
        train_df = examples.filter("NOT is_held_out").withColumns(input_cols)
        classifier = GBTClassifier(
            weightCol="weight",
            maxIter=num_trees,
            maxDepth=max_depth,
            stepSize=0.3,
            seed=0,
        )
        margin = _margin_sql(classifier.fit(train_df))
        holdout_df = examples.filter("is_held_out").withColumn(
            "margin", F.round(expr(margin), 2)
        )
        calibrator = IsotonicRegression(featuresCol="margin", weightCol="weight").fit(
            holdout_df
        )
    return SpanModel(
        margin,
        tuple(
            zip(
                map(float, calibrator.boundaries),
                map(float, calibrator.predictions),
                strict=True,
            )
        ),
    )
