"""Toxicity scoring with a chain of linear classifiers, one per category.

Each classifier's features are the document's *terms* (words and their stems) and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so later models learn how reliable earlier
ones are on unseen text. Duplicates and near-duplicates share a fold and are weighted as a single example.

Vocabulary selection and scoring run in Spark. Only the bounded training sample, restricted to the selected terms, is
collected to fit the coefficients. See Read et al., "Classifier chains for multi-label classification" (2011).
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from doorstep.llm.columns import text_or_empty
from doorstep.llm.logistic import Feature, fit_logistic, compute_logits, sigmoid
from doorstep.llm.tasks import (
    Columns,
    map_texts,
    split_batch,
    release_memory,
    ship_package,
)
from doorstep.llm.words import Words, find_hashes
from doorstep.storage.scratch import ScratchDir

# Keywords used to derive toxicity categories when only a binary toxic label is available.
CATEGORY_KEYWORDS = {
    "insult": "clown|dumb|fool|idiot|imbecile|jerk|loser|moron|stupid|ugly",
    "degradation": "disgusting|filth|garbage|parasite|pathetic|scum|subhuman|trash|vermin|worthless",
    "threat": "destroy|hurt|kill|murder|shoot|stab|strangle",
}
_MINHASH_SHINGLE_WORDS = 8
_STEM_BYTES = (5, 7)
_MIN_Z_SCORE = 3.0


def keyword_category_labels() -> dict[str, Column]:
    """Derive training labels from the ``toxic`` flag: one per ``CATEGORY_KEYWORDS`` entry, then the flag itself."""
    toxic = col("toxic").cast("boolean")
    labels = {
        name: toxic & col("text").rlike(rf"(?i)\b(?:{keywords})s?\b")
        for name, keywords in CATEGORY_KEYWORDS.items()
    }
    return {**labels, "toxic": toxic}


def _extract_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and stem."""
    word_indices, hashes = zip(
        (slice(None), words.hashes), *map(words.stems, _STEM_BYTES), strict=True
    )
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts)
    return np.concatenate(
        [text_indices[indices] for indices in word_indices]
    ), np.concatenate(hashes).view(np.int64)


def _vectorize_texts(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse document-term matrix as (text index, term index, value) arrays. ``vocabulary`` must be sorted.

    Values are sublinear term frequencies, scaled down for long texts, where a term may occur by chance.
    """
    words = Words.folded(texts)
    text_indices, hashes = _extract_terms(words)
    match_indices, vocab_indices = find_hashes(hashes, vocabulary)
    pairs, counts = np.unique(
        text_indices[match_indices] << 32 | vocab_indices, return_counts=True
    )
    rows, terms = np.divmod(pairs, 1 << 32)
    return rows, terms, (1 + np.log(counts)) * np.sqrt(400 / (words.counts[rows] + 100))


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. Each category's coefficients are ordered: ``vocabulary``, preceding categories, intercept."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    coefficients: tuple[np.ndarray, ...]

    def _predict(self, texts: pa.Array) -> np.ndarray:
        rows, terms, values = _vectorize_texts(texts, self.vocabulary)
        probs = np.empty((0, len(texts)))
        for model in self.coefficients:
            scores = (
                np.bincount(rows, model[terms] * values, len(texts))
                + model[len(self.vocabulary) : -1] @ probs
            )
            probs = np.vstack([probs, sigmoid(scores + model[-1])])
        return probs

    def probabilities(self, spark: SparkSession) -> Column:
        """Return a struct of per-category probabilities for the ``text`` column."""

        def predict(texts: pa.Array) -> pa.Array:
            columns = np.hstack(
                [self._predict(texts[chunk]) for chunk in split_batch(texts)]
            )
            release_memory()
            return pa.StructArray.from_arrays(list(columns.round(9)), self.categories)

        ship_package(spark.sparkContext)
        return arrow_udf(
            predict, ", ".join(f"`{name}` double" for name in self.categories)
        )(text_or_empty())


def _with_minhash(batch: pa.RecordBatch) -> Columns:
    shingle_sets = Words.folded(batch["text"]).shingle_sets(_MINHASH_SHINGLE_WORDS)
    return *batch.columns, [
        int(shingles[0] >> 1) if len(shingles) else 0 for shingles in shingle_sets
    ]


def _sample_training_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    max_rows: int,
) -> DataFrame:
    """Sample up to ``max_rows`` documents, returning ``doc_id``, ``text``, ``labels`` and ``family`` (one MinHash)."""
    label_columns = [name for name in labels.columns if name not in ("doc_id", "text")]
    deduped_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(*[F.max(name).alias(name) for name in label_columns])
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    texts = documents.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    label_array = array(*[label.cast("int") for label in categories.values()])
    example = F.min(struct("text", label_array.alias("labels"))).alias("example")
    labelled = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id")
        .agg(example)
        .select("doc_id", "example.*")
    )
    return map_texts(
        labelled,
        _with_minhash,
        "doc_id long, text string, labels array<int>, family long",
    )


def _with_sample_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` that sums to 1 per (``family``, ``labels``). The sample size limit bounds the broadcast."""
    weights = examples.groupBy("family", "labels").agg((1 / count("*")).alias("weight"))
    return examples.join(broadcast(weights), ["family", "labels"])


def _extract_batch_terms(batch: pa.RecordBatch) -> Columns:
    rows, hashes = _extract_terms(Words.folded(batch["text"]))
    order = np.argsort(rows, kind="stable")
    offsets = np.searchsorted(rows[order], np.arange(len(batch) + 1)).astype(np.int32)
    return (
        batch["labels"],
        batch["weight"],
        pa.ListArray.from_arrays(offsets, hashes[order]),
    )


def _select_vocabulary(
    examples: DataFrame, n_categories: int, max_terms: int
) -> np.ndarray:
    """Select the top terms that at least double the odds of any category, in descending z-score order."""
    labels = [col("labels")[i] for i in range(n_categories)]
    labelled_weights = [
        F.sum(when(label.isNotNull(), col("weight"))) for label in labels
    ]
    positive_weights = [F.sum(label * col("weight")) for label in labels]
    base_rates = [
        rate or 0.0
        for rate in examples.agg(
            *map(try_divide, positive_weights, labelled_weights)
        ).first()
    ]

    def z_score(positives: Column, total: Column, rate: float) -> Column:
        doubles_odds = positives * (1 - rate) >= 2 * rate * (total - positives)
        return when(
            doubles_odds,
            (positives - total * rate) / sqrt(total * rate * (1 - rate) + 0.1),
        )

    z_scores = map(z_score, positive_weights, labelled_weights, base_rates)
    example_terms = map_texts(
        examples,
        _extract_batch_terms,
        "labels array<int>, weight double, terms array<long>",
    )
    exploded_terms = example_terms.select(
        "labels", "weight", explode(array_distinct("terms")).alias("term")
    )
    term_scores = exploded_terms.groupBy("term").agg(
        F.round(greatest(lit(0.0), *z_scores), 6).alias("z")
    )
    top_terms = (
        term_scores.filter(col("z") >= _MIN_Z_SCORE)
        .orderBy(desc("z"), "term")
        .limit(max_terms)
    )
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _collect_features(
    examples: DataFrame, doc_ids: np.ndarray, vocabulary: np.ndarray
) -> list[Feature]:
    """Collect one sparse feature column per vocabulary term. ``doc_ids`` must be the examples' ids, sorted."""

    def vectorize_batch(batch: pa.RecordBatch) -> Columns:
        rows, terms, values = _vectorize_texts(batch["text"], vocabulary)
        return terms, batch["doc_id"].take(rows), values

    entries = map_texts(
        examples, vectorize_batch, "term int, doc_id long, value float"
    ).toArrow()
    terms, entry_doc_ids, values = (column.to_numpy() for column in entries.columns)
    order = np.lexsort([entry_doc_ids, terms])
    columns = np.split(
        order, np.searchsorted(terms[order], np.arange(len(vocabulary)))
    )[1:]
    return [
        (np.searchsorted(doc_ids, entry_doc_ids[column]), values[column].astype(float))
        for column in columns
    ]


def fit_chain(
    term_features: list[Feature],
    labels: np.ndarray,
    weights: np.ndarray,
    folds: np.ndarray,
) -> list[np.ndarray]:
    """Fit one model per row of ``labels`` and return their coefficients. NaN marks a missing label."""
    features = list(term_features)
    models = []
    all_rows = np.arange(len(weights))
    for category_labels in labels:
        targets = np.nan_to_num(category_labels)
        masked_weights = weights * ~np.isnan(category_labels)
        models.append(fit_logistic(features, targets, masked_weights))
        if len(models) < len(labels):
            out_of_fold_probs = np.zeros(len(weights))
            for fold in np.unique(folds):
                model = fit_logistic(
                    features, targets, masked_weights * (folds != fold)
                )
                out_of_fold_probs[folds == fold] = sigmoid(
                    compute_logits(features, model, len(weights))
                )[folds == fold]
            features.append((all_rows, out_of_fold_probs))
    return models


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    max_rows: int = 20_000,
    max_terms: int = 2_048,
    n_folds: int = 4,
) -> ClassifierChain:
    """Train a chain on up to ``max_rows`` labelled documents, sampled by id hash, using up to ``max_terms`` terms.

    ``categories`` maps each category, in chain order, to a label expression over ``text`` and the columns of
    ``labels``. The last category is the overall toxicity label.

    A null label excludes the document from that category's fit. Labels with a null or unmatched id are ignored,
    conflicting labels resolve to the maximum, and examples are deduplicated by id. A category with no positive
    examples is never predicted, so empty input produces a chain that flags nothing as toxic.
    """
    with ScratchDir(documents.sparkSession) as scratch:
        examples = _with_sample_weights(
            scratch.store(
                _sample_training_examples(documents, labels, categories, max_rows)
            )
        )
        ranked_terms = _select_vocabulary(examples, len(categories), max_terms)
        vocabulary = np.sort(ranked_terms)
        sample = sorted(examples.drop("text").collect(), key=lambda row: row.doc_id)
        features = _collect_features(
            examples, np.array([row.doc_id for row in sample], np.int64), vocabulary
        )
    models = fit_chain(
        [features[i] for i in np.searchsorted(vocabulary, ranked_terms)],
        np.array([row.labels for row in sample], float).reshape(-1, len(categories)).T,
        np.array([row.weight for row in sample]),
        np.array([row.family % n_folds for row in sample]),
    )
    coefficients = [
        np.concatenate([model[np.argsort(ranked_terms)], model[len(ranked_terms) :]])
        for model in models
    ]
    return ClassifierChain(tuple(categories), vocabulary, tuple(coefficients))


def score_toxicity(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, each ``p_<category>`` and ``is_toxic`` (last probability >= ``threshold``) for every row.

    Requires no shuffle. Null or empty text is scored as a text with no vocabulary terms. Ids are passed through, so
    they may be null or duplicated. Text length is unrestricted, other columns are ignored, and empty input produces
    empty output.
    """
    scored = documents.select(
        "doc_id", chain.probabilities(documents.sparkSession).alias("p")
    )
    prob_columns = [col("p")[name].alias(f"p_{name}") for name in chain.categories]
    return scored.select(
        "doc_id",
        *prob_columns,
        (col("p")[chain.categories[-1]] >= threshold).alias("is_toxic"),
    )


def drop_toxic(
    documents: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` flags as toxic, preserving all columns."""
    return documents.filter(
        chain.probabilities(documents.sparkSession)[chain.categories[-1]] < threshold
    )
