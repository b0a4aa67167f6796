"""Train and apply a weakly supervised toxicity classifier.

1. Build labeling functions (LFs) from the seed lexicons, patterns, and lexicons mined from any labeled examples.
2. Apply the LFs to every document and fit the label model to the counts of each vote pattern.
3. Use the label model's posteriors as soft labels for the unlabeled examples.
4. Mine terms again from all examples, which finds terms that no LF covers, and fit a logistic regression on the
   term matches using the soft labels.

A document's score depends only on its text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from starloom.llm import ragged
from starloom.llm.columns import named, unique_column_name, sanitize_text, with_computed
from starloom.llm.toxicity.label_model import LabelModel, fit_label_model, sigmoid
from starloom.llm.toxicity.terms import SLICE_BYTES, mine_lexicons
from starloom.llm.toxicity.voters import SEED_LEXICONS, LabelingFunctionSet
from starloom.operators.joins import MAX_BROADCAST_KEYS
from starloom.sources.scratch import materialize, scratch_scope

THRESHOLD = 0.7
_SKETCH_SIZE = 4
# Words per shingle, and the minimum Jaccard similarity of shingles for two texts to be near-duplicates.
_SHINGLE_WORDS = 5
_COPY_SIMILARITY = Fraction(4, 5)
# L2 regularization strength, expressed as a number of examples.
_SHRINKAGE = 0.5

_with_computed_in_slices = partial(with_computed, slice_size=SLICE_BYTES)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over ``panel`` features, with the label model and LF names (``voters``) used to train it."""

    panel: LabelingFunctionSet
    weights: np.ndarray
    bias: float
    voters: tuple[str, ...]
    label_model: LabelModel

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return sigmoid(
            (self.panel.features(texts) * self.weights).sum(axis=1) + self.bias
        )


def _sample_distinct_rows(df: DataFrame, limit: int) -> DataFrame:
    """Deterministically sample up to ``limit`` distinct rows with a non-null ``id``, filtering before the shuffle."""
    id_hash = pmod(xxhash64("id"), 1 << 40)
    prefiltered = df.filter(
        col("id").isNotNull() & (id_hash < (1 << 40) * 2 * limit / max(df.count(), 1))
    )
    return prefiltered.distinct().orderBy(id_hash, "id").limit(limit)


def _hash_shingles(text_column: str) -> Column:
    """Return the distinct hashes of a text's lowercase five-word shingles. A shorter text is a single shingle."""

    def hash_ngrams(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - _SHINGLE_WORDS, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *[get(words, start + i) for i in range(_SHINGLE_WORDS)]
            ),
        )

    # Bind the words to a lambda argument so the split is evaluated only once, even inside a filter.
    words = array_remove(split(lower(text_column), r"\s+"), "")
    return array_distinct(transform(array(words), hash_ngrams)[0])


def _find_duplicate_candidates(sample: DataFrame) -> DataFrame:
    """Return candidate near-duplicate pairs as ``copy, original, sizes``.

    Each text is paired with the first text for each hash in its sketch, if their shingle counts are close enough.
    The sketch holds the text's smallest shingle hashes, plus a hash of all of them so that exact duplicates always
    match. This bounds the number of pairs with a given ``copy``, however many texts share a passage with it.
    """
    shingled = sample.select(
        "id", "label", sort_array(_hash_shingles("text")).alias("shingles")
    )
    doc_key = struct(
        isnull("label").alias("unlabelled"),
        "id",
        size("shingles").cast("long").alias("size"),
    )
    sketch = array_append(F.slice("shingles", 1, _SKETCH_SIZE), xxhash64("shingles"))
    doc_hashes = materialize(
        shingled.select(doc_key.alias("holder"), explode(sketch).alias("hash"))
    )
    first_doc_per_hash = doc_hashes.groupBy("hash").agg(F.min("holder").alias("first"))
    doc_size = col("holder.size")
    first_size = col("first.size")
    numerator, denominator = _COPY_SIMILARITY.as_integer_ratio()
    return (
        doc_hashes.join(first_doc_per_hash, "hash")
        .filter("holder != first")
        .filter(
            least(doc_size, first_size) * denominator
            >= greatest(doc_size, first_size) * numerator
        )
        .select(
            col("holder.id").alias("copy"),
            col("first.id").alias("original"),
            (doc_size + first_size).alias("sizes"),
        )
        .distinct()
    )


def _find_near_duplicate_ids(sample: DataFrame) -> DataFrame:
    """Return the ``id`` of each verified near-duplicate of an earlier text. Labeled texts sort first."""
    pairs = materialize(_find_duplicate_candidates(sample))
    if pairs.count() <= MAX_BROADCAST_KEYS:
        pairs = broadcast(pairs)
    copies, originals = (
        sample.select(col("id").alias(side), col("text").alias(f"{side}_text")).join(
            pairs, side
        )
        for side in ("copy", "original")
    )
    text_pairs = copies.join(originals.hint("merge"), pairs.columns)
    intersection_size = size(
        array_intersect(_hash_shingles("copy_text"), _hash_shingles("original_text"))
    ).cast("long")
    # Jaccard check in integer arithmetic: intersection_size / (sizes - intersection_size) >= numerator / denominator.
    numerator, denominator = _COPY_SIMILARITY.as_integer_ratio()
    verified = text_pairs.filter(
        intersection_size * (numerator + denominator) >= col("sizes") * numerator
    )
    return verified.select(col("copy").alias("id")).distinct()


def _sample_training_examples(
    texts: DataFrame, known_labels: DataFrame, limit: int
) -> DataFrame:
    """Sample ``id, text, label`` for up to ``limit`` labeled and ``limit`` unlabeled documents.

    Near-duplicates are dropped, because a heavily duplicated toxic text would make all its words look toxic. Texts
    that only share a passage are kept.
    """
    unlabeled = _sample_distinct_rows(texts.select("id"), limit).join(
        known_labels, "id", "left_anti"
    )
    sampled_ids = _sample_distinct_rows(known_labels, limit).unionByName(
        unlabeled, allowMissingColumns=True
    )
    sample = materialize(
        texts.join(broadcast(materialize(sampled_ids)), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .select("id", "text", "label")
    )
    return sample.join(
        broadcast(materialize(_find_near_duplicate_ids(sample))), "id", "left_anti"
    )


def _fit_label_model_to_votes(
    texts: DataFrame, known_labels: DataFrame, lfs: LabelingFunctionSet
) -> LabelModel:
    """Fit the label model to LF votes on all documents. Only vote pattern counts are collected to the driver."""
    votes = _with_computed_in_slices(
        texts,
        col("text"),
        lambda batch: [lfs.ballots(batch)],
        "ballot long",
        keep=["id"],
    )
    vote_counts = (
        votes.join(broadcast(known_labels), "id", "left")
        .groupBy("ballot", "label")
        .count()
        .toArrow()
    )
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    vote_masks, counts, labels = (
        vote_counts[name].to_numpy() for name in ("ballot", "count", "label")
    )
    return fit_label_model(vote_masks, counts, labels, list(lfs.polarities.values()))


def _fit_logistic_regression(
    examples: DataFrame, lfs: LabelingFunctionSet
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft labels, weighting each example in both classes by its class probability."""
    featurized = _with_computed_in_slices(
        examples,
        col("text"),
        lambda batch: [ragged.matrix_to_list_array(lfs.features(batch))],
        "x array<double>",
        ["label"],
    )
    train_df = materialize(featurized)
    count, n_toxic = train_df.agg(F.count("*"), F.sum("label")).first()
    if not count or min(n_toxic, count - n_toxic) < 0.5:
        return np.zeros(1), float(
            np.log(((n_toxic or 0) + 0.1) / (count - (n_toxic or 0) + 1))
        )
    weighted_df = train_df.select(
        array_to_vector("x").alias("features"),
        expr("stack(2, 1D, label, 0D, 1 - label)"),
    )
    regression = LogisticRegression(
        labelCol="col0",
        weightCol="col1",
        regParam=_SHRINKAGE / count,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    model = regression.fit(weighted_df)
    return model.coefficients.toArray(), model.intercept


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    max_examples: int = 25_000,
    lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, with optional 0/1 ``labels`` for some of them.

    The label model is fitted to the votes on all documents. The classifier and its terms are fitted to a sample of
    at most ``max_examples`` labeled documents and at most ``max_examples`` soft-labeled ones.

    Null labels and labels with no matching document are ignored, and multiple labels for a document are averaged.
    Rows with a null id contribute votes but are not sampled, and duplicate ids are sampled once. If there are no
    examples, or they all belong to one class, every text gets the same score.
    """
    if 2 * max_examples > MAX_BROADCAST_KEYS:
        raise ValueError(
            f"the ids of the examples are broadcast, so max_examples is at most {MAX_BROADCAST_KEYS // 2}"
        )
    texts = docs.select(
        named(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    raw_labels = (
        texts.select("id", lit(None))
        if labels is None
        else labels.select(named(id_column), named(label_column))
    )
    known_labels = (
        raw_labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(avg(col("label").cast("double")).alias("label"))
    )

    with scratch_scope(docs.sparkSession):
        examples = _sample_training_examples(texts, known_labels, max_examples)
        labeled = examples.filter(isnotnull("label"))
        lfs = LabelingFunctionSet({**lexicons, **mine_lexicons(labeled)})
        label_model = _fit_label_model_to_votes(
            texts, labeled.select("id", "label"), lfs
        )

        def predict_proba(batch: pa.Array) -> list[np.ndarray]:
            return [label_model.posterior(lfs.ballots(batch))]

        soft_labels = _with_computed_in_slices(
            examples.filter(isnull("label")),
            col("text"),
            predict_proba,
            "guess double",
            ["id"],
        )
        train_df = examples.join(broadcast(materialize(soft_labels)), "id", "left")
        train_df = train_df.select("text", coalesce("label", "guess").alias("label"))
        mined = mine_lexicons(train_df)
        # Count seed terms that were also mined only as mined terms, or the classifier would just mimic their LF.
        feature_lfs = LabelingFunctionSet(
            {
                "seeds": sorted(
                    set().union(*lexicons.values()).difference(*mined.values())
                ),
                **mined,
            }
        )
        return ToxicityModel(
            feature_lfs,
            *_fit_logistic_regression(train_df, feature_lfs),
            tuple(lfs.polarities),
            label_model,
        )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a deterministic toxicity ``score`` from 0 to 1 for each full text. Null texts are scored as empty strings.

    Requires no shuffle. Returns one row per input row, including duplicates, with the ``keep`` columns (all by
    default). An empty input produces an empty output.
    """
    return _with_computed_in_slices(
        docs,
        sanitize_text(text_column),
        lambda texts: [model.scores(texts)],
        "score double",
        keep,
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    score_column = unique_column_name(docs, "score")
    scored = _with_computed_in_slices(
        docs,
        sanitize_text(text_column),
        lambda texts: [model.scores(texts)],
        f"{score_column} double",
    )
    return scored.filter(col(score_column) < threshold).drop(score_column)
