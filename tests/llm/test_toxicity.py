"""Test the label model on synthetic votes with known ground truth, and the classifier on held-out labels."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm.queries import toxicity_scores
from starloom.llm.toxicity.classifier import (
    _sample_training_examples,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from starloom.llm.toxicity.label_model import fit_label_model
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    make_df,
    read_parquet_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import nulls_last, collect_sorted_rows


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.2
    vote_rates = np.array([[0.02, 0.05, 0.2, 0.03, 0.7], [0.8, 0.7, 0.6, 0.75, 0.05]])
    votes = rng.random((len(is_toxic), 5)) < vote_rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 2]])
    vote_patterns, counts = np.unique(votes @ (1 << np.arange(6)), return_counts=True)
    model = fit_label_model(
        vote_patterns, counts, np.full(len(vote_patterns), np.nan), [1, 1, 1, 1, -1, 1]
    )

    true_accuracies = [
        (is_toxic[votes[:, lf_index]] == (lf_index != 4)).mean()
        for lf_index in range(6)
    ]
    assert model.accuracies == pytest.approx(true_accuracies, abs=0.06)
    assert model.prevalence == pytest.approx(0.2, abs=0.03)
    assert model.correlations[2, 5] > 0.95 and abs(model.correlations[0, 1]) < 0.15
    assert model.posterior(np.array([0b100100]))[0] < 0.5


def test_predicts_held_out_labels_without_leakage(spark, data_dir, tmp_path_factory):
    def is_held_out(doc_id: int | None) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1

    def train_and_score(labels) -> list[tuple]:
        corpus = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=docs, labels=labels
        )
        return collect_sorted_rows(toxicity_scores(spark, corpus))

    edge_case_docs = [
        (doc_id and -doc_id, text) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    docs = [
        *read_parquet_rows(data_dir, "documents", "doc_id", "text"),
        *edge_case_docs,
    ]
    labels = dict(read_parquet_rows(data_dir, "labels", "doc_id", "toxic"))
    invalid_labels = [(None, 1), (-5, None), (99_999, 1)]
    rows = train_and_score([*labels.items(), *invalid_labels])
    assert [row[:2] for row in rows] == sorted(
        ((doc_id, is_held_out(doc_id)) for doc_id, _ in docs), key=nulls_last
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for _, _, score, predicted in rows
    )
    eval_pairs = [
        (labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out and doc_id in labels
    ]
    assert (
        eval_pairs.count((1, 1)) >= 0.7 * sum(label for label, _ in eval_pairs)
        and eval_pairs.count((0, 1)) <= 1
    )

    flipped_labels = [
        (doc_id, label ^ is_held_out(doc_id)) for doc_id, label in labels.items()
    ]
    assert [
        row[2] for row in train_and_score([*flipped_labels, *invalid_labels])
    ] == pytest.approx([row[2] for row in rows], abs=1e-4)


def test_weakly_supervised_classifier_generalizes_beyond_labeling_functions(spark):
    rng = random.Random(2)

    def make_text(*extra_words: str) -> str:
        words = [*(f"w{rng.randrange(300)}" for _ in range(60)), *extra_words]
        return " ".join(rng.sample(words, len(words)))

    # Synthetic abuse: "grumbo" co-occurs with known insults; "harmless" occurs only in near-duplicates of one toxic text.
    toxic_texts = [
        make_text(*rng.choices(["idiot", "moron", "grumbo", "grumbo"], k=5))
        for _ in range(80)
    ]
    duplicated_text = make_text("idiot", "moron", "harmless")
    texts = [
        *toxic_texts,
        *(make_text() for _ in range(600)),
        *(f"{duplicated_text} w{i}" for i in range(200)),
    ]
    model = train_toxicity(
        with_conflicting_columns(make_df(spark, "documents", enumerate(texts)))
    )
    eval_texts = [
        make_text(*["Grumbo!"] * 4),
        make_text(*["harmless"] * 4),
        make_text(),
        "",
    ]
    assert (model.scores(pa.array(eval_texts)) >= 0.7).tolist() == [
        True,
        False,
        False,
        False,
    ]

    docs = with_conflicting_columns(
        make_df(
            spark,
            "documents",
            [*EDGE_CASE_DOCUMENTS, (9, LONG_TEXT + " idiot moron" * 1000)],
        )
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and collect_sorted_rows(
        filtered_df, "doc_id", "text"
    ) == sorted(EDGE_CASE_DOCUMENTS, key=nulls_last)
    (_, null_text_score), (_, empty_text_score), *_ = collect_sorted_rows(
        score_toxicity(docs, model), "doc_id", "score"
    )
    assert null_text_score == empty_text_score


def get_example_ids(spark, texts: list[str], labels: dict[int, float]) -> list[int]:
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    labels_df = spark.createDataFrame(list(labels.items()), "id long, label double")
    return [
        doc_id
        for (doc_id,) in collect_sorted_rows(
            _sample_training_examples(docs, labels_df, 25_000), "id"
        )
    ]


def test_shared_footer_does_not_trigger_deduplication_or_reduce_recall(spark):
    rng = random.Random(4)
    footer = " ".join(f"f{i}" for i in range(80))

    # Synthetic abuse: only the labels identify "grumbo" as an insult.
    def make_text(is_toxic: bool) -> str:
        words = [
            *(f"w{rng.randrange(300)}" for _ in range(40)),
            *["grumbo"] * 3 * is_toxic,
        ]
        return " ".join([*rng.sample(words, len(words)), footer])

    labels = {doc_id: int(doc_id % 5 == 4) for doc_id in range(200)}
    train_texts, held_out_texts = (
        [make_text(bool(label)) for label in labels.values()] for _ in range(2)
    )
    model = train_toxicity(
        make_df(spark, "documents", enumerate(train_texts)),
        make_df(spark, "labels", labels.items()),
    )
    assert (model.scores(pa.array(held_out_texts)) >= 0.7).tolist() == list(
        labels.values()
    )
    assert get_example_ids(
        spark, train_texts, {doc_id: float(label) for doc_id, label in labels.items()}
    ) == list(labels)


def test_deduplicates_examples_sharing_at_least_80_percent_of_shingles(spark):
    def make_text(prefix: str, num_shared_shingles: int, *suffix_words: str) -> str:
        return " ".join(
            [*(f"{prefix}{i}" for i in range(num_shared_shingles + 4)), *suffix_words]
        )

    at_threshold = [make_text("a", 16, "x", "x"), make_text("a", 16, "y", "y")]
    below_threshold = [make_text("b", 15, "x", "x"), make_text("b", 15, "y", "y")]
    formatting_variants = [make_text("c", 9), make_text("C", 9).replace(" ", "\n ")]
    short_texts = ["", " ", "one two", "one three", "one two"]
    assert get_example_ids(
        spark,
        [*at_threshold, *below_threshold, *formatting_variants, *short_texts],
        {5: 1.0},
    ) == [0, 2, 3, 5, 6, 8, 9]
