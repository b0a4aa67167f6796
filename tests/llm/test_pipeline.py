"""Test the pipeline end to end with injected documents, and every job with empty input tables."""

from __future__ import annotations

from functools import partial

from corpus_pipeline import STAGES, run
from starloom.concurrency import run_concurrently
from starloom.llm import queries
from starloom.sources.scratch import materialize
from tests.llm.support import LONG_TEXT, read_parquet_rows, write_corpus
from tests.support import collect_sorted_rows

JOBS = [
    queries.token_counts,
    queries.graph_neighbours,
    queries.exact_neighbours,
    queries.simhash_groups,
    queries.toxicity_scores,
    queries.bpe_round_trip,
    queries.secret_spans,
    queries.warc_round_trip,
    queries.packed_sequences,
    queries.page_texts,
    run,
]


def test_each_stage_processes_previous_stage_output(spark, data_dir, tmp_path):
    # The toxic text and the password are synthetic.
    injected_docs = [
        (-1, "what a stupid, worthless idiot and pathetic loser"),
        (-2, LONG_TEXT + " one more"),
        (-3, LONG_TEXT),
        (-3, LONG_TEXT),
        (-4, "use password: tulip-77 please", "en", "forum", 29),
        (-5, None),
    ]
    generated_docs = read_parquet_rows(data_dir, "documents", "doc_id", "text")
    labels = read_parquet_rows(data_dir, "labels", "doc_id", "toxic")
    corpus_dir = write_corpus(
        tmp_path, documents=[*generated_docs, *injected_docs], labels=labels
    )
    outputs = [queries.read_corpus_table(spark, corpus_dir, "documents")]
    for _, stage in STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], corpus_dir)))

    _, non_toxic_ids, deduplicated_ids, redacted_ids, packed_ids = (
        [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        for docs in outputs
    )
    assert all(docs.dtypes == outputs[0].dtypes for docs in outputs[:-1])
    assert non_toxic_ids[:5] == [-5, -4, -3, -3, -2] and -1 not in non_toxic_ids
    assert (
        len({doc_id for doc_id, toxic in labels if not toxic} - set(non_toxic_ids)) <= 2
    )
    assert deduplicated_ids[:3] == [-5, -4, -3] and deduplicated_ids[3] >= 0
    assert redacted_ids == deduplicated_ids == sorted(set(packed_ids))
    assert collect_sorted_rows(outputs[3].filter("doc_id = -4")) == [
        (-4, "use password: [REDACTED] please", "en", "forum", 31)
    ]


def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    def count_output_rows(job) -> int:
        return len(job(spark, corpus_dir).collect())

    corpus_dir = write_corpus(tmp_path)
    assert run_concurrently(
        spark, *[partial(count_output_rows, job) for job in JOBS]
    ) == [0] * len(JOBS)
