"""Clean raw documents and pack them into training sequences.

The pipeline filters toxic documents, removes near duplicates, redacts credentials and packs the remaining text.
Each stage is materialized as Parquet and read by the next, so losing an executor recomputes only part of one stage.

Every stage treats null text as empty, never truncates long text, preserves extra columns (except the last stage) and
returns empty output for empty input. The first stage keeps or drops duplicate rows together. The second deduplicates
them and treats all empty texts as duplicates; ties are broken by the smallest id.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from starloom.llm.queries import (
    train_corpus_toxicity_model,
    read_corpus_table,
    compute_sequence_layout,
)
from starloom.llm.secrets import redact_secrets
from starloom.llm.simhash import drop_near_duplicates
from starloom.llm.toxicity.classifier import drop_toxic
from starloom.session import build_session
from starloom.sources.scratch import materialize, new_scratch_location, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on ``docs`` and the corpus labels, then drop the documents it flags."""
    return drop_toxic(
        docs,
        train_corpus_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` without dropping any documents."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a 1,024-token sequence."""
    return compute_sequence_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scans", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    The result is written to the new directory ``output`` (default: shared scratch). Intermediate tables are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_path = output or new_scratch_location(spark, "layout")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope(spark):
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def main() -> None:
    parser = ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the layout of the sequences")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
