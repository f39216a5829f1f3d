"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its result is
written as Parquet to shared cluster storage and read back, so losing an executor only recomputes part of one
stage. Every stage except the last returns the columns of ``documents``.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablecook.llm.jaccard import drop_near_duplicates
from tablecook.llm.language import filter_by_language_score
from tablecook.llm.pii import mask_pii
from tablecook.llm.queries import (
    train_corpus_language_model,
    build_packing_plan,
    build_training_mix,
)
from tablecook.session import build_session
from tablecook.sources.tables import read_table
from tablecook.workspace import ScratchSpace, Workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or do not clearly match any language in the corpus."""
    return filter_by_language_score(docs, train_corpus_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with tags such as ``[EMAIL]`` and recompute ``n_chars`` from the masked text."""
    return mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents for the training mix. Each appears zero, one or two times under the same id."""
    return build_training_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk, including those of repeated documents, a position in a sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output is retained in storage."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark) as scratch:
        for _, stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir)).rows
        return Workspace(spark).keep(final_stage(spark, docs, sf_dir)).rows


def main() -> None:
    parser = ArgumentParser(description="Clean, mix and pack a corpus of documents.")
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="a new folder for the places of the packed pieces, as Parquet"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.tables).write.parquet(options.output)


if __name__ == "__main__":
    main()
