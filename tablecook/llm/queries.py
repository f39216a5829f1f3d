"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tablecook.llm.jaccard import near_duplicate_groups
from tablecook.llm.language import (
    LanguageModel,
    identify_languages,
    train_language_model,
)
from tablecook.llm.mixing import Mix, repeating_weights
from tablecook.llm.neighbours import PermutationIndex
from tablecook.llm.packing import pack_pieces
from tablecook.llm.pii import BASE_KINDS, detect_pii
from tablecook.llm.tokens import tokenize_documents
from tablecook.sources.tables import read_table

NUM_NEIGHBOURS = 20
SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def _format_spans(spans: Column) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def summarize_pii(documents: DataFrame) -> DataFrame:
    """Summarize PII per row: span counts by base kind, a digest of those spans, and all spans and scores as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return detect_pii(documents.select("doc_id", "text")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(_format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
        array_join(col("spans.score").cast("array<string>"), ",").alias("scores"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate email and IP addresses, card and phone numbers, and other PII in each document."""
    return summarize_pii(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_corpus_language_model(documents: DataFrame) -> LanguageModel:
    """Train a language ID model on the corpus labels, holding out a quarter of the documents for evaluation."""
    return train_language_model(documents.where(~_is_held_out()))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and score, and whether it was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents.select("doc_id", "text"), train_corpus_language_model(documents)
    )
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose ID is divisible by 20, find the top 20 other vectors in the table by inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors, NUM_NEIGHBOURS).search(
        vectors.where("vec_id % 20 = 0"), NUM_NEIGHBOURS
    )


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each document piece a position in a 4096-token sequence, replacing its token IDs with a checksum."""
    pieces = tokenize_documents(
        documents, PACKING_TOKENIZER, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`build_packing_plan` on all documents."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_training_mix(documents: DataFrame) -> Mix:
    """Build a mix 1.5 times the corpus size, with sources weighted 3:1:2 and at most two epochs per source."""
    return Mix(documents, repeating_weights((3, 1, 2)), share=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words :func:`build_training_mix` takes from each document, with its source's size and target."""
    return build_training_mix(read_table(spark, data_dir, "documents")).report()
