"""Language identification using unigram models over the pieces of a fixed public vocabulary.

Each language assigns a probability to every piece. A text's likelihood is summed over all its segmentations, which
avoids the bias of a single tokenization towards the languages the vocabulary was trained on. Pieces never span
whitespace, so the sum factorizes over words, and each task computes it once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    expr,
    octet_length,
    row_number,
    struct,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from tablecook.frames import collect_control_rows, create_report_df
from tablecook.llm.arrays import RaggedArray, bounded_slices, text_slices
from tablecook.llm.batches import use_small_batches
from tablecook.llm.columns import sanitize_text
from tablecook.llm.lattice import Lattice, PieceTrie
from tablecook.llm.vocabulary import resolve_tokenizer_path
from tablecook.llm.words import CACHED_CHUNK_BYTES, WordCache, split_words

UNDETERMINED = "und"
MIN_SCORE = 0.5
# Probability mass that each language spreads uniformly over all pieces, so that no text has zero likelihood.
_SMOOTHING = 1e-3
_LATTICE_BYTES = 128 << 10


class LanguageModel(NamedTuple):
    """Unigram ``probabilities``, with one row per language and one column per piece."""

    pieces: list[bytes]
    languages: list[str]
    probabilities: np.ndarray


def load_vocabulary_pieces(vocabulary: str | Path) -> list[bytes]:
    """Load a SentencePiece model's pieces, lowercased and with a space marking word starts, plus all single bytes."""
    model = SentencePieceProcessor(model_file=str(resolve_tokenizer_path(vocabulary)))
    piece_ids = list(range(len(model)))
    is_special = map(
        any,
        zip(
            model.is_control(piece_ids),
            model.is_byte(piece_ids),
            model.is_unknown(piece_ids),
        ),
    )
    regular_pieces = (
        piece
        for piece, special in zip(model.id_to_piece(piece_ids), is_special)
        if not special
    )
    return PieceTrie(
        piece.lower().replace("▁", " ").encode() for piece in regular_pieces
    ).pieces


def _iter_lattices(trie: PieceTrie, words: pa.Array) -> Iterator[tuple[slice, Lattice]]:
    for chunk in bounded_slices(pc.binary_length(words).to_numpy() + 1, _LATTICE_BYTES):
        yield chunk, Lattice(trie, RaggedArray.of_binary(words[chunk], np.uint8))


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    return (1 - _SMOOTHING) * counts / counts.sum() + _SMOOTHING / len(counts)


def _fit_piece_probabilities(
    trie: PieceTrie, texts: pa.Array, iterations: int
) -> np.ndarray:
    """Fit one language's piece probabilities by expectation maximization, starting from a uniform distribution."""
    unique_words, words = split_words(pc.utf8_lower(texts))
    word_counts = np.bincount(words.values, minlength=len(unique_words))
    lattices = list(_iter_lattices(trie, unique_words))
    probabilities = np.full(len(trie.pieces), 1 / len(trie.pieces))
    for _ in range(iterations):
        counts = sum(
            lattice.expected_counts(probabilities, word_counts[chunk])
            for chunk, lattice in lattices
        )
        probabilities = _smooth_counts(counts)
    return probabilities


def _sample_training_texts(
    labelled: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample each language's distinct texts by lowest hash, up to both limits. Little beyond the sample is shuffled."""
    texts = labelled.dropna(subset="lang").select(
        col("lang").cast("string"), sanitize_text().alias("text")
    )
    counts = collect_control_rows(
        texts.groupBy("lang").agg(approx_count_distinct("text")), "languages"
    )
    rate_rows = ((lang, max_texts / count) for lang, count in counts)
    rates = create_report_df(
        labelled.sparkSession, rate_rows, "lang STRING, rate DOUBLE"
    )
    hashed = texts.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5).join(
        broadcast(rates), "lang"
    )
    sampled = hashed.where(
        when(col("draw") <= col("rate"), col("text").rlike(r"\p{L}"))
    ).distinct()
    window = Window.partitionBy("lang").orderBy("draw", "text")
    n_bytes = octet_length("text")
    within_limits = (row_number().over(window) <= max_texts) & (
        F.sum(n_bytes).over(window) - n_bytes < max_bytes
    )
    return (
        sampled.withColumn("fits", within_limits).where("fits").select("lang", "text")
    )


def train_language_model(
    labelled: DataFrame,
    vocabulary: str | Path = "piece_bpe_32k.model",
    max_texts: int = 1000,
    max_bytes: int = 4 << 20,
    iterations: int = 4,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, fitting each language in its own task.

    Rows with a null language or no letters are ignored, and duplicate texts count once.

    :param max_texts: the maximum number of training texts per language, sampled by hash.
    :param max_bytes: stop adding texts to a language's sample once it reaches this many bytes.
    """
    pieces = load_vocabulary_pieces(vocabulary)

    def fit(texts: pa.Table) -> pa.Table:
        probabilities = _fit_piece_probabilities(
            PieceTrie(pieces), texts["text"].combine_chunks(), iterations
        )
        return pa.table(
            {"lang": texts["lang"][:1], "probabilities": [probabilities.tobytes()]}
        )

    sample = _sample_training_texts(labelled, max_texts, max_bytes)
    fitted = sorted(
        sample.groupBy("lang")
        .applyInArrow(fit, "lang STRING, probabilities BINARY")
        .collect()
    )
    probabilities = np.array([np.frombuffer(row.probabilities) for row in fitted])
    return LanguageModel(pieces, [row.lang for row in fitted], probabilities)


def _score_words(
    trie: PieceTrie, probabilities: np.ndarray, words: pa.Array
) -> pa.Array:
    scores = np.zeros((len(words), len(probabilities)), np.float32)
    for chunk, lattice in _iter_lattices(trie, words):
        scores[chunk] = np.column_stack(
            [lattice.log_likelihoods(row) for row in probabilities]
        )
    return pa.FixedSizeListArray.from_arrays(scores.ravel(), len(probabilities))


class _Predictor:
    """Per-task language predictor that caches word scores."""

    def __init__(self, model: LanguageModel) -> None:
        self._languages = pa.array(model.languages)
        # The last row is a background class that absorbs the score of texts in scripts the model was not trained on.
        other_scripts = _smooth_counts(
            np.array([not piece.isascii() for piece in model.pieces])
        )
        probabilities = np.vstack([model.probabilities, other_scripts])
        self._scores_of = WordCache(
            partial(_score_words, PieceTrie(model.pieces), probabilities)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        unique_words, words = split_words(pc.utf8_lower(texts))
        word_scores = (
            self._scores_of(unique_words)
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(-1, len(self._languages) + 1)
        )
        text_scores = np.column_stack(
            [
                RaggedArray(scores[words.values], words.offsets).sums()
                for scores in word_scores.T
            ]
        )
        # The model wrongly assumes words are independent. Temperature scaling avoids overconfidence on mixed texts.
        logits = (text_scores - text_scores.max(axis=1, keepdims=True)) / np.sqrt(
            np.maximum(words.sizes, 1)
        )[:, None]
        has_letter = pc.match_substring_regex(texts, r"\pL")
        posteriors = np.exp(logits[:, :-1]) / np.exp(logits).sum(axis=1, keepdims=True)
        lang_pred = pc.if_else(
            has_letter,
            self._languages.take(text_scores[:, :-1].argmax(axis=1)),
            UNDETERMINED,
        )
        score = pc.if_else(has_letter, posteriors.max(axis=1), 0.0)
        return pa.StructArray.from_arrays([lang_pred, score], ["lang_pred", "score"])


def _with_prediction(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input row as a ``row`` struct, with its prediction in ``found``."""
    row = struct("*").alias("row")
    if not model.languages:
        return documents.select(
            row, expr(f"struct('{UNDETERMINED}' AS lang_pred, 0D AS score) AS found")
        )

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predictor = _Predictor(model)
        for texts in batches:
            yield from (
                predictor(texts[chunk])
                for chunk in text_slices(texts, CACHED_CHUNK_BYTES)
            )

    use_small_batches(documents.sparkSession)
    # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the projection.
    return documents.select(
        row, predict.asNondeterministic()(sanitize_text()).alias("found")
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of each ``text`` as a whole, and its ``score`` to ``documents``.

    The score is the language's normalized, temperature-scaled likelihood, from 0 to 1. Ties go to the first language
    by name. The result is ``und`` with score 0 if the text is null or has no letters, or the model has no languages.
    All rows, including duplicates, and other columns are kept. Existing ``lang_pred`` and ``score`` are replaced.
    """
    return _with_prediction(documents.drop("lang_pred", "score"), model).select(
        "row.*", "found.*"
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language is identified with at least ``min_score``, filling null ``lang`` with the prediction.

    Other values are unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.where(sanitize_text().rlike(r"\p{L}"))
    predictions = _with_prediction(documents, model)
    filtered = predictions.where(
        (col("found.lang_pred") != UNDETERMINED) & (col("found.score") >= min_score)
    )
    labelled_row = col("row").withField("lang", coalesce("row.lang", "found.lang_pred"))
    return filtered.withColumn("row", labelled_row).select("row.*")
