"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tablecook.errors import SettingError
from tablecook.llm.arrays import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    text_slices,
)
from tablecook.llm.batches import use_small_batches
from tablecook.llm.columns import sanitize_text
from tablecook.llm.vocabulary import resolve_tokenizer_path
from tablecook.llm.words import CACHED_CHUNK_BYTES, WordCache, split_words

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
# A rare single-token word, inserted between words to mark where each word's token IDs end.
_WORD_SEPARATOR = "~"
_PLAIN_WORD = r"\A[A-Za-z]+[.,;:!?]*\z"


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    return pa.array(
        [
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ],
        _TOKEN_IDS_TYPE,
    )


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer treats whitespace only as a word delimiter, with no tokens or other effect."""
    sample = f" One\ttwo's,\r\n\x0b3  {_WORD_SEPARATOR}\x0c4 "
    sample_ids, separator_ids, *ids_per_word = _encode_each(
        tokenizer, [sample, _WORD_SEPARATOR, *sample.split()]
    ).to_pylist()
    return len(separator_ids) == 1 and sample_ids == [
        token for word_ids in ids_per_word for token in word_ids
    ]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Return the token IDs of each word, batching words to amortize the tokenizer's per-call overhead."""
    separator_id = tokenizer.encode(_WORD_SEPARATOR, add_special_tokens=False).ids[0]
    encoded = [pa.array([], _TOKEN_IDS_TYPE)]
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = (
            _encode_each(tokenizer, [f" {_WORD_SEPARATOR} ".join(batch)])
            .flatten()
            .to_numpy()
        )
        offsets = np.concatenate([[0], np.flatnonzero(ids == separator_id), [len(ids)]])
        is_unambiguous = len(offsets) == len(batch) + 1
        ids_per_word = RaggedArray(ids, offsets).where(ids != separator_id)
        encoded.append(
            ids_per_word.to_lists()
            if is_unambiguous
            else _encode_each(tokenizer, batch)
        )
    return pa.concat_arrays(encoded)


def _make_cached_encoder(
    encode_words: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], RaggedArray]:
    """Build a text encoder that caches the result of ``encode_words`` for each distinct word."""
    token_cache = WordCache(encode_words)

    def encode(texts: pa.Array) -> RaggedArray:
        distinct_words, word_indices = split_words(texts)
        ids = RaggedArray.of_lists(
            token_cache(distinct_words).take(word_indices.values)
        )
        return RaggedArray(ids.values, ids.offsets[word_indices.offsets])

    return encode


def _pretokenize_plain_words(plain_words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.ascii_lower(plain_words), "[^a-z]+", r" \0")


def _make_word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.Array]:
    """Build a word encoder with a fast path for plain words.

    Normalization and pre-tokenization dominate tokenizer time. If they only lowercase a plain word and split off
    its punctuation, those steps are vectorized here and the parts are passed directly to the tokenizer's model.
    """
    bare_tokenizer = Tokenizer(tokenizer.model)
    bare_tokenizer.pre_tokenizer = WhitespaceSplit()
    encode_parts = _make_cached_encoder(partial(_encode_words, bare_tokenizer))
    samples = ["I", "camelCase,", "Unbelievably?!", "END...;:"]
    has_added_words = any(
        token.content.isalpha()
        for token in tokenizer.get_added_tokens_decoder().values()
    )
    if has_added_words or encode_parts(
        _pretokenize_plain_words(pa.array(samples))
    ).to_lists() != _encode_each(tokenizer, samples):
        return partial(_encode_words, tokenizer)

    def encode(words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_indices = np.flatnonzero(is_plain)
        other_indices = np.flatnonzero(~is_plain)
        plain_ids = encode_parts(
            _pretokenize_plain_words(words.take(plain_indices))
        ).to_lists()
        ids = [plain_ids, _encode_words(tokenizer, words.take(other_indices))]
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([plain_indices, other_indices]))
        )

    return encode


def make_text_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], RaggedArray]:
    """Build an encoder from texts to token IDs, with a per-task word cache if words are encoded independently."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _encodes_words_independently(tokenizer):
        return _make_cached_encoder(_make_word_encoder(tokenizer))
    return lambda texts: RaggedArray.of_lists(
        _encode_each(tokenizer, texts.to_pylist())
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: RaggedArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    terminated_ids = np.insert(ids.values, ids.offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    sizes = ids.sizes + 1
    piece_counts = -(-sizes // max_length)
    doc_indices = np.repeat(np.arange(len(sizes)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(sizes[doc_indices] - piece_indices * max_length, max_length)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": RaggedArray(terminated_ids, sizes_to_offsets(lengths)).to_binary(),
        }
    )


def tokenize_documents(
    documents: DataFrame, tokenizer: str | Path, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id`` and split the result only if it exceeds ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text yields one piece containing only ``end_id``. Each
    row is a separate document, even if its ``doc_id`` is null or duplicated. Other columns are ignored.

    :param tokenizer: a tokenizer file for the ``tokenizers`` library. Its own special tokens are not added.
    """
    if max_length < 1:
        raise SettingError("a piece holds at least one token")
    tokenizer_json = resolve_tokenizer_path(tokenizer).read_text(encoding="utf-8")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or make_text_encoder(Tokenizer.from_str(tokenizer_json))
            for row_slice in text_slices(batch["text"], CACHED_CHUNK_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][row_slice],
                    encode(batch["text"][row_slice]),
                    max_length,
                    end_id,
                )

    use_small_batches(documents.sparkSession)
    texts = documents.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )
