import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablecook.errors import SettingError
from tablecook.llm import words
from tablecook.llm.bins import best_fit, reduce_by_dominance
from tablecook.llm.packing import assemble_sequences, pack_pieces
from tablecook.llm.queries import PACKING_TOKENIZER, build_packing_plan
from tablecook.llm.tokens import make_text_encoder, tokenize_documents
from tablecook.llm.vocabulary import resolve_tokenizer_path
from tests.llm.support import DOCUMENT_SCHEMA, random_text
from tests.support import assert_rows_equal


@cache
def tokenizer(name=PACKING_TOKENIZER):
    return Tokenizer.from_file(str(resolve_tokenizer_path(name)))


def encode_text(text, name=PACKING_TOKENIZER):
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids


def compute_min_bins(weights, capacity):
    @cache
    def solve(index, loads):
        if index == len(weights):
            return len(loads)
        options = [
            (*loads[:i], load + weights[index], *loads[i + 1 :])
            for i, load in enumerate((*loads, 0))
        ]
        return min(
            solve(index + 1, tuple(sorted(option)))
            for option in options
            if max(option) <= capacity
        )

    return solve(0, ())


def get_sequence_lengths(packed_rows):
    """Return each sequence's token count, asserting that its pieces are contiguous from offset 0."""
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        assert [row.offset for row in rows] == [
            0,
            *accumulate(row.length for row in rows),
        ][:-1]
    return [sum(row.length for row in rows) for rows in sequences.values()]


@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(st.integers(1, 30), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(weights):
    fixed_bins, remaining = reduce_by_dominance(weights, 30)
    bins = fixed_bins + best_fit(remaining, 30)
    assert len(fixed_bins) + compute_min_bins(remaining, 30) == compute_min_bins(
        weights, 30
    )
    assert sorted(sum(bins, [])) == sorted(weights) and all(
        sum(bin_weights) <= 30 for bin_weights in bins
    )


def test_dominance_reduction_fixes_only_dominant_bins():
    assert reduce_by_dominance([100, 70, 30, 95, 60, 22, 17], 100) == (
        [[100], [95], [70, 30], [60, 22, 17]],
        [],
    )
    assert reduce_by_dominance([50, 40, 25, 24, 3, 2, 1], 100) == (
        [],
        [50, 40, 25, 24, 3, 2, 1],
    )
    assert best_fit([6, 7, 3, 4], 10) == [[6, 4], [7, 3]]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_encoder_matches_tokenizer_ids(name, monkeypatch):
    monkeypatch.setattr(words, "MAX_CACHED_BYTES", 2000)
    parts = [*" \n\t\x0b\x1c\x85\xa0　~'sΣİé́😀1.", " ", "<|endoftext|>", "Word"]
    rng = random.Random(1)
    encode = make_text_encoder(tokenizer(name))
    for _ in range(200):
        texts = ["".join(rng.choices(parts, k=rng.randrange(15))) for _ in range(3)]
        assert encode(pa.array(texts)).to_lists().to_pylist() == [
            encode_text(text, name) for text in texts
        ]


def test_splits_only_long_documents_and_packs_every_row(frame):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 4095),
        (4, "a " * 4096),
        (5, random_text(1, 3000)),
        (None, "x"),
    ]
    rows += [(6, "twice")] * 2
    packed_rows = build_packing_plan(
        frame(f"{DOCUMENT_SCHEMA}, length INT, ids INT", [(*row, 0, 0) for row in rows])
    ).collect()
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode_text(text), 1], "<u4")
        pieces = (
            (start, ids[start : start + 4096]) for start in range(0, len(ids), 4096)
        )
        expected += [
            (doc_id, start // 4096, start, len(piece), zlib.crc32(piece))
            for start, piece in pieces
        ]
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    assert max(get_sequence_lengths(packed_rows)) == 4096


def test_packing_wastes_less_than_one_sequence_per_shard(frame):
    rng = random.Random(2)
    lengths = [min(500, int(rng.expovariate(1 / 90)) + 1) for _ in range(2000)] + [
        77
    ] * 1000
    pieces_df = frame(
        "length INT, offset STRING, row_id INT",
        [(length, "x", 0) for length in lengths],
    )
    packed_df = pack_pieces(pieces_df, 500, share_pieces=1000)
    assert packed_df.columns == [
        "length",
        "row_id",
        "sequence_id",
        "offset",
        "is_fixed",
    ]
    sizes = get_sequence_lengths(packed_df.collect())
    assert (
        sum(sizes) == sum(lengths)
        and max(sizes) <= 500
        and len(sizes) <= sum(lengths) / 500 + 3
    )


def test_assembled_sequences_contain_document_tokens(frame):
    texts = dict(enumerate(["one two three", "four", "five six", "seven"]))
    pieces_df = tokenize_documents(
        frame(DOCUMENT_SCHEMA, texts.items()), PACKING_TOKENIZER, max_length=6, end_id=1
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, 6)).collect()
    assert len(sequences) == 2
    for row in sequences:
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        assert [part.tolist() for part in parts] == [
            [*encode_text(texts[doc_id]), 1] for doc_id in row.doc_ids
        ]


def test_handles_empty_input_and_rejects_invalid_lengths(frame):
    assert_rows_equal(build_packing_plan(frame(DOCUMENT_SCHEMA)), [])
    with pytest.raises(SettingError, match="3 pieces"):
        pack_pieces(frame("length INT", [(None,), (0,), (10,), (11,)]), 10)
