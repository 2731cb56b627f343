import random
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from demandcast.llm import packing, tokens
from tests.llm.corpora import random_text

EDGE_CASE_TEXTS = [
    "",
    " \t\x0b\x0c\r\n",
    "It's  THEY'LL 'S 3.14 ΟΔΟΣ İstanbul",
    "é ́e a\xa0b c\x1cd\x85e \x00",
    "` a`b `` c`",
    "a<|endoftext|>b <|startoftext|>",
    "日本語のテキスト 🙂🙂",
]


def reference_encoder(name):
    tokenizer = Tokenizer.from_file(tokens.resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 5000)
    encoder = tokens.Encoder(
        Path(tokens.resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    )
    reference_encode = reference_encoder(name)

    @given(
        st.lists(st.none() | st.text() | st.sampled_from(EDGE_CASE_TEXTS), min_size=1)
    )
    def assert_matches_reference(texts):
        ids, counts = encoder.encode(pa.array(texts, pa.string()))
        ids_per_text = np.split(ids, np.cumsum(counts)[:-1])
        assert [list(token_ids) for token_ids in ids_per_text] == [
            reference_encode(text) for text in texts
        ]

    assert_matches_reference()


@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 5), max_size=4),
    st.integers(0, 60),
)
def test_subset_sum_matches_brute_force(length_counts, capacity):
    selected = packing.solve_subset_sum(length_counts, capacity)
    candidates = product(*(range(count + 1) for count in length_counts.values()))
    totals = [
        sum(length * count for length, count in zip(length_counts, counts))
        for counts in candidates
    ]
    assert sum(selected.elements()) == max(
        total for total in totals if total <= capacity
    )
    assert selected <= Counter(length_counts)


def test_pack_windows_finds_exact_fit_where_first_fit_decreasing_fails():
    assert list(packing.pack_windows([5, 4, 4, 3, 2, 2], 10)) == [[5, 3, 2], [4, 4, 2]]
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        list(packing.pack_windows([11], 10))


def test_token_ids_round_trip_through_packed_sequences(table):
    rng, window = random.Random(6), 128
    texts = [random_text(rng, rng.randint(1, 90)) for _ in range(400)]
    texts += [
        None,
        *EDGE_CASE_TEXTS,
        "a " * (window - 1),
        "a " * window,
        random_text(rng, 20_000),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3]), (3, texts[3])]
    pieces_df = tokens.tokenize_into_pieces(
        table(rows), tokens.resolve_tokenizer_path("word_bpe_49k.json"), 1, window
    )
    packed_df = packing.pack_pieces(pieces_df, window, shard_pieces=400)
    sequences_df = packing.assemble_sequences(packed_df, pad_id=7, window=window)
    sequences = {row.sequence_id: row for row in sequences_df.collect()}

    actual, spans = Counter(), defaultdict(list)
    for piece in packed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, tokens.ID_TYPE)
        piece_tokens = tuple(ids[piece.offset : piece.offset + piece.length])
        actual[piece.doc_id, piece.start, piece.doc_tokens, piece_tokens] += 1
        spans[piece.sequence_id].append((piece.offset, piece.length))
    reference_encode = reference_encoder("word_bpe_49k.json")
    encoded = [(doc_id, (*reference_encode(text), 1)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, len(ids), ids[start : start + window])
        for doc_id, ids in encoded
        for start in range(0, len(ids), window)
    )

    for sequence in sequences.values():
        offsets, lengths = zip(*sorted(spans[sequence.sequence_id]))
        assert [*offsets, sequence.n_tokens] == [0, *np.cumsum(lengths)]
        padding = np.frombuffer(sequence.ids, tokens.ID_TYPE)[sequence.n_tokens :]
        pad_length = (
            0 if sequence.n_tokens.bit_count() == 1 else window - sequence.n_tokens
        )
        assert list(padding) == [7] * pad_length and sequence.n_tokens <= window
    assert sum(len(ids) for _, ids in encoded) > 0.97 * window * len(sequences)


def test_empty_input(table):
    pieces_df = tokens.tokenize_into_pieces(
        table([]), tokens.resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    assert packing.pack_pieces(pieces_df).collect() == []
