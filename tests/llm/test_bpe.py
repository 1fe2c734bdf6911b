"""Test that the BPE transducer matches tiktoken's token IDs and that decoding round-trips."""

import codecs
import hashlib
import random
import struct

import numpy as np
import pytest
import tiktoken

from bedledger.errors import SetupError
from bedledger.llm import bpe, queries
from bedledger.llm.bpe_automata import StreamDecoder, Transducer
from tests.comparing import assert_same_rows, collect_tuples
from tests.llm.corpus import create_documents_df

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(spark) -> bpe.Vocabulary:
    return bpe.Vocabulary.load(spark)


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    options = {
        "pat_str": PRETOKENIZE_PATTERN,
        "mergeable_ranks": vocabulary.ranks(),
        "special_tokens": {},
    }
    return tiktoken.Encoding("plain", **options).encode_ordinary


def test_sample_corpus_matches_tiktoken_and_round_trips(
    spark, sample_data, library_ids
):
    data_dir = str(sample_data / "sf0.001")
    expected = []
    for doc_id, text in collect_tuples(queries.read(spark, data_dir), "doc_id", "text"):
        token_ids = library_ids(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), text.encode()
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(queries.token_round_trip(spark, data_dir), expected)


def test_pretokenizer_edge_cases_match_tiktoken(spark, vocabulary, library_ids):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r'stlv1a.-=é٣\x1c\x85\xa0 😀中\x00",
        "'ll",
        "aaaa",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    encoded_df = bpe.encode(create_documents_df(spark, enumerate(texts)), vocabulary)
    actual = collect_tuples(bpe.decode(encoded_df, vocabulary), "token_ids", "decoded")
    assert actual == [(library_ids(text), text) for text in texts]


def test_handles_edge_case_rows(odd_docs, odd_rows, vocabulary, library_ids):
    encoded_df = bpe.encode(odd_docs, vocabulary)
    actual = collect_tuples(
        bpe.decode(encoded_df, vocabulary), "doc_id", "token_ids", "decoded"
    )
    assert encoded_df.columns == odd_docs.columns
    assert actual == [
        (doc_id, library_ids(text or ""), text or "") for doc_id, text, *_ in odd_rows
    ]


def test_invalid_token_sequences_decode_to_replacement_characters(spark, vocabulary):
    a_id = vocabulary.ranks()[b"a"]
    lead_byte_id = vocabulary.ranks()[b"\xc3"]
    sequences = [
        (None,),
        ([a_id, -5, None, 10**6],),
        ([lead_byte_id, a_id, lead_byte_id],),
    ]
    tokens_df = spark.createDataFrame(sequences, "token_ids array<int>").coalesce(1)
    actual = [
        text for (text,) in collect_tuples(bpe.decode(tokens_df, vocabulary), "decoded")
    ]
    assert actual == ["", "a���", "�a�"]


@pytest.mark.parametrize("seed", range(8))
def test_random_merges_match_tiktoken_with_state_eviction(seed):
    rng = random.Random(seed)
    ranks = dict(BYTE_VOCAB)
    tokens = [b"a", b"b", b"c"]
    while len(tokens) < 40:
        if (merged := rng.choice(tokens) + rng.choice(tokens)) not in ranks and len(
            merged
        ) < 8:
            ranks[merged] = len(ranks)
            tokens.append(merged)
    reference = tiktoken.Encoding(
        "small", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    pieces = ["".join(rng.choices("aabc", k=size)) for size in (*range(8, 300), 70_000)]
    token_ids, counts = Transducer(ranks, max_arcs=10).encode(
        [piece.encode() for piece in pieces]
    )
    actual = [
        piece_ids.tolist() for piece_ids in np.split(token_ids, np.cumsum(counts)[:-1])
    ]
    assert actual == [reference.encode_ordinary(piece) for piece in pieces]


def test_stream_decoder_emits_characters_incrementally():
    decoder = StreamDecoder(np.array(list(BYTE_VOCAB), object))
    assert [decoder.feed([byte]) for byte in "a😀é".encode()] == [
        "a",
        "",
        "",
        "",
        "😀",
        "",
        "é",
    ]
    rng = random.Random(0)
    for _ in range(500):
        data = bytes(
            rng.choices(b"a\x80\x9f\xa0\xbf\xc2\xe0\xed\xe2\xf0\xf4\xff", k=12)
        )
        decoded = "".join(decoder.feed([byte]) for byte in data) + decoder.finish()
        assert decoded == codecs.decode(data, errors="replace")


def test_rejects_vocabulary_with_missing_bytes(spark, tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(SetupError, match="every byte"):
        bpe.Vocabulary.load(spark, str(tmp_path / "ranks"))
