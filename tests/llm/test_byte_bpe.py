import random

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from pointrail.llm.byte_bpe import (
    Decoder,
    TransducerEncoder,
    decode_ids,
    encode_and_decode,
    encode_texts,
)
from pointrail.llm.queries import RANK_FILE
from pointrail.llm.tokenizing import SPLIT_PATTERN, vocabulary_path
from pointrail.llm.transducer import Transducer, merge_parts, read_ranks
from pointrail.llm.utf8_stream import Utf8Stream
from pointrail.plans.literals import create_local_df
from tests.llm.corpora import TOKENIZER_EDGE_CASES, create_documents_df
from tests.llm.test_tokenizing import encoded, generate_random_strings
from tests.support import rows


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(vocabulary_path(RANK_FILE))


@pytest.fixture(scope="module")
def tiktoken_ids(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_ids_match_tiktoken_and_round_trip(corpus, ranks, tiktoken_ids):
    docs_df, _ = corpus
    expected = [
        (i, tiktoken_ids(text), text or "")
        for i, text in rows(docs_df, "doc_id", "text")
    ]
    assert rows(encode_and_decode(docs_df, ranks)) == rows(expected)


def test_encoder_matches_tiktoken_on_random_texts_and_tokens(ranks, tiktoken_ids):
    rng = random.Random(0)
    tokens = [token.decode(errors="ignore") for token in ranks]
    concatenated = [
        "".join(token.strip() for token in rng.sample(tokens, 6)) for _ in range(3_000)
    ]
    texts = [*generate_random_strings(0, 3_000), *concatenated, *tokens[::7]]
    assert encoded(TransducerEncoder(ranks), texts) == list(map(tiktoken_ids, texts))


@pytest.mark.parametrize("seed", range(30))
def test_transducer_matches_bpe_on_random_merges_with_state_eviction(seed):
    rng = random.Random(seed)
    merged_tokens = {
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))): None for _ in range(40)
    }
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([b]) for b in range(256)), *merged_tokens]
        )
    }
    transducer = Transducer(ranks, max_transitions=50)
    for _ in range(100):
        piece = bytes(rng.choices(b"abc", k=rng.randint(1, 30)))
        expected_tokens = [piece] if piece in ranks else merge_parts(ranks, piece)
        assert transducer.encode(piece) == [ranks[token] for token in expected_tokens]
        assert transducer.n_transitions <= 50


def test_lookahead_and_states_do_not_grow_with_input_length(ranks):
    transducer = Transducer(ranks)
    for pattern in (b"a", b"ha", b" ", b".", "日本".encode()):
        transducer.encode(pattern * 20_000)
    assert transducer.lookahead < 100 and transducer.n_transitions < 500


@given(
    st.lists(st.binary(max_size=3) | st.text(max_size=2).map(str.encode)),
    st.integers(1, 5),
)
def test_utf8_stream_matches_one_shot_decoding(fragments, chunk_size):
    data, stream = b"".join(fragments), Utf8Stream()
    decoded_chunks = [
        stream.feed(data[start : start + chunk_size])
        for start in range(0, len(data), chunk_size)
    ]
    assert "".join(decoded_chunks) + stream.close() == data.decode("utf-8", "replace")


def test_decoder_emits_character_on_its_last_byte(ranks):
    id_chunks = [[ranks[bytes([byte])]] for byte in "a🙂é".encode()]
    assert list(Decoder(ranks).stream(id_chunks[:-1])) == [
        "a",
        "",
        "",
        "",
        "🙂",
        "",
        "�",
    ]


def test_separate_encode_and_decode_operators_round_trip(spark, ranks):
    texts = dict(enumerate(TOKENIZER_EDGE_CASES))
    decoded_df = decode_ids(
        encode_texts(create_documents_df(spark, texts), ranks), ranks
    )
    assert dict(rows(decoded_df, "doc_id", "text")) == texts


def test_decode_handles_null_and_unknown_ids(spark, ranks):
    input_rows = [(1, None), (2, []), (None, [ranks[b"a"], None, -4, 999_999])]
    decoded_df = decode_ids(
        create_local_df(spark, input_rows, "doc_id long, ids array<int>"), ranks
    )
    assert dict(rows(decoded_df, "doc_id", "text")) == {
        1: "",
        2: "",
        None: "a" + "�" * 3,
    }
