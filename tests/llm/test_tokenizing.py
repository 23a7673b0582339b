import random
from itertools import pairwise

import pyarrow as pa
from tokenizers import Tokenizer

from pointrail.llm import tokenizing
from pointrail.llm.tokenizing import LibraryEncoder, vocabulary_path
from tests.llm.corpora import TOKENIZER_EDGE_CASES

ALPHABET = [*"ast1 .'\n\té日 　\x85\x1c🙂", " ", " ", "'ll", "\r\n", " the"]


def generate_random_strings(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(ALPHABET, k=rng.randrange(25))) for _ in range(count)]


def encoded(encoder, texts, end_id=None):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_segmented_encoding_matches_full_text_encoding(encoder, library_ids):
    for texts in (
        [],
        [None, ""],
        TOKENIZER_EDGE_CASES,
        generate_random_strings(0, 5_000),
        generate_random_strings(1, 5_000),
    ):
        assert encoded(encoder, texts, 2) == [[*library_ids(text), 2] for text in texts]


def test_cache_eviction_does_not_change_token_ids(encoder, library_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2_000)
    for seed in range(10):
        texts = generate_random_strings(seed, 100)
        assert encoded(encoder, texts) == list(map(library_ids, texts))


def test_falls_back_to_full_text_when_tokenizer_does_not_support_splitting():
    path = vocabulary_path("word_bpe_49k.json")
    encoder = LibraryEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    texts = ["", *generate_random_strings(0, 200)]
    assert not encoder.can_cut
    assert encoded(encoder, texts) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
