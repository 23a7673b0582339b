import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from pointrail.llm.batches import align_batches_to_keys
from pointrail.llm.words import LOWER_CASE, Words, mix64, window_hashes, window_minima
from tests.llm.corpora import lower, split_words


def is_one_to_one(values, hashes) -> bool:
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@given(st.lists(st.none() | st.text("aAb\x00é \n\x0b\x1c", max_size=60)))
def test_words_map_one_to_one_to_hashes(texts):
    words = Words(pa.array(["left out", *texts], pa.string())[1:], LOWER_CASE)
    expected = [split_words(lower(text)) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert is_one_to_one(
        [word for doc_words in expected for word in doc_words], words.hashes.tolist()
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    variants = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * n for n in range(1, 42)
    ]
    assert is_one_to_one(variants, Words(pa.array(variants)).hashes.tolist())


@given(st.lists(st.integers(1, 3), max_size=80), st.integers(1, 33))
def test_sliding_windows(values, window_size):
    windows = [
        tuple(values[i : i + window_size]) for i in range(len(values) - window_size + 1)
    ]
    array = np.array(values, np.int64)
    assert window_minima(array, window_size).tolist() == list(map(min, windows))
    assert is_one_to_one(windows, window_hashes(mix64(array), window_size).tolist())


def test_rows_with_same_key_stay_in_one_batch():
    batches = pa.table({"key": [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]}).to_batches(2)
    keys_by_batch = [
        batch["key"].to_pylist() for batch in align_batches_to_keys(batches, "key")
    ]
    assert keys_by_batch == [[1, 1], [2, 2, 2, 2, 2], [3], [4, 4]]
