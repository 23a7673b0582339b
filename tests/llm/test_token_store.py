import numpy as np
import pyarrow.parquet as pq
import pytest

from pointrail.llm.rans import (
    BLOCK_IDS,
    PRECISION,
    RansCoder,
    CorruptBlockError,
    scaled_frequencies,
)
from pointrail.llm.token_store import read_token_store, write_token_store
from tests.llm.corpora import collect_by_doc_id, create_documents_df, generate_text


def generate_skewed_ids(count):
    return (np.random.default_rng(count).zipf(1.3, count) % 70_000).astype("<u4")


def build_coder(ids):
    return RansCoder(scaled_frequencies(np.bincount(ids)))


@pytest.mark.parametrize(
    "count", [1, 31, 32, 33, BLOCK_IDS, BLOCK_IDS + 1, 5 * BLOCK_IDS - 7]
)
def test_blocks_decode_independently_and_in_any_order(count):
    ids = generate_skewed_ids(count)
    coder = build_coder(ids)
    blocks = coder.encode(ids)
    ids_by_block = np.split(ids, range(BLOCK_IDS, count, BLOCK_IDS))
    assert np.array_equal(coder.decode(blocks), ids)
    assert np.array_equal(coder.decode(blocks[-1:]), ids_by_block[-1])
    assert np.array_equal(
        coder.decode(blocks[::-1]), np.concatenate(ids_by_block[::-1])
    )


def test_single_symbol_input_emits_no_code_words():
    ids = np.full(1_000, 7)
    (block,) = build_coder(ids).encode(ids)
    assert block.words == b"" and np.array_equal(build_coder(ids).decode([block]), ids)


def test_encoded_size_is_close_to_entropy():
    ids = generate_skewed_ids(20 * BLOCK_IDS)
    counts = np.bincount(ids)
    entropy = -np.log2(counts[ids] / len(ids)).sum()
    encoded_bits = 8 * sum(
        len(block.words) + len(block.states) for block in build_coder(ids).encode(ids)
    )
    assert scaled_frequencies(counts).sum() == 2**PRECISION
    assert entropy < encoded_bits < 1.03 * entropy


@pytest.mark.parametrize("field", ["words", "states"])
def test_decode_detects_corrupt_block(field):
    ids = generate_skewed_ids(3_000)
    (block,) = build_coder(ids).encode(ids)
    # Flip one bit to simulate corruption.
    corrupted = bytearray(getattr(block, field))
    corrupted[40] ^= 1
    with pytest.raises(CorruptBlockError):
        build_coder(ids).decode([block._replace(**{field: bytes(corrupted)})])


def test_encode_rejects_zero_frequency_id():
    with pytest.raises(ValueError, match="no frequency"):
        build_coder(np.array([1, 3])).encode(np.array([2]))


def test_store_round_trips_token_ids(spark, corpus, encoder, library_ids, tmp_path):
    docs, texts = corpus
    write_token_store(docs, str(tmp_path), encoder, end_id=2, frame_ids=40_000)
    actual = collect_by_doc_id(read_token_store(spark, str(tmp_path)))
    offset = 0
    assert set(actual) == set(texts)
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*library_ids(text), 2], "<u4")
        assert tuple(actual[doc_id].values()) == (
            doc_id,
            offset,
            len(ids),
            ids.tobytes(),
        )
        offset += len(ids)
    files = sorted((tmp_path / "frames").glob("*.parquet"))
    frames = [
        ids for file in files for ids in pq.read_table(file)["doc_ids"].to_pylist()
    ]
    assert [doc_id for frame in frames for doc_id in frame] == sorted(texts)


def test_reads_doc_id_range(spark, encoder, tmp_path):
    docs = create_documents_df(spark, {i: generate_text(i, 20) for i in range(60)})
    write_token_store(docs, str(tmp_path), encoder, end_id=70_000, frame_ids=200)
    all_rows = collect_by_doc_id(read_token_store(spark, str(tmp_path)))
    range_rows = collect_by_doc_id(read_token_store(spark, str(tmp_path), (17, 30)))
    assert range_rows == {i: all_rows[i] for i in range(17, 31)}
    assert range_rows[17]["ids"].endswith((70_000).to_bytes(4, "little"))
