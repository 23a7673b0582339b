import random
from collections import Counter, defaultdict

import numpy as np

from pointrail.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
    pack_stream,
)
from pointrail.plans.literals import create_local_df
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import rows


def piece_of(size, doc_id=0):
    return Piece(doc_id, size, 0, bytes(4 * size))


def concat_contiguous_chunks(chunks, group_col, offset_col):
    """Concatenate the token IDs of each group, asserting that its chunks are contiguous."""
    ids_by_group = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert (
            chunk[offset_col] == len(ids_by_group[chunk[group_col]])
            and chunk["length"] > 0
        )
        ids_by_group[chunk[group_col]] += np.frombuffer(
            chunk["ids"], "<u4", chunk["length"]
        ).tolist()
    return ids_by_group


def test_every_placement_minimises_the_sum_of_squares():
    rng, packer, level_counts = random.Random(0), SumOfSquaresPacker(20), Counter()
    for size in rng.choices(range(1, 21), k=2_000):
        outcomes = {
            level: level_counts
            - Counter([level])
            + Counter({level + size: level + size < 20})
            for level in (0, *level_counts)
            if level + size <= 20
        }
        best_level = min(
            outcomes,
            key=lambda level: (sum(n * n for n in outcomes[level].values()), -level),
        )
        assert packer.best_level(size) == best_level
        assert (packer.place(piece_of(size)) is not None) == (best_level + size == 20)
        level_counts = outcomes[best_level]


def test_padding_is_under_one_percent_without_splitting():
    sizes = random.Random(0).choices(range(1, 80), k=5_000)
    sequences = list(pack_stream(map(piece_of, sizes, range(5_000)), 100, top_up=False))
    assert sorted(
        chunk.length for sequence in sequences for chunk in sequence
    ) == sorted(sizes)
    assert 100 * len(sequences) < 1.01 * sum(sizes)


def test_every_token_is_packed_exactly_once(corpus, encoder, library_ids):
    docs, texts = corpus
    chunks = (
        pack_documents(docs, encoder, end_id=0, stream_documents=300)
        .toArrow()
        .to_pylist()
    )
    expected = {doc_id: [*library_ids(text), 0] for doc_id, text in texts.items()}
    assert concat_contiguous_chunks(chunks, "doc_id", "start") == expected
    assert all(
        chunk["doc_tokens"] == len(expected[chunk["doc_id"]]) for chunk in chunks
    )
    lengths = list(
        map(len, concat_contiguous_chunks(chunks, "sequence_id", "offset").values())
    )
    assert max(lengths, default=0) <= 1_024
    assert sum(length < 1_024 for length in lengths) <= len(texts) // 300 + 1


def test_packing_is_independent_of_partitioning(spark, encoder, tiny_batches):
    texts = {i: generate_text(i, i % 23) for i in range(200)}
    single_partition, multi_partition = (
        pack_documents(
            create_documents_df(spark, texts, partitions=n),
            encoder,
            0,
            64,
            stream_documents=15,
        )
        for n in (1, 7)
    )
    assert rows(single_partition) == rows(multi_partition)


def test_power_of_two_lengths_are_not_padded(spark):
    sequences = [(n, 0, n, bytes(4 * n)) for n in (1, 3, 512, 513, 1_024)]
    chunks = create_local_df(
        spark, sequences, "sequence_id long, offset long, length long, ids binary"
    )
    padded_lengths = {
        row.n_tokens: len(row.ids) // 4
        for row in assemble_sequences(chunks, 9).collect()
    }
    assert padded_lengths == {1: 1, 3: 1_024, 512: 512, 513: 1_024, 1_024: 1_024}


def test_sequences_are_assembled_and_padded(spark, encoder):
    docs = create_documents_df(spark, {i: generate_text(i, i) for i in range(20)})
    chunks = pack_documents(docs, encoder, 0, capacity=50, top_up=False)
    expected = concat_contiguous_chunks(
        chunks.toArrow().to_pylist(), "sequence_id", "offset"
    )
    sequences = assemble_sequences(chunks, pad_id=9, capacity=50).collect()
    assert len(sequences) == len(expected)
    for row in sequences:
        ids = expected[row.sequence_id]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids + [9] * (50 - len(ids))
        assert (row.n_tokens, row.offsets[0]) == (len(ids), 0)
