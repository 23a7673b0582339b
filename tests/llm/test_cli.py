"""Tests for the corpus operator CLI. All texts and chat turns are synthetic."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from pointrail.llm.byte_bpe import decode_ids
from pointrail.llm.cli import main
from pointrail.llm.queries import RANK_FILE, TOKENIZER_FILE
from pointrail.llm.token_store import read_token_store
from pointrail.llm.tokenizing import ID_TYPE, vocabulary_path
from pointrail.llm.transducer import read_ranks
from tests.llm.corpora import replace_random_words, generate_text
from tests.support import rows, write_parquet

TEXTS = {1: "Released under the MIT License.", 2: generate_text("unseen", 5)}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command on a table and returns its output directory."""

    def run_command(command, input_path, **options):
        options |= {"input": input_path, "output": tmp_path / command}
        main(
            [
                command,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in options.items()
                ),
            ]
        )
        return str(tmp_path / command)

    return run_command


def write_documents(path, texts) -> str:
    records = [(doc_id, text, "example") for doc_id, text in texts.items()]
    write_parquet(path, records, "doc_id long, text string, site string")
    return str(path)


def test_cleaning_commands_can_be_chained(spark, run, tmp_path):
    passage = generate_text("passage", 60)
    texts = {i: f"{generate_text(i, 40)}\nA footer line" for i in range(8)}
    texts |= {11: generate_text("copied", 30), 12: generate_text("copied", 30)}
    texts |= {
        13: generate_text("near", 200),
        14: replace_random_words(generate_text("near", 200), 0, 2),
    }
    texts |= {
        15: f"{generate_text(15, 90)} {passage}",
        16: f"{passage} {generate_text(16, 90)}",
    }
    docs_path = run(
        "filter-lines", write_documents(tmp_path / "raw", texts), host="site"
    )
    for command in ("drop-copies", "drop-near-copies", "cut-passages"):
        docs_path = run(command, docs_path)
    expected = {i: generate_text(i, 40) for i in range(8)} | {
        i: texts[i] for i in (12, 13, 15)
    }
    expected[16] = generate_text(16, 90)
    assert rows(spark.read.parquet(docs_path)) == [
        (*pair, "example") for pair in expected.items()
    ]


def test_score_and_scan_licenses_commands(spark, run, tmp_path):
    docs_path = write_documents(tmp_path / "raw", TEXTS)
    train_path = write_documents(tmp_path / "train", {1: TEXTS[1]})
    scores_df = spark.read.parquet(run("score", docs_path, train=train_path))
    assert rows(scores_df, "doc_id", "n_tokens", "n_known") == [(1, 6, 6), (2, 6, 1)]
    licenses_df = spark.read.parquet(run("scan-licenses", docs_path))
    assert rows(licenses_df, "doc_id", "labels") == [(1, "mit"), (2, "")]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("scan-licenses", docs_path)


def test_token_ids_round_trip(spark, run, library_ids, tmp_path):
    docs_path = write_documents(tmp_path / "raw", TEXTS)
    ranks_path = vocabulary_path(RANK_FILE)
    encoded_df = spark.read.parquet(run("encode", docs_path, ranks=ranks_path))
    assert (
        dict(rows(decode_ids(encoded_df, read_ranks(ranks_path)), "doc_id", "text"))
        == TEXTS
    )

    options = {"tokenizer": vocabulary_path(TOKENIZER_FILE), "end_id": 7}
    expected_ids = [[*library_ids(text), 7] for text in TEXTS.values()]
    stored_rows = rows(
        read_token_store(spark, run("store-tokens", docs_path, **options)),
        "doc_id",
        "ids",
    )
    assert [
        np.frombuffer(id_bytes, ID_TYPE).tolist() for _, id_bytes in stored_rows
    ] == expected_ids
    packed_rows = rows(
        spark.read.parquet(run("pack", docs_path, capacity=8, **options)),
        "n_tokens",
        "ids",
    )
    unpadded_ids = [
        np.frombuffer(padded, ID_TYPE)[:n_tokens] for n_tokens, padded in packed_rows
    ]
    assert max(map(len, unpadded_ids)) == 8 and sorted(
        np.concatenate(unpadded_ids)
    ) == sorted(np.concatenate(expected_ids))


def test_chats_are_formatted(spark, run, tmp_path):
    turns = [(1, 0, "user", "Hello"), (1, 1, "assistant", "Hi")]
    write_parquet(
        tmp_path / "raw", turns, "conv_id long, turn long, role string, text string"
    )
    formatted_df = spark.read.parquet(run("format-chats", tmp_path / "raw"))
    assert rows(formatted_df.selectExpr("inline(segments)").filter("loss"), "text") == [
        ("Hi",)
    ]
