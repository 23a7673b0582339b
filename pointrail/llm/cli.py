"""Run one corpus operator on a Parquet table and write the result to a new directory.

The cleaning commands preserve their input columns, so they can be chained into a
pipeline.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from pointrail.llm.byte_bpe import encode_texts
from pointrail.llm.chat import format_conversations
from pointrail.llm.exact_dedup import drop_exact_duplicates
from pointrail.llm.license_scan import scan_licenses
from pointrail.llm.line_frequency import filter_documents
from pointrail.llm.lm_scoring import score_documents, train_language_model
from pointrail.llm.near_dedup import drop_near_copies
from pointrail.llm.packing import assemble_sequences, pack_documents
from pointrail.llm.suffix_dedup import remove_repeated_passages
from pointrail.llm.token_store import write_token_store
from pointrail.llm.tokenizing import LibraryEncoder
from pointrail.llm.transducer import read_ranks
from pointrail.session import build_session


def _filter_lines(docs: DataFrame, output: str, host: str) -> None:
    """Remove per-host boilerplate lines and short, repetitive or boilerplate-heavy documents."""
    filter_documents(docs, host=host).write.parquet(output)


def _drop_exact_duplicates(docs: DataFrame, output: str) -> None:
    """Drop exact duplicates, keeping the document with the largest id in each group."""
    drop_exact_duplicates(docs).write.parquet(output)


def _drop_near_duplicates(docs: DataFrame, output: str) -> None:
    """Drop near-duplicates, keeping the document with the smallest id in each group."""
    drop_near_copies(docs).write.parquet(output)


def _remove_passages(docs: DataFrame, output: str) -> None:
    """Remove repeated passages of 50 words or more, keeping the first occurrence."""
    remove_repeated_passages(docs).write.parquet(output)


def _score(docs: DataFrame, output: str, train: str) -> None:
    """Compute each document's log probability under a language model fit to a training corpus."""
    model = train_language_model(docs.sparkSession.read.parquet(train))
    score_documents(docs, model).write.parquet(output)


def _scan_licenses(docs: DataFrame, output: str) -> None:
    """List the licences declared in each document."""
    scan_licenses(docs).write.parquet(output)


def _encode(docs: DataFrame, output: str, ranks: str) -> None:
    """Encode each text as byte-level BPE token ids."""
    encode_texts(docs, read_ranks(ranks)).write.parquet(output)


def _store_tokens(docs: DataFrame, output: str, tokenizer: str, end_id: int) -> None:
    """Write the corpus as entropy-coded token ids."""
    write_token_store(docs, output, LibraryEncoder(tokenizer), end_id)


def _pack(
    docs: DataFrame, output: str, tokenizer: str, end_id: int, capacity: int
) -> None:
    """Pack documents into training sequences, padded with the end-of-document token id."""
    chunks = pack_documents(docs, LibraryEncoder(tokenizer), end_id, capacity)
    assemble_sequences(chunks, end_id, capacity).write.parquet(output)


def _format_chats(turns: DataFrame, output: str) -> None:
    """Validate conversation turns and write them as segments with loss flags."""
    format_conversations(turns).write.parquet(output)


COMMANDS: dict[str, Callable[..., None]] = {
    "filter-lines": _filter_lines,
    "drop-copies": _drop_exact_duplicates,
    "drop-near-copies": _drop_near_duplicates,
    "cut-passages": _remove_passages,
    "score": _score,
    "scan-licenses": _scan_licenses,
    "encode": _encode,
    "store-tokens": _store_tokens,
    "pack": _pack,
    "format-chats": _format_chats,
}

# Each command's options are derived from the parameter names of its handler.
_OPTIONS = {
    "output": {"required": True, "help": "new folder for the result"},
    "host": {
        "default": "source",
        "help": "column with the host (default: %(default)s)",
    },
    "train": {"required": True, "help": "Parquet table of the documents to learn from"},
    "ranks": {"required": True, "help": "file of BPE ranks in tiktoken's format"},
    "tokenizer": {"required": True, "help": "JSON file of the tokenizers library"},
    "end_id": {"required": True, "type": int, "help": "id that ends each document"},
    "capacity": {
        "type": int,
        "default": 1_024,
        "help": "ids per sequence (default: %(default)s)",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the command."""
    options = vars(_build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session()
    handler = COMMANDS[options.pop("command")]
    input_df = spark.read.parquet(options.pop("input"))
    handler(input_df, **options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m pointrail.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command", dest="command")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--input", required=True, help="Parquet table to read")
        for option in list(inspect.signature(handler).parameters)[1:]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **_OPTIONS[option])
    return parser
