"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from pointrail.plans.literals import create_local_df
from pointrail.sources.inputs import table_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"kept digest salt _salt _found _FOUND_ key host line count stream ids start spans".split(),
    *"n_words score component_id removed_lines signature keep_id".split(),
    "odd.name",
]

TOKENIZER_EDGE_CASES = [
    "It's 12,345.6 o'clock, isn't it?  We'll   see\n\n\tNext line. ",
    " leading and trailing ",
    "a  b 　c  d\x85 e\x1c f\x0b\x0cg\r\nh \x00 i",
    "Ünï çödé 日本語のテキスト 🙂🙃 ไทย é ﻿ �",
    "<|endoftext|> stays text </s>",
    "'s 'S ''t '''ll x'd!'re",
    "a" * 300 + " " * 70 + "\n" * 40 + "=" * 200 + "0" * 90,
    " ",
    "\n",
]

_SYLLABLES = "ba be ko ku li lo mä mi nu ra Re so ta Ti vé zu".split()


def generate_text(seed, n_words: int) -> str:
    """Generate random words. Texts from different seeds share almost no word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 6))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.getrandbits(30)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()


def create_documents_df(spark, texts, sources=None, partitions: int = 3):
    """Create a documents DataFrame from an id-to-text dict or from (id, text) pairs."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [
        (i, t, None, (sources or {}).get(i), t and len(t) or None) for i, t in pairs
    ]
    return create_local_df(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def load_document_column(data_dir: str, column: str = "text") -> dict:
    """Load one column of the documents table in ``data_dir``, keyed by document id."""
    table = pq.read_table(table_path(data_dir, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))


def collect_by_doc_id(df) -> dict:
    """Collect rows keyed by document id, asserting that there is one row per document."""
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


# Expected result of deduplicating EDGE_CASE_ROWS to one text per id.
EDGE_CASE_TEXTS = {
    -(2**63): generate_text("lowest", 70),
    -5: None,
    0: "",
    1: " \n\t ",
    2: "One",
    3: "one",
    4: generate_text("repeated row", 60),
    5: "zz " + generate_text("greater", 60),
    6: "\n".join(generate_text(f"long {line}", 300) for line in range(600)),
    7: "x" * 20_000,
    8: "again " * 400,
    9: None,
    10: generate_text("lowest", 70),
    2**63 - 1: generate_text("highest", 20) + "\n" + generate_text("lowest", 70),
    **{100 + index: text for index, text in enumerate(TOKENIZER_EDGE_CASES)},
}
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (4, EDGE_CASE_TEXTS[4]),
    (4, EDGE_CASE_TEXTS[4]),
    (5, "aa " + generate_text("lesser", 80)),
    (5, None),
    (None, generate_text("no id", 60)),
    (None, None),
]


def create_edge_case_documents_df(spark):
    """Create a documents DataFrame of edge cases.

    Covers nulls, empty and very long texts, duplicate rows and ids, and conflicting column names.
    """
    return create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )
