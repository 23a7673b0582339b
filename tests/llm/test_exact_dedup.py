import hashlib
import re
from collections import defaultdict

import duckdb
from pyspark.sql.functions import length

from pointrail.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from pointrail.llm.queries import exact_copies
from pointrail.sources.inputs import table_path
from tests.llm.corpora import collect_by_doc_id, create_documents_df, generate_text
from tests.support import assert_rows, assert_same_table, rows


def brute_force_exact_dedup(texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in texts.items():
        ids_by_text[text or ""].append(doc_id)
    return [
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def test_duplicate_groups_match_brute_force(corpus):
    docs_df, texts = corpus
    assert_rows(find_exact_duplicates(docs_df), brute_force_exact_dedup(texts))


def test_report_matches_sql_and_uses_no_python_udfs(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(table_path(data_dir, "documents")).create_view("documents")
    result_df = exact_copies(spark, data_dir)
    assert_same_table(result_df, connection.sql(EXACT_DUPLICATES_SQL))
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().toString()
    )


def test_deduplicates_across_partitions(spark, tiny_batches):
    texts = {i: generate_text(i if i % 3 else "hot", 8) for i in range(600)}
    docs_df = create_documents_df(spark, texts, partitions=12)
    assert_rows(find_exact_duplicates(docs_df, salts=5), brute_force_exact_dedup(texts))
    assert set(collect_by_doc_id(drop_exact_duplicates(docs_df, salts=5))) == {
        i for i in texts if i % 3
    } | {597}


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    texts = dict(enumerate(["ab", "cd", "ab", "Ab", "cd", "xyz", None, ""]))
    result_df = find_exact_duplicates(create_documents_df(spark, texts), digest=length)
    assert rows(result_df.drop("digest")) == sorted(
        row[:4] for row in brute_force_exact_dedup(texts)
    )
