import numpy as np
import pyarrow as pa
import pytest

from pointrail.llm.shard_lookup import sharded_lookup
from tests.support import rows


@pytest.mark.parametrize("n_known", [0, 1, 500])
def test_sharded_lookup_matches_inner_join(spark, tiny_batches, n_known):
    lookup_table = spark.range(n_known).selectExpr(
        "2 * id - 100 AS key", "id", "id / 4 AS weight"
    )
    probes = spark.range(-60, 60).selectExpr(
        "id AS owner", "array(id, id, 7 * id, -100) AS keys"
    )

    def build_requests(batches):
        for batch in batches:
            yield batch["keys"].flatten().to_numpy(), np.repeat(batch["owner"], 4)[
                :, None
            ]

    def build_result_table(*columns):
        return pa.table(list(columns), ["owner", "id", "weight"])

    actual = sharded_lookup(
        probes,
        build_requests,
        lookup_table,
        build_result_table,
        "owner long, id long, weight double",
    )
    expected = probes.selectExpr("owner", "explode(keys) AS key").join(
        lookup_table, "key"
    )
    assert rows(actual) == rows(expected, "owner", "id", "weight")
