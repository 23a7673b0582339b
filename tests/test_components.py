"""Tests for connected components and the cleanup of their scratch tables."""

from itertools import pairwise
from pathlib import Path

from pointrail.plans.components import connected_components
from pointrail.plans.literals import create_local_df
from pointrail.plans.workspace import scratch, get_checkpoint_dir
from tests.support import rows


def test_connected_components_of_long_path_star_and_self_loop(spark):
    path = [n * 37 % 101 for n in range(101)]
    edges = [*pairwise(path), *((300, n) for n in range(200, 300)), (500, 500)]
    with scratch(spark, "components") as store:
        components = rows(
            connected_components(create_local_df(spark, edges, "a long, b long"), store)
        )
        assert list(Path(get_checkpoint_dir(spark)).glob("components-*"))
    assert components == [(n, 0) for n in range(1, 101)] + [
        (n, 200) for n in range(201, 301)
    ]
    assert not list(Path(get_checkpoint_dir(spark)).glob("components-*"))
