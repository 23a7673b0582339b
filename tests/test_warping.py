"""Property tests for the NumPy dynamic time warping (DTW) and normalization kernels."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pointrail.functions.shapes import normalize
from pointrail.functions.warping import (
    compute_alignments,
    pair_distances,
    template_distances,
)
from tests import brute_force as brute

COORDINATE = st.integers(-300, 300)
PATH = st.lists(
    st.builds(complex, COORDINATE, COORDINATE), min_size=1, max_size=80
).map(np.array)
PAIRS = st.lists(st.tuples(PATH, PATH), min_size=1, max_size=6)
quick_settings = settings(
    max_examples=60, deadline=None, database=None, derandomize=True
)


def reference_dtw_distance(left, right):
    return brute.distance_matrix(
        *([p.view(float).reshape(-1, 2)] for p in (left, right))
    ).item()


def test_dtw_distance_sums_unsquared_euclidean_distances():
    assert pair_distances([np.array([0, 3 + 4j, 6 + 8j])], [np.array([0, 6 + 8j])]) == [
        5
    ]


@quick_settings
@given(PAIRS)
def test_distances_are_exact_symmetric_and_zero_for_identical_paths(pairs):
    left_paths, right_paths = zip(*pairs)
    distances = pair_distances(left_paths, right_paths)
    assert distances == pytest.approx([reference_dtw_distance(*pair) for pair in pairs])
    assert (pair_distances(right_paths, left_paths) == distances).all()
    assert not pair_distances(left_paths, left_paths).any()


@quick_settings
@given(PAIRS)
def test_alignments_are_monotonic_and_cost_equals_dtw_distance(pairs):
    for (left, right), (i, j) in zip(pairs, compute_alignments(*zip(*pairs))):
        assert (i[0], j[0], i[-1], j[-1]) == (0, 0, len(left) - 1, len(right) - 1)
        assert set(zip(np.diff(i), np.diff(j))) <= {(0, 1), (1, 0), (1, 1)}
        assert np.abs(left[i] - right[j]).sum() == pytest.approx(
            reference_dtw_distance(left, right)
        )


@pytest.mark.parametrize("template_size", [1, 12, 50, 100])
def test_early_abandoning_preserves_distances_within_limit(template_size):
    rng = np.random.default_rng(0)
    paths = normalize(rng.normal(size=(50, 6_000)).view(complex).cumsum(axis=0))
    template = normalize(rng.normal(size=2 * template_size).view(complex).cumsum())
    exact = template_distances(paths, template)
    for limit in (exact, np.quantile(exact, 0.02), rng.permutation(exact) / 2):
        limited = template_distances(paths, template, limit)
        assert ((limited == exact) | (np.isinf(limited) & (exact > limit))).all()


@quick_settings
@given(PATH, st.builds(complex, COORDINATE, COORDINATE), st.integers(1, 9))
def test_normalize_is_translation_and_scale_invariant(path, offset, scale):
    normalized = normalize(path)
    assert (normalize(path + offset) == normalized).all()
    assert normalize(path * scale) == pytest.approx(normalized)
    expected = brute.normalize(path.view(float).reshape(-1, 2))
    assert normalized.view(float) == pytest.approx(expected.ravel())
