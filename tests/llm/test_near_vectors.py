"""Vector groups against all cosines."""

import numpy as np

from shelfwise.llm import near_vectors
from shelfwise.llm.near_vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, cosine string"


def test_groups_match_all_cosines(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = np.concatenate([c + rng.normal(size=(n, 16)) * 0.22 for c, n in zip(centres, rng.integers(1, 25, 60))]).astype(np.float32)
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 300, 0)])  # one vector many times
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    component = np.arange(len(near))
    while (least := np.minimum(component, np.where(near, component, len(near)).min(1)))is not None and (least != component).any():
        component = least
    odd = [(10_000, None, "x"), (10_001, [0.0] * 16, "x"), (10_002, [float("nan")] * 16, "x"), (10_003, [None] * 16, None), (10_004, [], "x")]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)] + odd
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(found) == len(rows)
    right = [found[k].n_links == near[k].sum() and found[k].component_id == component[k] for k in range(len(near))]
    assert np.mean(right) >= 0.97
    assert all(found[k].n_links == 0 and found[k].component_id == k and found[k].kept for k in range(10_000, 10_005))
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rare_pairs_are_found_in_large_tables(spark, monkeypatch):
    """Small blocks need as many planes for this table as the usual ones for a much larger one."""
    monkeypatch.setattr(near_vectors, "BLOCK", 32)
    rng = np.random.default_rng(4)
    vectors, aside = rng.normal(size=(6_000, 64)), rng.normal(size=(200, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    aside -= (aside * vectors[:200]).sum(1, keepdims=True) * vectors[:200]
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    partners = 0.905 * vectors[:200] + (1 - 0.905 ** 2) ** 0.5 * aside
    copies = np.repeat(vectors[-1:], 300, 0) + rng.normal(size=(300, 64)) * 0.01  # one group with most of the links
    rows = [(k, v.tolist(), "x") for k, v in enumerate(np.concatenate([vectors, partners, copies]))]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    assert len(found) == len(rows)
    recall = np.mean([found[6_000 + k].component_id == k for k in range(200)])
    assert recall >= 0.95, recall
    assert all(r.n_links <= 1 for k, r in found.items() if k < 5_999)
