"""Embedding links against all cosines in double precision."""

import numpy as np

from panelprep.llm import embeddings


def test_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + rng.normal(scale=0.12, size=(30, 16)), base[:20] + rng.normal(scale=0.3, size=(20, 16)), base[:5]])
    vectors = vectors.astype(np.float32).astype(float)
    labels = [int(i % 60 % 3) if i != 4 else None for i in range(len(vectors))]
    rows = [(i, vector.tolist(), label) for i, (vector, label) in enumerate(zip(vectors, labels))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16]
    rows += [(1000 + i, vector, 0) for i, vector in enumerate(odd)]
    found = {r.vec_id: r for r in embeddings.embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & np.array([[a == b and a is not None for b in labels] for a in labels])
    np.fill_diagonal(linked, False)
    component = np.arange(len(vectors))
    for _ in range(20):
        component = np.minimum(component, np.where(linked, component[None], 10**6).min(1))
    assert [found[i].n_links for i in range(len(vectors))] == linked.sum(1).tolist()
    assert [found[i].component_id for i in range(len(vectors))] == component.tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_empty_table(spark):
    assert embeddings.embedding_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
