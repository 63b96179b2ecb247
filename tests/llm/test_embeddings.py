"""Vector links and components against all pairwise cosines."""

import numpy as np
import pytest

from clickstar.llm.embeddings import near_vectors, table_plan


def made(seed=0, groups=30, size=12, dims=24):
    rng = np.random.default_rng(seed)
    rows = [v + rng.normal(size=dims) * 0.2 for v in rng.normal(size=(groups, dims)) for _ in range(size)]
    return [list(map(float, v)) for v in rows] + [[0.5] * dims] * 25 + [[1.0] * dims] * 3


@pytest.mark.parametrize("block", [2048, 7])
def test_links_and_components(spark, block):
    data = made()
    odd = [None, [], [0.0] * 24, [1.0, None] + [0.0] * 22, [float("nan")] * 24, [float("inf")] * 24, [1.0, 2.0], [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(data + odd)], "vec_id int, embedding array<double>, n_links int")
    got = {r["vec_id"]: tuple(r)[1:] for r in near_vectors(spark, frame, recall=0.9999999, block=block).collect()}
    x = np.array(data)
    close = (x @ x.T) / np.sqrt((x * x).sum(1)[:, None] * (x * x).sum(1)) >= 0.95
    np.fill_diagonal(close, False)
    root = np.arange(len(x))
    while True:
        low = np.minimum(root, np.where(close, root, len(x)).min(axis=1))
        if (low == root).all():
            break
        root = low
    n = len(data)
    want = {i: (int(close[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(n)}
    want |= {n + i: (0, n + i, True) for i in range(6)} | {n + 6: (1, n + 6, True), n + 7: (1, n + 6, False)}
    assert got == want


def test_repeated_ids_and_rows_without_one(spark):
    a, near_a, b, near_b, c = [1.0, 0.0, 0.0], [1.0, 0.1, 0.0], [0.0, 1.0, 0.0], [0.0, 1.0, 0.1], [0.0, 0.0, 1.0]
    rows = [(7, a), (7, b), (8, near_a), (9, near_b), (5, near_b), (None, a), (None, c), (None, None)]
    frame = spark.createDataFrame(rows, "vec_id int, embedding array<double>")
    got = sorted(map(tuple, near_vectors(spark, frame, recall=0.9999999).collect()), key=str)
    want = [(7, 2, 7, True), (7, 2, 5, False), (8, 2, 7, False), (9, 2, 5, False), (5, 2, 5, True), (None, 2, 7, None),
            (None, 0, None, None), (None, 0, None, None)]
    assert got == sorted(want, key=str)


def test_recall_of_links_close_to_the_threshold(spark):
    pairs, dims, rng = 4000, 64, np.random.default_rng(4)
    x = rng.normal(size=(pairs, dims))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    y = rng.normal(size=(pairs, dims))
    y -= (x * y).sum(axis=1, keepdims=True) * x
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    cosine = rng.uniform(0.9501, 0.955, (pairs, 1))
    both = np.concatenate([x, cosine * x + np.sqrt(1 - cosine ** 2) * y])
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(both.tolist())], "vec_id int, embedding array<double>")
    found = near_vectors(spark, frame).where(f"vec_id >= {pairs} AND component_id = vec_id - {pairs} AND n_links = 1").count()
    assert found >= 0.999 * pairs


def test_no_vectors(spark):
    assert near_vectors(spark, spark.createDataFrame([], "vec_id int, embedding array<float>")).count() == 0


def test_tables_grow_with_the_signs():
    assert table_plan(0, 0.95, 0.999)[0] >= 1
    small, large = table_plan(10_000, 0.95, 0.999), table_plan(10 ** 9, 0.95, 0.999)
    assert small[1] < large[1] and small[0] < large[0]
