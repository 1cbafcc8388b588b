import numpy as np

from cauce.llm import vectors


def made_up_vectors():
    rng = np.random.default_rng(0)
    rows = []
    for label in (0, 1):
        for _ in range(40):
            middle = rng.normal(size=16)
            for _ in range(rng.integers(1, 9)):
                rows.append((middle + rng.normal(size=16) * rng.choice([0.02, 0.05, 0.1]), label))
    rows += [rows[0]] * 5
    return [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]


def test_recall_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL", 16)
    monkeypatch.setattr(vectors, "BLOCK", 5)  # crowded cells are compared block by block
    rows = made_up_vectors()
    n = len(rows)
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    odd = [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [1.0, None], 0), (n + 3, [float("nan")] * 16, 1), (n + 4, rows[0][1], None),
           (n + 5, [float("inf")] * 16, 1), (n + 6, [], 1), (None, [1.0, 2.0], 1), (n + 7, [2.0, 4.0], 1)]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<float>, label int, copies int")
    got = vectors.near_vectors(frame).collect()
    assert len(got) == n + len(odd)
    by_id = {r.vec_id: r for r in got}
    links = np.array([by_id[i].n_links for i in range(n)])
    assert (links <= close.sum(1)).all()
    assert links.sum() >= 0.95 * close.sum() > 100
    assert all(by_id[i].n_links == 0 and by_id[i].component_id == i and by_id[i].kept for i in range(n, n + 7))
    assert by_id[n + 7].n_links == 1 and by_id[None].n_links == 1
    assert by_id[n - 1].component_id == 0 and not by_id[n - 1].kept


def test_all_cells_give_all_links(spark):
    rows = made_up_vectors()
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    close = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    got = {r.vec_id: r for r in vectors.near_vectors(frame, recall=1.0).collect()}
    assert [got[i].n_links for i in range(len(rows))] == (close.sum(1) - 1).tolist()


def test_nearest_cells_come_in_order():
    rng = np.random.default_rng(2)
    index = vectors.MultiIndex(rng.normal(size=(7, 4)), rng.normal(size=(5, 4)), 12)
    for unit in rng.normal(size=(20, 8)):
        far = ((unit[:4] - index.first) ** 2).sum(1)[:, None] + ((unit[4:] - index.second) ** 2).sum(1)
        assert index.nearest_cells(unit[None])[0].tolist() == np.argsort(far.ravel())[:12].tolist()


def test_empty_table(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []
