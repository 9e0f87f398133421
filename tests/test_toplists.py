import numpy as np

from shoplens.operators import toplists


def test_lists_are_those_of_all_products(spark, monkeypatch):
    monkeypatch.setattr(toplists, "USERS_AT_ONCE", 300)
    monkeypatch.setattr(toplists, "ITEMS_AT_ONCE", 700)
    rng = np.random.default_rng(5)
    users, items = (rng.gamma(0.3, 1.0, (n, 6)).astype(np.float32) for n in (900, 2000))
    users[7] = 0
    frame = lambda x: spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "id int, features array<float>")
    rows = toplists.top_items(frame(users), frame(items), 10).collect()
    got = {(r.user, r.rank): r.score for r in rows}
    want = -np.sort(-(users @ items.T), axis=1)[:, :10]
    assert len(rows) == len(got) == len({(r.user, r.item) for r in rows}) == want.size
    assert np.allclose([[got[u, k + 1] for k in range(10)] for u in range(len(users))], want, rtol=1e-4)
    assert np.allclose([users[r.user] @ items[r.item] for r in rows], [r.score for r in rows], rtol=1e-4)


def test_few_products_are_scored(monkeypatch):
    scored = []
    rng = np.random.default_rng(6)
    users, items = (rng.gamma(0.3, 1.0, (n, 4)).astype(np.float32) for n in (500, 50_000))
    least = np.hstack
    monkeypatch.setattr(toplists.np, "hstack", lambda x: scored.append(x[1].size) or least(x))
    toplists.best_products(users, items, 10)
    assert 0 < sum(scored) / 2 < users.shape[0] * items.shape[0] / 10
