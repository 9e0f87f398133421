import random

from pyspark.sql import functions as F

from shoplens.operators.components import connected_components, link_components


def test_long_chain_with_its_smallest_id_last_is_one_component(spark):
    chain = spark.range(300).select((1000 - F.col("id")).alias("src"),
                                    (999 - F.col("id")).alias("dst"))
    rows = link_components(chain).collect()
    assert len(rows) == 301 and {r.component for r in rows} == {700}


def test_random_links_match_a_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)] + [(None, 3), (7, 7)]
    around = {}
    for a, b in links:
        if a is not None and a != b:
            around.setdefault(a, set()).add(b)
            around.setdefault(b, set()).add(a)
    want = {}
    for start in sorted(around):
        todo = [start]
        while todo:
            n = todo.pop()
            if n not in want:
                want[n] = start
                todo.extend(around[n])
    got = link_components(spark.createDataFrame(links, "src long, dst long")).collect()
    assert {r.id: r.component for r in got} == want


def test_accounts_joined_in_a_chain_of_shared_keys(spark):
    n = 130
    edges = [(n - i, f"k{i}") for i in range(n)] + [(n - i - 1, f"k{i}") for i in range(n - 1)]
    nodes = spark.createDataFrame([(i,) for i in range(1, n + 2)], "id long")
    got = connected_components(nodes, spark.createDataFrame(edges, "id long, key string")).collect()
    assert {r.id: r.component for r in got} == {i: 1 for i in range(1, n + 1)} | {n + 1: n + 1}
