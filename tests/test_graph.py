"""Connected components against union-find, and on a chain much longer than the number of steps."""

import random

from auditlake.operators.graph import connected_components, linked_components


def union_find(links):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_random_links_with_odd_rows(spark):
    rng = random.Random(3)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(7, 7), (900, 900), (5, 6), (6, 5), (5, 6)]
    df = spark.createDataFrame([*links, (None, 3), (3, None), (None, None)], "x long, y long")
    got = {r.node: r.component for r in linked_components(df, "x", "y").collect()}
    assert got == union_find(links)


def test_no_links(spark):
    assert linked_components(spark.createDataFrame([], "x long, y long"), "x", "y").count() == 0


def test_chain_of_300_users_is_one_component(spark):
    users = [f"user{i:03}" for i in range(300)]
    rows = [(u, f"ip{i}") for i, u in enumerate(users)] + [(u, f"ip{i + 1}") for i, u in enumerate(users)] + [("zz", "own")]
    random.Random(1).shuffle(rows)
    out = connected_components(spark.createDataFrame(rows, "user_name string, ip string"), "user_name", "ip").collect()
    assert {(r.component, r["size"]) for r in out if r.user_name != "zz"} == {("user000", 300)}
    assert [(r.component, r["size"]) for r in out if r.user_name == "zz"] == [("zz", 1)]
