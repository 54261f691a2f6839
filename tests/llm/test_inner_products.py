"""Exact inner-product search against a plain loop."""

import math
import random

import pytest
from pyspark.sql import functions as F

from plumetrace.llm import inner_products


def brute_force(rows, queries, top):
    usable = {(i, tuple(v)) for i, v in queries if i is not None and v is not None and None not in v}
    vectors = [(i, v) for i, v in rows if i is not None and v is not None and None not in v]
    found = []
    for query_id, query in usable:
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in vectors if i != query_id)
        found += [(query_id, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:top])]
    return sorted(found)


@pytest.mark.parametrize("block, pairs", [(16_384, 1 << 20), (7, 60)])
def test_top_inner_products_equal_a_loop(spark, monkeypatch, block, pairs):
    monkeypatch.setattr(inner_products, "QUERY_BLOCK", block)
    monkeypatch.setattr(inner_products, "PAIRS", pairs)
    monkeypatch.setattr(inner_products, "LEADING", 8)
    rng = random.Random(5)
    rows = [(i, [round(rng.gauss(0, 40) * (5 - j) * (1 + i % 7)) for j in range(5)]) for i in range(300)]
    # Equal vectors, short, empty and null ones, null components, an id with two vectors, very large numbers.
    rows += [(300 + i, [900, 900, 900, 900, 900]) for i in range(90)] + [(500, [3]), (501, []), (502, None), (503, [1, None]), (None, [1, 1]),
                                                                        (10, [7, 7, 7, 7, 7]), (504, [2**30 + 1, 3, 1, 1, 1]), (505, [0] * 5)]
    rows = [(i, v, "x") for i, v in rows]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, query string").repartition(5)
    queries = table.filter("vec_id % 10 = 0 OR vec_id IS NULL OR vec_id > 500")
    got = inner_products.top_inner_products(table, queries.union(queries), 4).collect()
    asked = [(i, v) for i, v, _ in rows if i is None or i % 10 == 0 or i > 500]
    assert sorted(map(tuple, got)) == brute_force([r[:2] for r in rows], asked, 4)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, inner_products.top_inner_products(table, table).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert inner_products.top_inner_products(table.limit(0), table).isEmpty()
    assert inner_products.top_inner_products(table, table.limit(0)).isEmpty()


def test_components_become_whole_numbers(spark):
    vectors = [[0.5, -0.001, 1.0], [], None, [1.0, None], [math.nan], [math.inf, 0.0]]
    rows = spark.createDataFrame([(v,) for v in vectors], "x array<float>")
    assert [r[0] for r in rows.select(inner_products.quantized(F.col("x"))).collect()] == [[128, -1, 256], [], None, None, None, None]
