"""Exact search by inner product against all products, with ties, odd vectors and small blocks."""

import random

import pytest
from pyspark.sql import functions as F

from boletim.llm import top_products


def rows(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")


def test_finds_the_greatest_products(spark, monkeypatch):
    monkeypatch.setattr(top_products, "BUCKET_ROWS", 40)
    monkeypatch.setattr(top_products, "QUERY_ROWS", 7)
    r = random.Random(1)
    vectors = [[r.gauss(0, 1) * s for _ in range(6)] for s in (0.1, 1, 3) for _ in range(120)]
    vectors += [[1.0] * 6] * 60 + [[0.0] * 6, [1e4] * 6, [0.5, 0.5]]
    vectors += [[], None, [1.0, None], [float("nan")] * 6, [float("inf")] * 6]
    table = top_products.whole_vectors(rows(spark, vectors))
    got = {}
    for x in top_products.top_products(table.where("vec_id % 20 = 0"), table, 20).orderBy("query_id", "rank").collect():
        got.setdefault(x.query_id, []).append((x.score, x.vec_id))
    whole = {x.vec_id: [int(v) for v in x.v] for x in table.collect()}
    assert len(whole) == len(vectors) - 4
    for i in (i for i in whole if i % 20 == 0):
        scores = [(sum(a * b for a, b in zip(whole[i], v)), j) for j, v in whole.items() if j != i]
        assert got[i] == sorted(scores, key=lambda s: (-s[0], s[1]))[:20]


def test_few_and_no_vectors(spark):
    few = top_products.whole_vectors(rows(spark, [[1.0, 2.0], [2.0, 1.0]]))
    assert [(x.query_id, x.rank, x.vec_id) for x in top_products.top_products(few, few, 20).orderBy("query_id").collect()] == [
        (0, 1, 1), (1, 1, 0)]
    none = few.where("vec_id < 0")
    assert top_products.top_products(none, none).count() == 0


def test_products_beyond_64_bits_are_an_error(spark):
    large = top_products.whole_vectors(rows(spark, [[2.0**25, 1.0], [2.0**25, 2.0]]))
    assert [x.score for x in top_products.top_products(large, large).collect()] == [2**62 + 8192] * 2
    huge = top_products.whole_vectors(rows(spark, [[3e16, 1.0], [3e16, 2.0]]))
    with pytest.raises(Exception, match="OverflowError"):
        top_products.top_products(huge, huge).collect()


def test_only_the_first_bucket_is_read_whole(spark):
    buckets = spark.createDataFrame([(i, float(i % 7)) for i in range(40)], "block long, longest double")
    data = F.when(F.col("block") == 6, F.lit("vectors")).otherwise(F.raise_error(F.lit("read another bucket")))
    assert top_products.first_bucket(buckets.withColumn("data", data)).data == "vectors"
    assert top_products.first_bucket(buckets.where("block < 0")) is None
