"""Mixing: every source stays within one block of its share until a source runs out."""

from __future__ import annotations

from collections import Counter

from tesoura.llm.source_mixing import mix_sources


def test_deviation_below_one_block(spark):
    sizes, weights, block = {"a": 4000, "b": 900, "c": 800}, {"a": 5, "b": 3, "c": 2}, 4
    rows = [(i, s) for s, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, source string").repartition(3)
    got = mix_sources(docs, weights, block_rows=block).orderBy("position").collect()
    assert [r.position for r in got] == sorted({r.position for r in got})
    assert Counter(r.source for r in got) == sizes
    # Source b (900 rows at 30 %) runs out first, after about 3,000 rows.
    seen = Counter()
    for at, row in enumerate(got[:2900], 1):
        seen[row.source] += 1
        if at % block == 0:
            assert all(abs(seen[s] - at * w / 10) <= block for s, w in weights.items())


def test_small_weights_are_exact(spark):
    """A source with one document in ten thousand stays on target, and so do weights that no short period can express."""
    weights = {"a": 0.6180339887, "b": 0.3813660113, "c": 0.0005, "d": 0.0001}
    sizes = {"a": 200_000, "b": 125_000, "c": 200, "d": 50}
    docs = spark.range(sum(sizes.values())).selectExpr(
        "id as doc_id", "case when id < 200000 then 'a' when id < 325000 then 'b' when id < 325200 then 'c' else 'd' end as source"
    )
    order = [r.source for r in mix_sources(docs, weights, block_rows=4).orderBy("position").select("source").collect()]
    assert Counter(order) == sizes
    seen = Counter()
    for at, source in enumerate(order[:320_000], 1):
        seen[source] += 1
        if at % 7 == 0:
            assert all(abs(seen[s] - at * w) <= 4 for s, w in weights.items())


def test_many_sources(spark):
    """Thousand sources of different sizes all come, and the first tenth of the mix holds nearly all of them."""
    docs = spark.range(40_000).selectExpr("id as doc_id", "concat('s', cast(floor(1000 * pow(rand(3), 2)) as int)) as source").cache()
    got = mix_sources(docs, block_rows=2).orderBy("position").collect()
    assert Counter(r.source for r in got) == Counter(r.source for r in docs.collect())
    assert len({r.position for r in got}) == len(got) == 40_000
    assert len({r.source for r in got[:4000]}) > 900


def test_odd_rows(spark):
    rows = [(1, None, "x"), (1, None, "x"), (None, "", "y"), (2, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, position string")
    got = mix_sources(docs, position_col="place")
    assert got.columns == ["doc_id", "source", "position", "place"]
    assert sorted(map(str, (r[:3] for r in got.collect()))) == sorted(map(str, rows))
    assert mix_sources(docs.limit(0)).count() == 0
