"""Connected components of long chains, stars and odd links."""

from __future__ import annotations

import pytest

from tesoura.llm import components as module


@pytest.mark.parametrize("few", [0, 20, 10_000])
def test_chains_and_stars(spark, monkeypatch, few):
    monkeypatch.setattr(module, "FEW", few)
    chain = [((i * 37) % 101 + 1000, ((i + 1) * 37) % 101 + 1000) for i in range(100)]
    links = [*chain, *((7, 2000 + i) for i in range(50)), (3, 3), (5, 4), (4, 5), (5, 4)]
    got = dict(map(tuple, module.components(spark.createDataFrame(links, "a long, b long").repartition(4)).collect()))
    wanted = dict.fromkeys(range(1000, 1101), 1000) | dict.fromkeys([7, *range(2000, 2050)], 7) | {4: 4, 5: 4}
    assert got == wanted


def test_no_links(spark):
    assert module.components(spark.createDataFrame([], "a long, b long")).count() == 0
