"""Connected components of chains, stars and odd links."""

from tickdepth.llm.components import components


def test_long_chain_star_and_cycle(spark):
    chain = [(i, i + 1) for i in range(100, 400)]
    star = [(1000, i) for i in range(500, 900)]
    links = [*chain, *star, (3, 2), (2, 1), (1, 3), (1, 3), (7, 7), (None, 5), (5, None)]
    found = {row.node: row.root for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {
        **{i: 100 for i in range(100, 401)}, **{i: 500 for i in [*range(500, 900), 1000]}, 1: 1, 2: 1, 3: 1
    }


def test_without_links(spark):
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0
