import random

from retainly.llm.graph import components


def test_components_of_chains_stars_and_random_links(spark):
    random.seed(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(999, i) for i in range(200, 240)] + [(5, 5), (7, 6), (6, 7)]
    links += [(random.randrange(1000, 1200), random.randrange(1000, 1200)) for _ in range(90)]
    group = {node: node for link in links for node in link}
    for a, b in links:
        low, high = sorted((group[a], group[b]))
        group = {node: low if at == high else at for node, at in group.items()}
    linked = {node for a, b in links if a != b for node in (a, b)}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {node: group[node] for node in linked}
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []
