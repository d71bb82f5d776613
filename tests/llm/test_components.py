"""Connected components against a plain union of sets."""

import random

from panelprep.llm.components import components


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(7, 7), (300, 200)]
    groups = {node: {node} for link in links for node in link}
    for a, b in links:
        joined = groups[a] | groups[b]
        for node in joined:
            groups[node] = joined
    expected = {node: min(group) for node, group in groups.items() if len(group) > 1}
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == expected and len(found) == len(expected)
