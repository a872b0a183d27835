"""The category tree equals a plain walk along parent links."""

from emporia.operators import hierarchy
from emporia.sources.store import Store


def test_depth_equals_walk(spark, sf_small):
    categories = Store.open(spark, sf_small)["categories"]
    parents = {r.category_id: r.parent_id for r in categories.collect()}

    def depth(node):
        steps, seen = 0, set()
        while parents[node] is not None:
            if parents[node] not in parents or node in seen:
                return None  # hangs from no root
            seen.add(node)
            node, steps = parents[node], steps + 1
        return steps

    tree = {r.category_id: r.depth for r in hierarchy.category_tree(categories).collect()}
    walked = {c: depth(c) for c in parents if depth(c) is not None}
    first = min(tree.values())  # the depth that roots have
    assert {c: d - first for c, d in tree.items()} == walked
