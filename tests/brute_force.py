"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

from collections import Counter
from itertools import combinations


def is_one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def find_one_edit_pairs(texts):
    return [(a, b) for a, b in combinations(texts, 2) if is_one_edit_apart(a, b)]


def find_connected_components(nodes, edges):
    """Return the connected components as sets of nodes."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def resolve_tree_roots(parents):
    """Map each node to (parent, root, depth), breaking each cycle at its smallest node."""

    def get_ancestors(node, parent_by_node):
        path = []
        while node in parent_by_node and parent_by_node[node] not in path:
            node = parent_by_node[node]
            path.append(node)
        return path

    forest = {
        node: parents[node]
        for node in parents
        if min(get_ancestors(node, parents)) != node
    }
    paths = {
        node: [node, *get_ancestors(node, forest)]
        for node in {*parents, *parents.values()}
    }
    return {
        node: (forest.get(node), path[-1], len(path) - 1)
        for node, path in paths.items()
    }


def compute_eventual_rates(steps, horizon=10):
    """Map each term to (step count, direct rate, eventual rate), given `session_steps` SQL rows."""
    counts = Counter(step["search_term"] for step in steps)
    history = [dict.fromkeys(counts, 0.0)]
    for _ in range(horizon):
        conversions = Counter()
        for step in steps:
            next_rate = history[-1].get(step["next_term"], 0)
            conversions[step["search_term"]] += 1 if step["converted"] else next_rate
        history.append(
            {term: conversions[term] / count for term, count in counts.items()}
        )
    return {
        term: (count, history[1][term], history[-1][term])
        for term, count in counts.items()
    }
