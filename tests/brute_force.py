"""Brute-force reference implementations of the graph and text algorithms, used to verify the distributed ones."""

from collections import Counter, defaultdict
from itertools import permutations


def group_by_key(pairs) -> dict:
    """Return the set of values for each key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def coauthor_edge_weights(facts: list[dict]) -> Counter:
    """Count the shared works for each pair of co-authors, in both directions."""
    authors_by_work = group_by_key(
        (row["work_id"], row["author_id"])
        for row in facts
        if row["work_id"] is not None
    )
    return Counter(
        pair
        for authors in authors_by_work.values()
        for pair in permutations(authors, 2)
    )


def modularity(weights: Counter, community: dict) -> float:
    total_weight = sum(weights.values())
    community_degrees = Counter()
    for (author, _), weight in weights.items():
        community_degrees[community[author]] += weight
    internal_weight = sum(
        weight
        for (left, right), weight in weights.items()
        if community[left] == community[right]
    )
    return internal_weight / total_weight - sum(
        (degree / total_weight) ** 2 for degree in community_degrees.values()
    )


def within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if not left or not right or not max_edits:
        return len(left) + len(right) <= max_edits
    remainders = ((left[1:], right), (left, right[1:]), (left[1:], right[1:]))
    return any(within_edit_distance(*pair, max_edits - 1) for pair in remainders)
