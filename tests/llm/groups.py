"""Brute-force connected components using pairwise comparison."""

from collections.abc import Callable
from itertools import combinations


def find_connected_components(items: dict, has_edge: Callable) -> dict:
    """Map each key to the smallest key in its component, where ``has_edge`` tests whether two values are adjacent."""
    parent = {key: key for key in items}

    def find_root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for left, right in combinations(items, 2):
        min_root, max_root = sorted((find_root(left), find_root(right)))
        if min_root != max_root and has_edge(items[left], items[right]):
            parent[max_root] = min_root
    return {key: find_root(key) for key in items}
