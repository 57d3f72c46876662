"""Pure-Python reference implementation of connected components."""

from collections.abc import Iterable


def reference_components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
