"""Iterative link-graph algorithms: scores, components, distances and communities."""
