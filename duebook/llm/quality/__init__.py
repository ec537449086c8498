"""Heuristic text quality filters with cost-based rule ordering."""
