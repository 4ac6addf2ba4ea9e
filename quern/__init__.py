"""Quern: Spark jobs for movie ratings, live ballots, room sensors and tabular model studies."""

__version__ = "0.1.0"
