"""Live voting pipeline: request validation, the vote log, vote aggregation and the election dashboard."""
