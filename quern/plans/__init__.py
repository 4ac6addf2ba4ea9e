"""Batch jobs and reports, grouped by domain. Each domain's ``queries`` module runs them on a data directory."""
