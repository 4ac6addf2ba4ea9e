"""Readers and writers for tables, text formats, message brokers and databases."""
