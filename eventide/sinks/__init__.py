"""Sinks: text files, tables, key-value and cell stores, topics and databases."""
