"""Reusable DataFrame operators: surrogate keys, lookups, SCD2, ranking, sessions, PageRank."""
