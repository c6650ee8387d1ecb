"""Warehouse, document, graph and analytics plans over DataFrames."""
