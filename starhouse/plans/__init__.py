"""Warehouse table definitions: the cleansed tables, the star schema and the two reports."""
