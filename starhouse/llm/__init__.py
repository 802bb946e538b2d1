"""Training data preparation for language models: extraction, filtering, deduplication, tokenization and packing.

Each module provides one operator that works on any DataFrame; ``queries`` applies them to a folder of
tables. Ids are integers. Operators read only the specified columns, so other input columns never
collide with their internal ones. Nothing else in the library imports this package.
"""
