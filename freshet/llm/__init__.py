"""Text corpus preparation for language model training: extraction, filtering, deduplication and mixing.

Each operator has its own module and works on any DataFrame. ``queries`` applies them to stored tables.
Nothing else in freshet depends on this package.
"""
