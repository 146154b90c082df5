"""Preparing documents for language-model training: tokens, privacy, mixing,
search, sharding, language, near copies and quality.

Each module holds one operator with its own general interface, and one job
that applies it to a folder of input tables.
"""
