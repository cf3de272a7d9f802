"""Operators that turn a text corpus into training data for language models.

Each module implements one DataFrame operator; ``queries`` applies them to the corpus tables.
Operators ignore extra input columns. When those are passed through, an output column overwrites
any input column with the same name.
"""
