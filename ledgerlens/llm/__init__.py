"""Operators that turn raw text into language-model training data.

Each module holds one operator over a DataFrame of documents (or web pages)
and the ready-made job that applies it to a whole table.
"""
