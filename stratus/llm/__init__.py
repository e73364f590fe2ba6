"""Operators that prepare text, vectors and web pages for language-model training.

Each module holds one operator with its own general interface, and next to it
the job that applies the operator to a folder of tables.
"""
