"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface and, at its end, a function that
applies it to a folder of tables (``documents``, ``labels``, ``benchmark``, ``pages``).
"""
