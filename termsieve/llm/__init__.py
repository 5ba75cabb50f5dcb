"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each takes a DataFrame and reads only ``doc_id`` and ``text``.
Nothing else in termsieve depends on this package.
"""
