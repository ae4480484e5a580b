"""Operators that prepare a text corpus for training language models.

All operators follow two conventions. First, null text is treated as empty, and invalid UTF-8 is
decoded as U+FFFD. Second, per-row operators add columns to their input, replacing any columns of
the same name, while cross-row operators read only the specified columns and return a new
DataFrame keyed by ``doc_id``, which may be any orderable Spark type.
"""
