"""Operators that prepare text for training language models.

Each module holds one operator with a general interface on DataFrames;
``marketpulse.llm.jobs`` applies them to the ``documents`` table.
"""
