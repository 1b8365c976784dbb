"""Operators that prepare a text corpus for training language models.

Text operators take a DataFrame with an integer `doc_id` and a `text`. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- each input row produces one output row, so duplicate rows and null ids are preserved;
- other columns are ignored, regardless of their names;
- empty input produces empty output.
"""
