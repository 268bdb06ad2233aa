"""Operators that turn a text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a
string ``text`` column, and follows these conventions:

* Null text is treated as empty. Text is never truncated, regardless of length.
* An empty input returns an empty DataFrame with the normal output schema.
* Other input columns are passed through, unless an output column of the same name replaces them.
"""
