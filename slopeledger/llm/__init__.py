"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Every operator reads it
through ``corpus.documents``, so edge cases are handled consistently:

- Null text is treated as an empty string. Text is never truncated.
- Rows with a null id are dropped, since results could not reference them.
- Rows are deduplicated by id, keeping the lexicographically greatest text.
- Extra columns have no effect, regardless of their names or values.
- An empty corpus returns an empty result with the usual schema.
"""
