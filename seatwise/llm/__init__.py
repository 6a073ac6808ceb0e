"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Ids need not be unique. Rows with null or duplicate ids, and duplicate rows, each produce one output row.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any name. Operators that report on documents ignore them, and those that
  filter documents pass them through unchanged.
"""
