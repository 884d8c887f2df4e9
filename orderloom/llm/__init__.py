"""Text corpus preprocessing for language model training.

The operators take DataFrames of documents with an integer ``doc_id`` and a ``text``; ``queries``
applies them to a data directory. Unless an operator documents otherwise:

- every row is treated as a document, even if its ``doc_id`` is null or duplicated;
- null text is treated as empty, and texts are never truncated;
- other columns pass through, but an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
