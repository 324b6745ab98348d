"""Prepare a text corpus for language model training: filter, deduplicate, mix and pack.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise:

- null text is treated as an empty string, and a null ``doc_id`` is a valid id that sorts last;
- every row counts as a document, even if its id or the entire row is duplicated;
- texts are processed in full, regardless of length;
- empty input produces empty output;
- extra columns are ignored regardless of their names, and filters pass them through unchanged.
"""
