"""Prepare text corpora for language model training.

The operators filter, deduplicate, score and mix documents. They depend on the rest of the library,
which never imports this package.

A document table has ``doc_id`` (an integer) and ``text``. Unless an operator states otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Documents are ordered by ``doc_id``, nulls last. Ties between different texts with the same ID
  are broken by a hash of the text.
- Rows with the same ``doc_id`` and ``text`` are treated as one document and get the same result.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.
"""
