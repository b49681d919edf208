"""Prepare text corpora for language-model training: filter, deduplicate, redact and pack.

Text operators read the ``doc_id`` and ``text`` columns; vector operators read ``vec_id`` and
``embedding``. Other columns are ignored regardless of name. An operator with a ``keep`` argument
passes those columns through, with one output row per input row, and an output column replaces a
passthrough column of the same name. Empty input produces an empty result with the same schema.
"""
