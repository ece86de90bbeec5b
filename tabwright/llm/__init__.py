"""Text preprocessing for language-model training: filtering, deduplication, archives, tokenisation and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. They select only the columns they need, so extra columns
cannot cause name collisions, and they handle edge cases consistently:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Row-wise operators return a result for every row, including rows with null or duplicate IDs.
- Cross-document operators require unique, non-null IDs; see ``corpus.build_corpus``.
"""
