"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and encoding.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Documents have the columns ``doc_id`` and ``text``; pages have ``url`` and ``html``.
- An operator that adds columns preserves the input columns, overwriting any with the same name as an output column.
- An empty input produces an empty result with the usual schema.
- Intermediate tables are written to the ``spark.checkpoint.dir`` directory, so they survive executor loss.
"""
