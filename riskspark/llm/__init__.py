"""Prepare text corpora for language-model training: filtering, deduplication, mixing, packing.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- null text is treated as empty, and text is never truncated;
- documents are ordered by ``doc_id``, and rows with the same id and text count as one document,
  with each row receiving that document's result;
- empty input produces an empty result with the usual schema;
- other columns pass through, but an output column overwrites an input column of the same name.

Intermediate results are written to scratch tables under ``spark.checkpoint.dir``, so losing an
executor only loses its running tasks. A returned DataFrame may read from these tables; write it
inside :func:`riskspark.sources.workspace.scratch_scope` to have them cleaned up afterwards.
"""
