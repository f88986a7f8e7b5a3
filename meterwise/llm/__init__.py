"""Prepare a text corpus for training language models.

- Filtering: ``quality``, ``licenses``, ``secret_scan`` and ``decontamination``.
- Deduplication: ``exact_dedup``, ``simhash`` and ``repeats``.
- Analysis: ``alignment`` and ``collocations``.
- Packing and export: ``packing``, ``best_fit``, ``sharding`` and ``warc``.

Operators accept any DataFrame of documents with an integer ``doc_id`` column and a string ``text`` column.
``queries`` applies each operator to the tables in a data directory. The rest of meterwise does not depend on this
package.
"""
