"""Operators that prepare training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. Either may be null, and duplicate ids
and rows are allowed. Other columns pass through, unless an operator outputs one of the same name.
Each task keeps a bounded batch of texts in memory, or a single text if it exceeds the batch limit.

Filtering
    ``divergence`` for quality, ``toxicity`` (with ``crf``), ``secret_scan``, and ``kneser_ney``
    (with ``ngram_counts`` and ``hash_arrays``) for perplexity.
Deduplication
    ``block_naming`` for exact duplicates, ``jaccard_join`` for near-duplicates, and ``line_dedup``
    (with ``edit_distance``) for lines. Both joins use ``shared_keys`` and ``tiles``.
Dataset assembly
    ``curriculum`` mixes sources, ``tool_calls`` formats chats, and ``byte_bpe`` tokenizes.

``jobs`` applies each operator to a folder of tables. The remaining modules are helpers.
"""
