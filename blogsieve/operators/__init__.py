"""Operators: functions and small models that take and return DataFrames.

General
    ``skew`` for joins on hot keys, ``ranking``, ``quantiles``, ``scaling`` and ``components``.
    ``blocks`` stores arrays shared by many tasks.
Sites
    ``pages`` extracts data from each page, and ``crawl`` follows the links between pages.
Spam
    ``spam_score`` and ``blacklist`` for rules, ``linear`` and ``classification`` for models.
Text
    ``tfidf`` weights terms, and ``topics`` groups the highest-weighted ones.
Similarity
    ``similarity`` is the entry point. It searches ``vectors`` using ``prefix_join`` and
    ``vector_search``, which runs ``tile_scoring`` tasks and skips pairs within ``families``.
Clustering
    ``kmeans_dense``, and ``kmeans_sparse`` with its execution strategies ``kmeans_broadcast`` and
    ``kmeans_joined``. Shared code is in ``kmeans``; similarity rows also need ``row_lengths``.
"""
