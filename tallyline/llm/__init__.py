"""Operators that prepare text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions:
packing, personal data, quality rules, URL filters, token attribution,
benchmark decontamination, repeated passages (bytes and words), n-gram
language-model scores and the n-gram similarity join.  ``queries`` binds them
to the ``documents``, ``pages`` and ``benchmark`` tables.
"""
