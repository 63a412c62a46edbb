"""Prepare a text corpus for language-model training.

==================  ==========================================================================
``quality``         importance resampling towards highly rated text
``near_duplicates`` HyperMinHash banding, verified against full shingle sets
``embeddings``      exact cosine similarity matching, pruned along principal components
``decontamination`` a prefix-filtered join of benchmark windows with documents
``pii``             PII detection and redaction using patterns and a semi-Markov CRF
``toxicity``        a classifier constrained to score swapped identity terms equally
``licenses``        winnowed template fingerprints and banded alignment
``urls``            allowlist and blocklist rules, joined on hash prefixes
``bpe``             byte-pair encoding that reuses content-defined chunks, and decoding
``token_store``     raw token shards indexed by a minimal perfect hash
==================  ==========================================================================

*Documents* are a DataFrame with an integer ``doc_id`` and a string ``text``. Each operator selects these
two columns first, so extra columns never collide with its own. Null text is treated as empty, and text is
always processed in full.

Row-wise operators return one row per input row. Operators that work across rows need a unique key: they
drop rows with a null id and deduplicate by id, keeping the row whose text sorts first.

The rest of the library does not depend on this package.
"""
