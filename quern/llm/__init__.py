"""Text preprocessing for language model training: extraction, filtering, deduplication, tokenisation and sharding.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, they return one row per input row, treat null text as empty, pass other columns through,
and overwrite any column with the same name as an output column. Empty input produces an empty result.
"""
