"""Sharded counting, estimation and scoring for word n-gram models of any size.

N-grams are sharded by their second-to-last word. This colocates each n-gram with its context and
backoff n-grams, so shards are estimated independently and scoring a token reads a single shard
(based on Brants et al., "Large language models in machine translation", 2007).

A corpus has about as many n-grams as words. As Spark rows they would be many times larger than the
text, so they are shuffled and stored as compressed blocks of integer columns.

``layout`` converts texts to n-grams and assigns their shards. ``counting``, ``model`` and
``scoring`` implement the three stages, and ``storage`` persists a model. ``blocks``, ``routes`` and
``lanes`` handle data movement, and ``passes`` limits peak disk usage.
"""
