"""Training-corpus operators: language, near-duplicates, repeats, mixing, tokens, packing, shards.

Each module holds one operator with its general interface and, at its end, the job that
applies it to the ``documents`` or ``embeddings`` table of a folder. No other part of the
library imports this package.
"""
