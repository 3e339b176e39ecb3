"""Approximate nearest neighbour search by inner product.

``descent`` builds a k-NN graph, ``index`` uses it to index a table of vectors, and ``search``
queries the index. The graph and the vectors remain Spark tables throughout; no task needs to load
either in full.
"""
