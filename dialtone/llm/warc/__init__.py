"""Store web pages as WARC records in seekable Zstandard bundles.

``records`` and ``seekable`` implement the two file formats; ``archive`` contains the Spark jobs.
"""
