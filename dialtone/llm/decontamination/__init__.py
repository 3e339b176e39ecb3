"""Detection of benchmark contamination in documents.

``fingerprints`` hashes words, shingles and windows, ``overlap`` finds all windows similar to a
benchmark item, ``hamming`` finds those within a given Hamming distance, and ``leaks`` defines the
Spark jobs and verifies candidate matches.
"""
