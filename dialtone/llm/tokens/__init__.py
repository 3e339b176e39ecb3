"""Token ids in compressed binary files.

``encoder`` turns texts into ids, ``planes`` is the file format, and ``output`` holds the jobs.
"""
