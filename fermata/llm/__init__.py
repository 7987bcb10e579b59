"""Operators for preparing text corpora: encoding, secrets, near-duplicates, quality, leaks.

Each module holds one operator with a general interface, and beside it the job that runs it over a
folder of tables. The modules share ``words`` (whole texts to word hashes, vectorised over Arrow
buffers), ``links`` (connected components) and ``storage`` (intermediate tables on shared storage).
"""
