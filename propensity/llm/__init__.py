"""Operators for preparing text and web corpora: filtering, near-copy removal,
packing, token counting, archives and vector search.

Every operator takes a DataFrame and the names of the columns it needs, reads
only those columns, and returns a DataFrame.  ``queries`` applies each operator
to the tables of a data folder.
"""
