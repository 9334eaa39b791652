"""Batch DataFrame transformations.

Graph operators read the columns ``src`` and ``dst``; item operators read ``item``. Most take
``by``, a list of grouping columns that splits the input into independent graphs or streams, which are
processed in a single query plan. Rows with a null grouping key are excluded.
"""
