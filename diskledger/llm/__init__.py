"""Preparing text corpora for training language models.

Every module holds one operator as a function over DataFrames. The modules
``ranks``, ``links`` and ``words`` hold what several operators share.
"""
