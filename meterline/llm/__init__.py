"""Operations that prepare text corpora for training language models.

Each module holds one operation over DataFrames, with its own parameters, and a ``run_*``
function that applies it to the tables of a folder.
"""
