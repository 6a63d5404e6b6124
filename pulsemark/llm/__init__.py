"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; `queries` applies
them to a folder's `documents` table.  All of them read a text as null-safe
UTF-8 and treat a word as a run of bytes outside space and \\x09-\\x0D, which
is what `bytes.split()` returns.
"""
