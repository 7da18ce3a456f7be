"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; :mod:`leavewise.llm.jobs`
applies them to the tables of a corpus folder.
"""
