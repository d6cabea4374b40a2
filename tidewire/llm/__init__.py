"""Operators that prepare text corpora for training language models.

Each module holds one operator with its general interface; :mod:`tidewire.llm.jobs`
applies them to whole tables.
"""
