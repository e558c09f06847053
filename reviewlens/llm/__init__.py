"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them to the stored
tables. Code that runs inside Python workers is shipped with its tasks, so executors need the
third-party packages but not this library.
"""

from reviewlens.session import ship_by_value

ship_by_value(__name__)
