"""A word-level language model implemented as a probabilistic suffix tree.

A state is a variable-length context, up to the tree's depth, whose next-word distribution differs
from that of its shorter suffixes (Ron, Singer and Tishby, "The Power of Amnesia", 1996).
``counting`` counts n-grams, ``fitting`` selects and smooths the states, and ``scoring`` applies the
model. The tree is stored as a DataFrame that grows with the corpus.
"""
