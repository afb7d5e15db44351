"""Speculative byte-level BPE: propose longest-match tokens, verify them, and merge where needed.

``words`` pre-tokenizes text, ``merges`` checks and applies the merge rules, and ``codec`` provides
the tokenizer and the DataFrame operators.
"""
