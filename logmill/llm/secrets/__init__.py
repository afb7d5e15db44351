"""Detect and redact credentials in documents.

``patterns`` matches well-known credential formats. A conditional random field (``crf``) over token
``features``, trained on ``examples``, detects others. ``scan`` provides the DataFrame operators.
"""
