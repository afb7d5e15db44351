"""Packing documents into training sequences of a fixed capacity.

``layout`` decides where pieces of each length go, and ``sequences`` is the job around it.
"""
