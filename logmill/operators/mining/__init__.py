"""Clustering of log lines into templates with wildcards.

Implements Drain (He, Zhu, Zheng and Lyu, "Drain: An Online Log Parsing Approach with Fixed
Depth Tree", ICWS 2017). ``clusters`` is the entry point and explains how it is distributed.
"""
