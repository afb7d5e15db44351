"""Whitening of integer embeddings, using exact arithmetic until the components are computed.

``scatter`` computes the exact scatter matrix, ``polynomial`` finds its characteristic polynomial,
``spectrum`` isolates the roots and finds their eigenvectors, and ``transform`` runs the full job.
"""
