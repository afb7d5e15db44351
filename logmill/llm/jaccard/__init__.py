"""An exact Jaccard similarity join on word shingles.

``sets`` orders each document's shingles rarest first, ``candidates`` joins and filters their
prefixes, and ``join`` turns the verified matches into pairs or groups. The filters are from
Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008.
"""
