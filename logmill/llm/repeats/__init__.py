"""Long repeated passages, found with enhanced suffix arrays.

``segments`` cuts the corpus so that equal passages meet in one small bucket, ``intervals`` scans a
bucket's suffix array for maximal repeats, and ``search`` is the job around the two. ``removal``
cuts the repeats out of the texts, and ``groups`` lists them with all their occurrences.
"""
