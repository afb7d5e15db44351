"""Language identification using unigram models over a fixed, shared subword vocabulary.

Each language's model assigns a probability to every subword piece. A text's probability is the sum
over all its segmentations (Kudo, "Subword Regularization", 2018). ``lattice`` computes that sum, and
``identifier`` trains and applies the models.
"""
