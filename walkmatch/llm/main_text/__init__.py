"""Extract the main text of HTML pages by classifying DOM nodes with gradient-boosted trees.

``extractor`` is the Spark job. It parses pages with ``dom``, computes node features with
``features`` and trains with ``boosting``, optionally on the labelled pages from ``layouts``.
"""
