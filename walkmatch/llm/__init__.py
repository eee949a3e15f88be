"""Text corpus preparation for language model training.

- Text extraction: ``warc`` and ``derivatives`` for web archives, ``main_text`` for HTML pages.
- Scoring and filtering: ``quality_rules``, ``quality_classifier``, ``toxicity`` and ``katz``.
- Deduplication and cleaning: ``near_duplicates``, ``decontamination`` and ``pii``.
- Training data mixing: ``mixing``.

``queries`` applies each of these to the tables in a data directory. The rest of the library does
not depend on this subpackage.
"""
