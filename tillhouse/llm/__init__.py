"""Prepare training data from a raw text corpus: filtering, deduplication, packing and output.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- null text is treated as an empty string, and empty input produces an empty result;
- there is one output row per input row, including duplicate rows and rows with null ids;
- other columns are ignored, regardless of name. Functions that filter or rewrite documents pass
  them through unchanged.
"""
