"""Prepare text for training language models: from web pages and chats to token ids.

Conventions for all operators in this package:

- Operators read only the specified columns, so other columns may have any name. Those that
  evaluate rows return the id and results for every input row, including duplicates. Those named
  `drop_*` return the retained rows with every column unchanged.
- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are always processed whole. Task memory scales with the longest text, not partition size.
- Empty input produces an empty result.
"""
