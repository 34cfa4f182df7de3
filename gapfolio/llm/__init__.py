"""Prepare text corpora for language model training: filtering, deduplication, scanning, tokenization and archiving.

Operators take a DataFrame and the names of its ID and text columns. Unless documented otherwise:

- each input row produces one output row, including duplicate rows and rows with null IDs;
- null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD;
- other columns pass through, except that an output column replaces an input column of the same name;
- texts are processed whole regardless of length, so each text must fit in a task's memory;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this subpackage.
"""
