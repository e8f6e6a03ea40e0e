"""Text preprocessing for language-model training: filtering, deduplication, scanning and tokenisation.

Documents are DataFrames with an integer ``doc_id`` and a string ``text``. Unless an operator states otherwise:

- null text is treated as an empty string, and text is never truncated;
- each row is a separate document, even if its id is null or the row is a duplicate;
- other columns pass through, except that an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
