"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame with an integer `doc_id` column and a `text` column. Unless documented otherwise:

- null texts are treated as empty, and texts are always processed in full;
- every input row is a separate document, even if rows or ids are duplicated or an id is null;
- empty input produces an empty result with the usual schema;
- `with_...` functions preserve all columns except those their output overwrites, and `drop_...` functions
  leave the schema unchanged.
"""

from geodemand.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
