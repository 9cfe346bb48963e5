"""Operators that prepare text, chats and embeddings as training data for language models.

Nothing else in the library depends on this package. Its modules are pickled by value and shipped
with each task, so executors need the dependencies of the ``llm`` extra but not the library itself.

Text operators take a DataFrame with ``doc_id`` and ``text`` and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 becomes the Unicode replacement character.
- Texts are processed in full. Task memory scales with the longest text, not the row count.
- Other columns are never read. An added column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
