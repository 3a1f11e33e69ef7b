"""Text corpus preprocessing for language-model training.

The operators take documents (``doc_id``, ``text``), web pages (``page_id``, ``url``, ``html``) or embeddings
(``vec_id``, ``embedding``), and handle edge cases consistently. Each row is a separate record, even if its id is null
or duplicated. Null text is treated as empty, and text is never truncated. Empty input produces an empty result. Extra
columns are ignored regardless of their names, and functions that filter or replicate rows pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
