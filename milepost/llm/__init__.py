"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents or pages and return it with additional columns. All follow
these conventions, with operator-specific cases covered in their docstrings:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Text is never truncated. Offsets are zero-based, end-exclusive and measured in code points.
- Other columns pass through, including nulls. Output columns overwrite those with the same name.
- Duplicate rows get identical results, and an empty input produces an empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
