"""Operators that prepare text corpora for training language models.

Input DataFrames need a ``text`` column. Operators that compare documents also need an integer ``doc_id``.
Unless documented otherwise, each operator:

- Preserves all input rows, including duplicates, and appends its output columns. Empty input produces empty output.
- Treats null text as an empty string and processes text of any length without truncation.
- Passes other columns through without reading them, overwriting any that share a name with an output column.
"""

from clicktide.session import register_module_by_value

register_module_by_value(__name__)
