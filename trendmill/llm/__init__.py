"""Text corpus preprocessing for language model training. See README.md in this directory.

Every operator takes a DataFrame and returns its rows with columns added. An output column replaces
any input column of the same name; all other columns pass through unchanged, regardless of name.
Unless documented otherwise, null text is treated as empty, text is never truncated, duplicate rows
get identical results, and empty input produces empty output.
"""

from trendmill.session import register_module_by_value

register_module_by_value(__name__)
