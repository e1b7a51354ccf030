"""Operators that turn a crawled corpus into training data for language models.

Nothing else in the library depends on this subpackage. Its README describes each operator.

All operators follow the same conventions. Null text is treated as empty, and text is never truncated.
Duplicate rows are preserved and get identical results. Empty input produces empty output.
Other columns pass through unchanged, unless they share a name with an output column, which overwrites them.
"""
