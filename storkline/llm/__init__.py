"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and packing.

Operators take `documents`, a DataFrame with `doc_id` (bigint) and `text`. Unless documented otherwise:

- Null text is treated as empty, and texts are never truncated.
- `doc_id` may be null or duplicated. Every input row is accounted for, and null ids sort last.
- Empty input produces empty output.
- Other columns are ignored, regardless of name. Operators that return documents pass them through.
"""
