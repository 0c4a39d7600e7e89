"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions; each module documents any additional behaviour.

- Null text is treated as an empty string. Texts are always read in full, so a task's memory usage
  scales with its longest text rather than its partition size.
- An output column overwrites any input column of the same name. All other input columns pass
  through unchanged, regardless of their names.
- Empty input produces an empty result with the usual output schema.
"""
