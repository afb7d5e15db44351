"""Text corpus preprocessing for language model training.

Nothing else in the library imports this package. Unless an operator documents otherwise:

- Each input row is a separate document, even if its ID is null or duplicated.
- Null text is treated as empty, and texts are processed without truncation.
- Empty input produces an empty result with the usual schema.
- Operators that add columns replace those with the same name and preserve the rest. Operators that
  return a new table read only the ID and text columns, so other column names cannot collide.

Unless these settings are already configured, the operators lower Spark's Arrow batch size to 8 MB
and enable skew join handling. Results are evaluated lazily, so neither setting is restored.
"""
