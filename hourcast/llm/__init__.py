"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame of documents and follow these conventions:

- Texts are processed in full, and a null text is treated as empty.
- Annotation operators return one row per input row, including duplicates. Other columns pass
  through, except that an output column replaces any input column of the same name.
- Empty input produces an empty result with the usual schema.
- Results do not depend on input order or partitioning. The input may be read more than
  once, so it must be deterministic.
- Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
