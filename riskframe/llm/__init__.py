"""Text corpus preparation for LLM training: cleaning, deduplication, scoring and tokenization.

Each operator takes a DataFrame and returns it with added columns. All follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Texts are never truncated.
- Each input row produces one output row, even if its id is null or duplicated. Empty input produces
  empty output with the same schema.
- Other columns pass through unchanged. An input column named like an output column is overwritten.
- Operators that compute corpus statistics scan their input more than once, so it must not change
  between scans. They join their results back on id and content.

The rest of the library does not depend on this package.
"""
