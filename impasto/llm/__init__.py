"""Text preprocessing for language model training: filtering, deduplication, scanning and tokenization.

Unless documented otherwise, each operator takes a DataFrame with an integer `doc_id` and a string `text`,
and returns one row per input row. All operators process texts without truncation, treat null text as
empty, and return an empty DataFrame for empty input. Operators that add columns overwrite input
columns with the same names; operators with their own output schema ignore all other input columns.

Nothing else in Impasto depends on this package.
"""
