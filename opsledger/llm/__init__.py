"""Operators that turn raw web text into training data for language models: cleaning,
token counts, deduplication, scoring, language and toxicity labels, web archives and packing."""
