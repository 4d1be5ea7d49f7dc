"""Preparation of text corpora for language-model training: token counts,
deduplication, quality rules, personal data, chat formatting, packing,
scoring, tokenizing and vector search."""
