"""Operators for preparing language-model training data: identifiers, near duplicates, language,
tokens, page text, toxicity, packing and vector search over large tables of documents."""
