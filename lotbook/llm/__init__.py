"""Operators that prepare text and page corpora for language-model training."""
