"""Operators that prepare a large text corpus for language-model training."""
