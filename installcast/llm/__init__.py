"""Operators that prepare text corpora for language models. Nothing else in the library imports them."""
