"""Operators that prepare text for training language models. No other package depends on them."""
