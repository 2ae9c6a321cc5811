"""Operators that prepare a text corpus for training a language model. Nothing else in the library depends on them.

Unless an operator documents otherwise, words are delimited by ASCII whitespace (space and U+0009 to U+000D).
"""
