"""Text pieces as SQL expressions that compile to fast code.

Replacing single characters and splitting at one literal space take a fraction
of the time of the same work with regular expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The characters `[\x20\x09-\x0D]`.
WHITE = " \t\n\x0b\f\r"
PUNCTUATION = ".,;:!?\"'()"


def without(text: Column, characters: str) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def split_words(text: Column) -> Column:
    """The words between white space, none for an empty text."""
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), WHITE[1:], text)
    return F.array_remove(F.split(spaced, " "), "")


def split_lines(text: Column) -> Column:
    """The lines that hold a word, unchanged."""
    return F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(WHITE)) != "")
