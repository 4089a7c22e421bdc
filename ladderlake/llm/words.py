"""Words and lines of texts as array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters; everything else belongs to words.
WHITE_SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def compute_once(value: Column, body) -> Column:
    """``body`` of ``value``, bound to a lambda variable so that it is computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
