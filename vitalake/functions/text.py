"""Text comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


DOTLESS = "\ufdd0"  # stands for the dotless i meanwhile, as its upper case is that of i; the code point is never text


def fold_case(text: Column) -> Column:
    """``text`` for comparison without case: sharp s is ``ss``, both forms of the Greek sigma are one, dotless i is not i."""
    folded = F.replace(F.lower(F.upper(F.translate(text, "ı", DOTLESS))), F.lit("ß"), F.lit("ss"))
    return F.translate(folded, f"ς{DOTLESS}", "σı")
