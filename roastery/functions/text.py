"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters and decimal digits; everything
# else is kept as a separator run.
_RUNS = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"
_WORD_START = r"^[\p{L}\p{Nd}]"


def title_case(text: Column | str) -> Column:
    """Upper-case the first character of every word and lower-case the rest.

    Unlike ``initcap``, a word starts after any character that is not a
    letter or digit, so ``o'NEIL ana-LU`` becomes ``O'Neil Ana-Lu``.  Blanks
    and punctuation stay where they were and NULL stays NULL.  The runs are
    split and rejoined with built-in array functions, so the expression stays
    inside whole-stage code generation.
    """
    c = F.col(text) if isinstance(text, str) else text
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 0)
    cased = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(_WORD_START),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(F.array_join(cased, ""))
