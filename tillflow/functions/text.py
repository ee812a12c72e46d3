"""Text normalisation of names and categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def title_case(c: str | Column) -> Column:
    """Upper first letter and lower rest of each word, whatever white space parts them; spacing kept."""
    words = F.split(F.col(c) if isinstance(c, str) else c, r"(?<=[\s\u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000])")
    return F.array_join(F.transform(words, F.initcap), "")


def normalize_case(df: DataFrame, columns: list[str], style: str = "title") -> DataFrame:
    """Title-case or lower-case ``columns``; synonyms and padding are left as they are."""
    fn = {"title": title_case, "lower": lambda c: F.lower(F.col(c))}[style]
    return df.withColumns({c: fn(c) for c in columns})
