"""Words of a text as a search compares them: whatever their case, accents and punctuation."""

from __future__ import annotations

from unicodedata import category, normalize

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


def terms_of(text: str) -> list[str]:
    """Distinct runs of letters and digits, decomposed, without marks, and case-folded.

    Typographic apostrophes join what they stand between, as in names.
    """
    plain = "".join(c for c in normalize("NFKD", text.replace("’", "")) if category(c)[0] != "M")
    return sorted(set("".join(c if category(c)[0] in "LN" else " " for c in plain.casefold()).split()))


@pandas_udf(ArrayType(StringType()))
def search_terms(texts: pd.Series) -> pd.Series:
    """The terms of each text; null has none. Spark can't decompose Unicode, so Python does, a batch at a time."""
    return texts.fillna("").map(terms_of)
