"""Text expressions: normalisation, keyword categories, field splitting,
decimal commas and CSV quoting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: str | Column, fold_yo: bool = True, strip: str = "(),") -> Column:
    """Lower-case, fold ``ё`` to ``е`` and delete every character of
    ``strip``; all other characters, spaces included, are kept."""
    out = F.lower(_col(c))
    if fold_yo:
        out = F.replace(out, F.lit("ё"), F.lit("е"))
    if strip:
        out = F.translate(out, strip, "")
    return out


def keyword_matches(texts: DataFrame, text_col: str, rules: DataFrame,
                    keyword_col: str = "keyword", gram: int = 3) -> DataFrame:
    """All (text, rule) pairs where the rule's keyword is a substring of the
    text.

    Each keyword is keyed by its first ``gram`` characters (the whole keyword
    when shorter) and each text is exploded into its substrings of length 1 to
    ``gram`` at every position, so the pairing is an equi-join whose size
    grows with text length, not with texts x rules.  The substring test then
    confirms each candidate."""
    keyed = rules.withColumn("_key", F.substring(F.col(keyword_col), 1, gram)) \
                 .withColumn("_klen", F.length("_key"))
    t = F.col(text_col)
    grams = (texts.select(text_col).where(t.isNotNull()).distinct()
             .select(text_col, F.explode(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))))
                     .alias("_pos"))
             .select(text_col, F.explode(F.sequence(F.lit(1), F.lit(gram))).alias("_klen"), "_pos")
             .select(text_col, "_klen", F.substring(t, F.col("_pos"), F.col("_klen")).alias("_key"))
             .where(F.length("_key") == F.col("_klen"))
             .distinct())
    return (grams.join(keyed, ["_key", "_klen"])
                 .where(F.contains(t, F.col(keyword_col)))
                 .drop("_key", "_klen"))


def split_fields(c: str | Column, sep: str, positions: list[int],
                 limit: int = -1, trim: bool = True, prefix_len: int | None = None,
                 joiner: str | None = None) -> list[Column] | Column:
    """Bounded split of text on a literal separator and pick fields by
    0-based position (null when absent), optionally trimmed and cut to a
    prefix; with ``joiner`` the picked fields are joined into one key."""
    import re
    parts = F.split(_col(c), re.escape(sep), limit)
    picked = []
    for p in positions:
        f = F.get(parts, p)
        if trim:
            f = F.trim(f)
        if prefix_len is not None:
            f = F.substring(f, 1, prefix_len)
        picked.append(f)
    return F.concat_ws(joiner, *picked) if joiner is not None else picked


def parse_decimal_comma(c: str | Column, precision: int = 18, scale: int = 4) -> Column:
    """Text with a decimal comma ('55,0324') as a decimal; bad text is null."""
    return F.translate(_col(c), ",", ".").try_cast(f"decimal({precision},{scale})")


def csv_field(c: str | Column) -> Column:
    """Minimal CSV quoting: wrap a field holding a comma, a double quote or a
    line break in double quotes, doubling inner quotes; others pass as is."""
    t = _col(c)
    quoted = F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(t.rlike('[,"\\r\\n]'), quoted).otherwise(t)


def letter_terms(c: str | Column) -> Column:
    """Array of the maximal runs of Unicode letters in the text."""
    return F.regexp_extract_all(_col(c), F.lit(r"\p{L}+"), 0)
