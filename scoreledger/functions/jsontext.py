"""Strict JSON validity and JSON rendering of feature rows.

Spark's lenient JSON readers accept scalars, trailing text and single quotes, so validity is checked in
three steps that all stay inside built-in expressions:

1. the first non-space character must be ``{`` or ``[``;
2. the text is parsed inside a wrapper array ``[<text>,"<md5 of text>"]`` -- trailing text, a second
   top-level value or a stray bracket either breaks the parse or shifts the second element;
3. the wrapper's second element must equal the md5, so the text was exactly one value.

Repeated object keys are accepted (the session enables ``spark.sql.variant.allowDuplicateKeys``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .keys import _col, null_if_not_finite

# JSON white space: space, tab, line feed, carriage return.
_FIRST_TOKEN = r"^[ \t\n\r]*(.)"


def _wrapped(t: Column):
    digest = F.md5(t)
    wrapped = F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), digest, F.lit('"]')))
    first = F.regexp_extract(t, _FIRST_TOKEN, 1)
    ok = first.isin("{", "[") & F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == digest, F.lit(False))
    return wrapped, first, F.coalesce(ok, F.lit(False))


def is_strict_json(text) -> Column:
    """TRUE for NULL or one JSON object or array with optional white space around it."""
    t = _col(text)
    _, _, ok = _wrapped(t)
    return F.when(t.isNull(), F.lit(True)).otherwise(ok)


def is_json_object(text) -> Column:
    """TRUE when the text is one strict JSON object (NULL is not an object)."""
    t = _col(text)
    _, first, ok = _wrapped(t)
    return t.isNotNull() & ok & (first == "{")


def with_json_object(df, text: str, out: str):
    """``df`` plus column ``out``: the parsed value (a variant) of ``text`` when it is one strict JSON
    object, else NULL.

    The text is parsed once, in its own projection; Spark keeps that projection separate because its
    result is used twice, so the parse is not repeated per use.
    """
    t = F.col(text)
    digest = F.md5(t)
    staged = df.select(
        "*",
        F.try_parse_json(F.concat(F.lit("["), t, F.lit(',"'), digest, F.lit('"]'))).alias("_json_wrapped"),
        digest.alias("_json_digest"),
        F.regexp_extract(t, _FIRST_TOKEN, 1).alias("_json_first"),
    )
    echoed = F.try_variant_get(F.col("_json_wrapped"), "$[1]", "string") == F.col("_json_digest")
    ok = (F.col("_json_first") == "{") & F.coalesce(echoed, F.lit(False))
    value = F.when(ok, F.try_variant_get(F.col("_json_wrapped"), "$[0]", "variant"))
    return staged.withColumn(out, value).drop("_json_wrapped", "_json_digest", "_json_first")


def features_json(columns: list[str]) -> Column:
    """One JSON object per row holding every named column; NULL, NaN and infinities become null."""
    fields = [null_if_not_finite(F.col(c)).alias(c) for c in columns]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
