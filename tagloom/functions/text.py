"""Text normalisation and review tokenising as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the Unicode sense (as str.strip understands it), including
# the ideographic space and the ASCII file/group/record/unit separators.
_WS = r"[\s\x{1c}-\x{1f}\x{85}]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), _STRIP, "")


def norm(c: str | Column) -> Column:
    """Trimmed and lower-cased; the canonical form of tag families and values."""
    return F.lower(strip_ws(c))


def is_blank(c: str | Column) -> Column:
    c = _col(c)
    return c.isNull() | (strip_ws(c) == "")


def norm_text(value: str) -> str:
    """Driver-side twin of :func:`norm` for query parameters."""
    return value.strip().lower()


HAN_RUN = r"^\p{IsHan}"
TEXT_RUNS = r"(\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+)"

# A token run is either a maximal run of Han characters or a maximal run of
# other letters and digits; everything else only separates. The tokenizer is
# one SQL expression so that a saved ML pipeline (SQLTransformer) can carry it.
TOKENIZE_SQL = (
    r"filter(flatten(transform("
    r"regexp_extract_all(coalesce({col}, ''), '(\\p{{IsHan}}+|[\\p{{L}}\\p{{N}}&&[^\\p{{IsHan}}]]+)', 1), "
    r"r -> CASE WHEN r RLIKE '^\\p{{IsHan}}' "
    r"THEN transform(sequence(1, greatest(length(r) - 1, 1)), i -> substring(r, i, 2)) "
    r"ELSE array(lower(r)) END)), t -> length(t) > 1)"
)


def tokenize_sql(col: str, stop_words: list[str] | None = None) -> str:
    """SQL text of :func:`tokenize` over column ``col``."""
    expr = TOKENIZE_SQL.format(col=col)
    if stop_words:
        quoted = ", ".join("'" + w.replace("\\", "\\\\").replace("'", "\\'") + "'" for w in sorted(set(stop_words)))
        expr = f"filter({expr}, t -> NOT array_contains(array({quoted}), t))"
    return expr


def tokenize(c: str | Column, stop_words: list[str] | None = None) -> Column:
    """Word tokens of a text: Han runs as overlapping two-character pieces.

    Non-Han runs are one lower-cased token each; a Han run of length k gives
    its k-1 bigrams in order. One-character tokens are dropped, then stop
    words. NULL or blank text gives an empty array.
    """
    if isinstance(c, str):
        return F.expr(tokenize_sql(f"`{c}`", stop_words))
    tokens = F.filter(
        F.flatten(
            F.transform(
                F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(r"(\p{IsHan}+|[\p{L}\p{N}&&[^\p{IsHan}]]+)"), 1),
                lambda r: F.when(
                    r.rlike(r"^\p{IsHan}"),
                    F.transform(F.sequence(F.lit(1), F.greatest(F.length(r) - 1, F.lit(1))), lambda i: F.substring(r, i, 2)),
                ).otherwise(F.array(F.lower(r))),
            )
        ),
        lambda t: F.length(t) > 1,
    )
    if stop_words:
        stop = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
        tokens = F.filter(tokens, lambda t: ~F.array_contains(stop, t))
    return tokens
