"""Bounded-memory summaries: frequent tokens with a stated error."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.functions.lines import clean_line
from tallyline.functions.tokens import whitespace_tokens


def heavy_hitters(tokens: DataFrame, phi: float = 0.001, eps: float = 0.0001, token: str = "token") -> DataFrame:
    """``(word, n_estimate)`` for every token whose count may reach ``phi * N``.

    Every token with a true count of at least ``phi * N`` is returned, none
    below ``(phi - eps) * N``, and ``n_estimate`` lies in ``[n, n + eps*N]``.
    Spark's frequent-items sketch errs by at most 3.5 / size; at most
    ``1 / (phi - eps)`` tokens can pass.
    """
    if not 0 < eps < phi <= 1:
        raise ValueError("need 0 < eps < phi <= 1")
    most, size = math.ceil(1 / (phi - eps)), math.ceil(3.5 / eps)
    top = F.call_function("approx_top_k", F.col(token), F.lit(most), F.lit(max(most, size)))
    found = tokens.agg(top.alias("top"), F.count(token).alias("total"))
    items = found.select("total", F.inline("top").alias("word", "n_estimate"))
    return items.filter(F.col("n_estimate") >= phi * F.col("total")).select("word", "n_estimate")


def whitespace_token_column(lines: DataFrame) -> DataFrame:
    """One ``token`` row per whitespace token of every line (CR and BOM removed)."""
    return lines.select(F.explode(whitespace_tokens(clean_line("line"))).alias("token"))
