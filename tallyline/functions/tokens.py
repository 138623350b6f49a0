"""Tokenizers used by the word counts.

Two families:

* delimited: split on one separator; an empty line is one empty token, a line
  made only of separators has none, trailing separators are dropped and
  leading or inner empty fields are kept.
* whitespace: maximal runs of characters other than space, TAB, LF, CR and
  form feed.  Vertical tab and no-break space belong to tokens.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyline.functions.lines import _col, _quote

# Characters that separate whitespace tokens: space, TAB, LF, CR, form feed.
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def delimited_tokens(line: Column | str, sep: str = "\t") -> Column:
    """Array of tokens of a line split on ``sep`` with the rules above."""
    c = _col(line)
    q = _quote(sep)
    only_seps = c.rlike(r"\A(?:" + q + r")+\z")
    body = F.regexp_replace(c, "(?:" + q + r")+\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(only_seps, F.array().cast("array<string>"))
        .otherwise(F.split(body, q, -1))
    )


def whitespace_tokens(line: Column | str) -> Column:
    """Array of whitespace tokens; never holds an empty string."""
    return F.regexp_extract_all(_col(line), F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def last_whitespace_token(line: Column | str) -> Column:
    """The last whitespace token of a line, or the empty string when it has none."""
    return F.coalesce(F.try_element_at(whitespace_tokens(line), F.lit(-1)), F.lit(""))
