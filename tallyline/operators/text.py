"""Tokenizing and counting text lines.

Inputs are line tables (``source_file, line_no, line``) or any frame with a
``line`` column.  Counting is a plain ``groupBy().count()``: Spark adds the
map-side partial aggregate itself, so frequent words such as ``the`` are
pre-summed in every task before the shuffle and a hot word never lands in one
task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.functions.lines import clean_line
from tallyline.functions.tokens import delimited_tokens, last_whitespace_token, whitespace_tokens
from tallyline.session import checkpoint
from tallyline.sources.tables import key_value_lines

SENSITIVE_GROUP = "Sensitive Words"


def _clean(lines: DataFrame) -> Column:
    return clean_line("line")


def explode_delimited(lines: DataFrame, sep: str = "\t", keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per ``sep``-separated token: ``(*keep, idx, token)``.

    An empty line is one empty token, a line of separators none, trailing
    separators are dropped; no trimming or case change.
    """
    cols = [c for c in keep if c in lines.columns]
    return lines.select(*cols, F.posexplode(delimited_tokens(_clean(lines), sep)).alias("idx", "token"))


def explode_whitespace(lines: DataFrame, keep: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """One row per whitespace token: ``(*keep, idx, token)``; blank lines give none."""
    cols = [c for c in keep if c in lines.columns]
    return lines.select(*cols, F.posexplode(whitespace_tokens(_clean(lines))).alias("idx", "token"))


def count_tokens(tokens: DataFrame, token: str = "token", by: Sequence[str] = ()) -> DataFrame:
    """``(*by, word, n)``: occurrences of each token."""
    return tokens.groupBy(*by, F.col(token).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def word_count_delimited(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """``(word, n)`` over ``sep``-separated tokens."""
    toks = lines.select(F.explode(delimited_tokens(_clean(lines), sep)).alias("token"))
    return count_tokens(toks)


def word_count_whitespace(lines: DataFrame) -> DataFrame:
    """``(word, n)`` over whitespace tokens."""
    toks = lines.select(F.explode(whitespace_tokens(_clean(lines))).alias("token"))
    return count_tokens(toks)


def word_count_per_file(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """``(source_file, word, n)``: tab-token counts kept apart per input file."""
    toks = lines.select("source_file", F.explode(delimited_tokens(_clean(lines), sep)).alias("token"))
    return count_tokens(toks, by=("source_file",))


# Characters that separate words of prose and comma-separated files alike.
RELEVANCE_WORD_PATTERN = r"[^ \t\n\r\f,]+"


def file_word_relevance(lines: DataFrame) -> DataFrame:
    """``(source_file, word, n, files, relevance)``: what each file is about.

    ``relevance`` is the word's count in the file times the natural logarithm
    of all files over the files that hold the word, so a word found in every
    file weighs 0.  The per-file counts are kept once and serve both sides of
    the join.
    """
    words = F.regexp_extract_all(_clean(lines), F.lit(RELEVANCE_WORD_PATTERN), 0)
    counts = checkpoint(count_tokens(lines.select("source_file", F.explode(words).alias("token")), by=("source_file",)))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.select("source_file").distinct().count()
    relevance = F.col("n") * F.log(F.lit(float(all_files)) / F.col("files"))
    return counts.join(spread, "word").select("source_file", "word", "n", "files", relevance.alias("relevance"))


# Log-likelihood ratio that chance alone reaches once in a thousand pairs.
CHANCE_LIMIT = 10.83


def word_collocations(lines: DataFrame, least: float = CHANCE_LIMIT) -> DataFrame:
    """``(first, second, n, strength)``: neighbouring words that meet more often than chance explains.

    ``strength`` is the log-likelihood ratio of the pair against independent
    words.  Pairs are counted once; the counts of their words are sums of that
    table, so the text is read once.
    """
    words = lines.select(F.regexp_extract_all(_clean(lines), F.lit(RELEVANCE_WORD_PATTERN), 0).alias("words")).filter(F.size("words") > 1)
    others = F.size("words") - 1
    both = F.arrays_zip(F.slice("words", F.lit(1), others).alias("first"), F.slice("words", F.lit(2), others).alias("second"))
    pairs = checkpoint(words.select(F.inline(both)).groupBy("first", "second").agg(F.count(F.lit(1)).alias("n")))
    begin = pairs.groupBy("first").agg(F.sum("n").alias("f"))
    end = pairs.groupBy("second").agg(F.sum("n").alias("s"))
    total = pairs.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    n, f, s, every = F.col("n"), F.col("f"), F.col("s"), F.lit(total)
    share = lambda a, b: a.cast("double") * b / total
    expected = share(f, s)
    cells = ((n, expected), (f - n, share(f, every - s)), (s - n, share(every - f, s)), (every - f - s + n, share(every - f, every - s)))
    strength = 2 * sum((F.when(o > 0, o * F.log(o / e)).otherwise(0.0) for o, e in cells), F.lit(0.0))
    scored = pairs.join(begin, "first").join(end, "second").filter(n > expected)
    return scored.select("first", "second", "n", strength.alias("strength")).filter(F.col("strength") >= least)


def merge_partial_counts(counts: DataFrame, word: str = "word", n: str = "n") -> DataFrame:
    """Sum partial ``(word, n)`` counts into final counts (the combiner/reducer step)."""
    return counts.groupBy(word).agg(F.sum(n).cast("bigint").alias("n"))


def word_count_combined(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Partial counts per file, then merged: equals :func:`word_count_delimited`."""
    return merge_partial_counts(word_count_per_file(lines, sep).select("word", "n"))


def last_token_count(lines: DataFrame) -> DataFrame:
    """``(word, n)``: each line counts only its last whitespace token; a blank line counts ``""``.

    The counts sum to the number of lines.
    """
    return lines.groupBy(last_whitespace_token(_clean(lines)).alias("word")).agg(F.count(F.lit(1)).alias("n"))


def line_contains(terms: Sequence[str], line: Column) -> list[Column]:
    return [F.count_if(line.contains(F.lit(t))).alias(f"term_{i}") for i, t in enumerate(terms)]


def count_matching_lines(lines: DataFrame, terms: Sequence[str] = ("hello",)) -> DataFrame:
    """``(counter_group, counter_name, n)``: lines holding each term as a case-sensitive substring.

    One aggregate pass over all terms; a line counts once per term, and a term
    without a match still gets a row with 0.
    """
    if not terms:
        raise ValueError("at least one term is needed")
    line = clean_line("line", bom=False)
    agg = lines.agg(*line_contains(terms, line))
    pairs = [F.struct(F.lit(t).alias("counter_name"), F.col(f"term_{i}").alias("n")) for i, t in enumerate(terms)]
    return agg.select(F.explode(F.array(*pairs)).alias("c")).select(
        F.lit(SENSITIVE_GROUP).alias("counter_group"),
        F.col("c.counter_name").alias("counter_name"),
        F.col("c.n").cast("bigint").alias("n"),
    )


def word_count_with_line_counter(lines: DataFrame, term: str = "hello", sep: str = "\t"):
    """Word count plus, in the same pass, the number of lines holding ``term``.

    Returns ``(counts, observation)``; the counter is read from
    ``observation.get`` once an action on ``counts`` has run.  The observed
    metric sits under the aggregate, so the input is scanned exactly once.
    """
    from pyspark.sql import Observation

    obs = Observation("sensitive_words")
    line = clean_line("line", bom=False)
    observed = lines.observe(obs, F.count_if(line.contains(F.lit(term))).alias(term))
    return word_count_delimited(observed, sep), obs


def key_value_token_ones(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Map-only: each line gives ``(side=key, token=key, 1)`` and ``(side=value, token=value, 1)``.

    No aggregation and no shuffle: the plan is scan, project, generate.
    """
    kv = key_value_lines(lines.withColumn("line", _clean(lines)), sep)
    sides = F.array(
        F.struct(F.lit("key").alias("side"), F.col("key").alias("token")),
        F.struct(F.lit("value").alias("side"), F.col("value").alias("token")),
    )
    return kv.select("source_file", "line_no", F.inline(sides), F.lit(1).cast("bigint").alias("n"))


def mixed_input_word_count(kv_lines: DataFrame, csv_lines: DataFrame, sep: str = "\t") -> DataFrame:
    """One count over two inputs read their own way, unioned before a single aggregate.

    Key/value lines give their key and whole value as tokens; comma lines give
    comma-separated tokens with the delimited rules.
    """
    kv = key_value_lines(kv_lines.withColumn("line", _clean(kv_lines)), sep)
    kv_tokens = kv.select(F.explode(F.array("key", "value")).alias("token"))
    csv_tokens = csv_lines.select(F.explode(delimited_tokens(_clean(csv_lines), ",")).alias("token"))
    return count_tokens(kv_tokens.unionByName(csv_tokens))


def route_by_prefix(counts: DataFrame, prefixes: Sequence[str] = ("hello",), word: str = "word") -> DataFrame:
    """Add ``route``: the first prefix the word starts with (case-sensitive), else the word."""
    route = F.col(word)
    for p in reversed(list(prefixes)):
        route = F.when(F.col(word).startswith(F.lit(p)), F.lit(p)).otherwise(route)
    return counts.select(route.alias("route"), "*")


# Characters that never appear in a route folder's literal name.
_UNSAFE_FOLDER_CHARS = r"[\x00-\x1f/\\%:*?\"<>|#{}\[\]^=~\x7f]"
_MAX_FOLDER_BYTES = 120


def route_folder(route: str = "route") -> Column:
    """A folder name for a route: the route itself when short and safe, else ``h-<sha256>``.

    File systems cap a name at 255 bytes and some characters are escaped or
    forbidden, while routes can be any token.  The route stays in the rows.
    """
    r = F.col(route)
    literal = (F.octet_length(r).between(1, _MAX_FOLDER_BYTES)) & ~r.rlike(_UNSAFE_FOLDER_CHARS) & ~r.startswith("h-")
    return F.when(literal, r).otherwise(F.concat(F.lit("h-"), F.sha2(r, 256)))


def split_two_ways(counts: DataFrame, predicate: Column | None = None, names: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Add ``output``: ``names[0]`` where ``predicate`` holds, else ``names[1]``.

    The default rule sends words that sort before ``n`` (by UTF-8 bytes) to the
    first output.  Every word lands in exactly one output.
    """
    pred = predicate if predicate is not None else (F.col("word") < F.lit("n"))
    return counts.select(F.when(F.coalesce(pred, F.lit(False)), F.lit(names[0])).otherwise(F.lit(names[1])).alias("output"), "*")
