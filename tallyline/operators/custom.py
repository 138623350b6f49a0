"""User code over records and groups.

* :func:`flat_map_rows` runs a Python function on every record, each call
  returning zero or more output records.  Records travel in Arrow batches.
* :func:`reduce_groups` runs user code on each group, optionally in a given
  order, without ever holding a whole group: the input is range-sorted on
  ``keys + order`` (a hot group spans several tasks), every task folds each
  Arrow batch's piece of a group at once and merges the folded rows as it goes,
  and a second step merges what several tasks left of one group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyline.operators.ordering import with_spread
from tallyline.session import checkpoint

# Folded pieces of one group that a task holds before it merges them.
HELD_PIECES = 64


def _schema(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: T.StructType | str) -> DataFrame:
    """Apply ``fn(record) -> iterable of output tuples`` to every record.

    Values reach ``fn`` as plain Python objects: integers keep every digit and
    NULL is ``None``.  ``schema`` names the output columns in tuple order.
    Narrow: no shuffle.
    """
    out_schema = _schema(schema)
    arrow = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [out for record in batch.to_pylist() for out in fn(record)]
            columns = [pa.array([row[i] for row in rows], field.type) for i, field in enumerate(arrow)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return df.mapInArrow(run, out_schema)


def _fold_pieces(keys: list[str], names: list[str], fold, merge):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        current, held, at_edge = None, [], True

        def merged() -> pd.DataFrame:
            return held[0] if len(held) == 1 else merge(current, pd.concat(held, ignore_index=True))[names]

        def finished(at_edge: bool) -> pd.DataFrame:
            return merged().assign(**dict(zip(keys, current)), _task=task, _at_edge=at_edge)

        for pdf in batches:
            done = []
            # Rows arrive sorted, so a group's rows lie together.
            for key, piece in pdf.groupby(keys, sort=False, dropna=False):
                if key != current:
                    if held:
                        done.append(finished(at_edge))
                        at_edge = False
                    current, held = key, []
                held.append(fold(key, piece.reset_index(drop=True))[names])
                if len(held) == HELD_PIECES:
                    held = [merged()]
            if done:
                yield pd.concat(done, ignore_index=True)
        if held:
            yield finished(True)

    return run


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    fold: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    merge: Callable[[tuple, pd.DataFrame], pd.DataFrame],
    schema: T.StructType | str,
    order_by: Sequence[str] = (),
    origin: Sequence[str] = (),
) -> DataFrame:
    """Turn each group of rows into output records with user code.

    ``fold(key, rows)`` receives a contiguous, ordered piece of one group and
    returns rows of ``schema`` (keys excluded).  ``merge(key, rows)`` receives
    such rows of neighbouring pieces in group order and returns rows of the
    same form; it must be associative.  The result has the keys first.

    ``origin`` names columns that tell equal rows apart, so that a value with
    very many copies is spread over tasks.  Keys are never NULL.
    """
    keys = list(keys)
    out = _schema(schema)
    names = out.fieldNames()
    key_fields = [df.schema[k] for k in keys]
    if origin:
        df = with_spread(df, origin).drop(*origin)
        ordered = df.orderBy(*keys, *order_by, "_spread").drop("_spread")
    else:
        ordered = df.orderBy(*keys, *order_by)
    marks = [T.StructField("_task", T.LongType()), T.StructField("_at_edge", T.BooleanType())]
    pieces = checkpoint(ordered.mapInPandas(_fold_pieces(keys, names, fold, merge), T.StructType([*out.fields, *key_fields, *marks])))

    def finish(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.sort_values("_task", kind="stable")[names].reset_index(drop=True)
        return merge(key, rows)[names].assign(**dict(zip(keys, key)))[[*keys, *names]]

    # Only the first and the last group of a task can go on in another one.
    across = pieces.filter("_at_edge").groupBy(*keys).applyInPandas(finish, T.StructType([*key_fields, *out.fields]))
    return pieces.filter("NOT _at_edge").select(*keys, *names).unionByName(across)


# An ordered reducer: per group of (a, b) pairs in b order, the number of
# values, the first and last value and the number of runs of equal values.
def fold_value_runs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    b = rows["b"].to_numpy()
    runs = 1 + int((b[1:] != b[:-1]).sum())
    return pd.DataFrame({"n_values": [len(b)], "min_b": [b[0]], "max_b": [b[-1]], "distinct_b": [runs]})


def merge_value_runs(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
    # A run that goes on in the next piece was counted in both.
    cut_runs = int((pieces["max_b"].to_numpy()[:-1] == pieces["min_b"].to_numpy()[1:]).sum())
    return pd.DataFrame(
        {
            "n_values": [int(pieces["n_values"].sum())],
            "min_b": [pieces["min_b"].iloc[0]],
            "max_b": [pieces["max_b"].iloc[-1]],
            "distinct_b": [int(pieces["distinct_b"].sum()) - cut_runs],
        }
    )


VALUE_RUNS = "n_values bigint, min_b bigint, max_b bigint, distinct_b bigint"


def group_value_summary(pairs: DataFrame, origin: Sequence[str] = ()) -> DataFrame:
    """Per ``a``: ``n_values, min_b, max_b, distinct_b`` computed by an ordered user reducer."""
    pairs = pairs.select("a", "b", *origin)
    return reduce_groups(pairs, ["a"], fold_value_runs, merge_value_runs, VALUE_RUNS, order_by=["b"], origin=origin)


def traffic_direction_records(rec: dict) -> list[tuple]:
    """User mapper: one valid traffic record becomes an ``up`` and a ``down`` record."""
    return [
        (rec["source_file"], rec["line_no"], rec["subscriber"], "up", rec["up_packets"], rec["up_payload"]),
        (rec["source_file"], rec["line_no"], rec["subscriber"], "down", rec["down_packets"], rec["down_payload"]),
    ]


TRAFFIC_DIRECTION_SCHEMA = (
    "source_file string, line_no bigint, subscriber string, direction string, packets bigint, payload bigint"
)
