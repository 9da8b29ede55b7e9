"""Intermediate tables in the shared folder, and broadcasts behind a check of their size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.workspace import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """The rows written once to the shared folder and read back, so that a lost executor costs no recomputation."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(table: DataFrame, most_bytes: int = 64 << 20) -> DataFrame:
    """A stored table, marked for broadcast only if all its rows together take at most ``most_bytes``.

    The size is measured on the rows themselves. Above it the join is left to the planner, which shuffles
    both sides.
    """
    size = table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= most_bytes else table


def sampled(rows: DataFrame, most: int, total: int, *columns: str) -> DataFrame:
    """About ``most`` of the ``total`` rows, the same in every run: those with a small 64-bit hash of ``columns``."""
    if total <= most:
        return rows
    return rows.where(F.xxhash64(*columns) < F.lit((most << 64) // total - (1 << 63))).limit(2 * most)


def portions(texts: Iterable[str | None], characters: int = 500_000) -> Iterator[list[str | None]]:
    """The texts in order, in lists of about so many characters, so that arrays over them stay small."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text or "")
        if size >= characters:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def scored(score: Callable[[list[str | None]], pa.Array], returns: str, text: Column) -> Column:
    """``score`` over a text column. A task holds the strings of one portion at a time, however many rows it is sent."""

    @F.arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        found = [score(portion) for portion in portions(text.as_py() for text in texts)]
        return pa.concat_arrays(found or [score([])])

    return apply(text)
