"""Words and batches of text as the operators here read them.

A word is a run of bytes other than ASCII white space (tab, line feed, vertical
tab, form feed, carriage return, space), which is what ``bytes.split`` gives;
UTF-8 never uses those bytes inside a longer character. Texts therefore travel
as their UTF-8 bytes and are never decoded unless characters matter.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = b"\t\n\x0b\x0c\r "


def utf8_rows(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes, None where null."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_null(column.type):
        return [None] * len(column)
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def word_ids(words: list[bytes]) -> tuple[np.ndarray, int]:
    """Each word's number, equal for equal words, and how many different words there are."""
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), len(numbers)


def most_frequent(counted: DataFrame, count: str, most: int) -> DataFrame:
    """All rows of ``counted`` above a count, the lowest that leaves at most ``most`` of them; counts are compared in steps of a few percent."""
    level = F.floor(16 * F.log2(count))
    least, room = None, most
    for step, n in sorted(counted.groupBy(level).count().collect(), reverse=True):
        if n > room:
            break
        least, room = step, room - n
    return counted.where(level >= least if least is not None else F.lit(False))
