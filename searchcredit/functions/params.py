"""Lookups in the analytics export's repeated key/value parameter bag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _bag(params: Column | str) -> Column:
    return F.col(params) if isinstance(params, str) else params


def event_param(key: str, slot: str, params: Column | str = "event_params") -> Column:
    """The ``slot`` of the first bag entry whose key is ``key``, in array order.

    A missing key or slot gives NULL, and a repeated key takes its first entry.
    The lookup reads the bag as parallel arrays of keys and of one value slot,
    which needs no lambda (so it is code-generated) and lets the Parquet scan
    skip the value slots no job reads.
    """
    bag = _bag(params)
    position = F.array_position(bag.getField("key"), key)
    return F.get(bag.getField("value").getField(slot), (position - 1).cast("int"))


def param_pairs(slot: str, params: Column | str = "event_params") -> Column:
    """The bag as an array of ``(k, v)`` structs: each entry's key and its ``slot``.

    ``inline`` of it gives one row per entry; built from the parallel arrays,
    it needs no lambda and reads only the key and that slot.
    """
    bag = _bag(params)
    return F.arrays_zip(bag.getField("key").alias("k"), bag.getField("value").getField(slot).alias("v"))
