"""Path and name handling for landing files and tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_upper(col: Column) -> Column:
    """Upper-case ASCII letters only; other characters are kept as they are."""
    return F.translate(col, LOWER, UPPER)


def file_name(path: Column) -> Column:
    """Last path segment."""
    return F.element_at(F.split(path, "/"), -1)


def folder_date(path: Column) -> Column:
    """The date of the ``yyyy_MM_dd`` folder that holds a file."""
    token = F.regexp_extract(path, r"/([0-9]{4}_[0-9]{2}_[0-9]{2})/[^/]*$", 1)
    return F.try_to_date(F.when(token != "", token), "yyyy_MM_dd")


def feed_name(path: Column) -> Column:
    """Feed of a file: last segment, cut before its first dot, date suffix removed, upper-cased."""
    stem = F.substring_index(file_name(path), ".", 1)
    return ascii_upper(F.regexp_replace(stem, r"_[0-9]{8}$", ""))


def raw_table_name(base: Column, calc_dt: Column) -> Column:
    """``<FEED>_<yyyyMMdd>_RAW``."""
    return F.concat(base, F.lit("_"), F.date_format(calc_dt, "yyyyMMdd"), F.lit("_RAW"))


def hist_table_name(base: Column) -> Column:
    """``<FEED>_HIST``."""
    return F.concat(base, F.lit("_HIST"))


def landing_folder(root: str, calc_dt) -> str:
    """``<root>/yyyy_MM/yyyy_MM_dd/`` for a business date."""
    import datetime as dt
    d = dt.date.fromisoformat(str(calc_dt))
    return f"{root.rstrip('/')}/{d:%Y_%m}/{d:%Y_%m_%d}/"
