"""Extract metadata from snapshot file names.

Observation files are named `buoy_STATION_STAMP.parquet` and forecast files
`marine_STAMP.parquet`. Matching is case-sensitive and ignores parent directories.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, split_part, substring_index

from spindrift.functions.time import parse_pull_stamp

SUFFIX = ".parquet"

# A literal snapshot file name prefix, or a sequence of alternative prefixes.
Prefix = str | Sequence[str]


def base_name(path: Column) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def is_snapshot_name(path: Column, prefix: Prefix) -> Column:
    """Return whether the base name matches `PREFIX*.parquet`."""
    return base_name(path).rlike(_build_prefix_pattern(prefix)) & path.endswith(SUFFIX)


def station_from_path(path: Column) -> Column:
    """Extract the station ID (the base name's second `_` token) as text to keep leading zeros."""
    return split_part(base_name(path), lit("_"), lit(2))


def issued_at_from_path(path: Column, prefix: Prefix) -> Column:
    """Parse the issue time; return null unless the base name is `PREFIX` + stamp + `.parquet`."""
    pattern = rf"{_build_prefix_pattern(prefix)}(\d{{8}}T\d{{6}}Z){re.escape(SUFFIX)}\z"
    return parse_pull_stamp(regexp_extract(base_name(path), pattern, 1))


def _build_prefix_pattern(prefix: Prefix) -> str:
    prefixes = [prefix] if isinstance(prefix, str) else prefix
    return rf"\A(?:{'|'.join(map(re.escape, prefixes))})"
