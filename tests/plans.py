"""Looking at physical plans."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def explain(rows: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as printed:
        rows.explain(mode)
    return printed.getvalue()


def assert_scalable_plan(
    rows: DataFrame, reduced_per_station: bool = False
) -> DataFrame:
    """No Python, no product, no global window, and no window over all of a station's rows.

    `reduced_per_station` allows the last for a query that first cuts each station to a few rows.
    """
    plan = explain(rows)
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)
    assert not re.search(r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specified)", plan)
    if not reduced_per_station:
        orders = re.findall(r"Window \[.*\], \[station_id#\d+\](?:, \[(\w+))?", plan)
        assert set(orders) <= {
            "_chunk"
        }, "only summaries of chunks may meet per station"
    return rows
