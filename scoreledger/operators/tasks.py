"""Functions that run inside Spark tasks (Python workers).

This module is pickled by value, so executors run these functions without needing the library
installed; they import only numpy, pandas and pyspark, which every PySpark worker has.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GAP_SCHEMA = "kind STRING, part INT, a BIGINT, b BIGINT"


def scan_gaps(batches):
    """Runs of missing ids inside one range partition of sorted ids, plus the partition's bounds."""
    import numpy as np
    import pandas as pd
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    first = last = None
    for pdf in batches:
        ids = pdf["id"].to_numpy(dtype="int64")
        if ids.size == 0:
            continue
        if first is None:
            first = int(ids[0])
        run = ids if last is None else np.concatenate([[last], ids])
        at = np.nonzero(np.diff(run) > 1)[0]
        if at.size:
            yield pd.DataFrame({"kind": "gap", "part": part, "a": run[at] + 1, "b": run[at + 1] - 1})
        last = int(run[-1])
    if first is not None:
        yield pd.DataFrame({"kind": ["bounds"], "part": [part], "a": [first], "b": [last]})
