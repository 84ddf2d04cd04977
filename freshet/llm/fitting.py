"""Fit small models on the executors, since fitting needs far more memory than the resulting model."""

import pickle
from collections.abc import Callable
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame

Model = TypeVar("Model")


def fit_per_group(
    df: DataFrame, key: str, fit: Callable[[pa.Table], Model]
) -> dict[Any, Model]:
    """Fit one model per distinct value of ``key``. The caller must bound the size of ``df``."""

    def fit_group(group: pa.Table) -> pa.Table:
        return pa.table({"model": [pickle.dumps((group[key][0].as_py(), fit(group)))]})

    return dict(
        pickle.loads(row.model)
        for row in df.groupBy(key).applyInArrow(fit_group, "model binary").collect()
    )
