"""Running a per-model operator over another grouping column."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_any_column(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Gives an operator over requests, grouped by `chute_id`, the option `by`.

    `by` names the column that takes the model id's place, such as `user_id` or the `model_name` of a
    trace whose ids were replaced; the result carries that name. Rows without a value are left out.
    """

    @functools.wraps(operator)
    def run(requests: DataFrame, *args, by: str = "chute_id", **options) -> DataFrame:
        if by == "chute_id":
            return operator(requests, *args, **options)
        grouped = requests.where(F.col(by).isNotNull()).withColumn("chute_id", F.col(by))
        return operator(grouped, *args, **options).withColumnRenamed("chute_id", by)

    return run
