"""Count distinct search sessions in a stream as additive increments."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from searchtide.operators.combine import aggregate


def flag_first_occurrences(
    searches: DataFrame, group_keys: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    """Flag each group and search ID with 1 for every condition it first meets in this batch.

    Intended for update output mode. `dropDuplicates` would send all of a session's duplicates to
    one task, whereas an aggregation combines them before the shuffle. First occurrences are
    detected with `current_timestamp()`, which is fixed per micro-batch and stable across retries.
    """
    time_exprs = {
        name: f"if({condition}, batch_time, NULL)"
        for name, condition in conditions.items()
    }
    sessions = aggregate(
        searches.selectExpr("*", "current_timestamp() AS batch_time"),
        [*group_keys, "search_id"],
        {
            name: f"if(min({expr}) = max({expr}), min({expr}), NULL)"
            for name, expr in time_exprs.items()
        },
    )
    flag_exprs = [
        f"if(search_id IS NOT NULL AND {name} = current_timestamp(), 1L, 0L) AS {name}"
        for name in conditions
    ]
    return sessions.selectExpr(*group_keys, *flag_exprs)
