"""Seeded uniform choice of one candidate per event, with replacement.

Sorting the candidates randomly for every event would cost a sort per
event.  Instead candidates are numbered 0..k-1 once (dense keys, no single
partition), each event draws ``hash(seed, event) mod k``, and one
equi-join on the number attaches the pick.  Draws are uniform and
independent per event, and identical at any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimloom.functions.draws import uniform_index
from dimloom.operators.keys import dense_keys


def random_pick(events: DataFrame, event_id: str, candidates: DataFrame, candidate_id: str,
                seed: int, tag: str = "pick", picked_col: str = "picked") -> DataFrame:
    """Each event with one candidate id drawn uniformly (events keep all columns).

    With no candidates, no event gets a pick and the result is empty.
    """
    numbered = dense_keys(candidates.select(candidate_id).distinct(), [candidate_id], "_n")
    k = numbered.count()
    if k == 0:
        return events.withColumn(picked_col, F.lit(None).cast("long")).limit(0)
    draws = events.withColumn("_n", uniform_index(seed, tag, k, F.col(event_id)) + 1)
    return (draws.join(numbered.withColumnRenamed(candidate_id, picked_col), "_n")
            .drop("_n"))
