"""Suffix sums over a linked list whose elements lie on many machines.

Every element knows the element before and after it and carries weights.  In
each round the elements with a larger random number than both neighbours, a
third of them, hand their weights to the element before and leave the list.
Once the list fits a task, that task sums it up; the others then return in
reverse order, each with its own weight on top of the sum of the next element.
Each round moves a row per element left, so the whole takes a few times the
work of one round.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.context import new_work_dir

#: Elements that a single task sums up.
TASK_ELEMENTS = 50_000


def _sum_up(weights: Sequence[str]):
    def of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.concat([pd.DataFrame(columns=["item", "before", *weights]), *batches], ignore_index=True)
        items = [tuple(i.values()) for i in rest["item"]]
        before = [None if b is None else tuple(b.values()) for b in rest["before"]]
        place = {item: i for i, item in enumerate(items)}
        after = {b: i for i, b in enumerate(before) if b is not None}
        order, at = [], next((place[i] for i, b in zip(items, before) if b is None), None)
        while at is not None:
            order.append(at)
            at = after.get(items[at])
        ranked = rest.iloc[order[::-1]]
        yield pd.DataFrame({"item": ranked["item"], **{w: ranked[w].astype("int64").cumsum() for w in weights}})

    return of


def suffix_sums(elements: DataFrame, weights: Sequence[str], task_elements: int = TASK_ELEMENTS) -> DataFrame:
    """``item`` and, for each of ``weights``, its sum from there to the end.

    ``elements`` has ``item, before, after`` and the weights, which are whole
    numbers.  Items are structs without NULLs; ``before`` is NULL for the first
    element and ``after`` for the last.  All elements form one list.
    """
    spark, folder = elements.sparkSession, new_work_dir(elements.sparkSession, "list")
    columns = ["item", "before", "after", *weights]
    elements.select(columns).write.parquet(f"{folder}/list-0")
    rounds = 0
    while (left := spark.read.parquet(f"{folder}/list-{rounds}")).count() > task_elements:
        gone, stay = (left.where(c) for c in (_leaves(rounds), ~_leaves(rounds)))
        kind = elements.schema["item"].dataType
        none = F.lit(None).cast(kind)
        rows = stay.select("*", none.alias("new_before"), none.alias("new_after"))
        # Both neighbours of an element that leaves stay.
        rows = rows.unionByName(gone.select(
            F.col("before").alias("item"), none.alias("before"), none.alias("after"), *weights,
            none.alias("new_before"), F.col("after").alias("new_after")))
        rows = rows.unionByName(gone.select(
            F.col("after").alias("item"), none.alias("before"), none.alias("after"), *[F.lit(0).cast("long").alias(w) for w in weights],
            F.col("before").alias("new_before"), none.alias("new_after")))
        rows.groupBy("item").agg(
            F.coalesce(F.max("new_before"), F.max("before")).alias("before"),
            F.coalesce(F.max("new_after"), F.max("after")).alias("after"), *[F.sum(w).alias(w) for w in weights],
        ).write.parquet(f"{folder}/list-{rounds + 1}")
        rounds += 1
    schema = left.select("item", *weights).schema
    left.select("item", "before", *weights).repartition(1).mapInPandas(_sum_up(weights), schema).write.parquet(f"{folder}/sums/part={rounds}")
    for back in range(rounds - 1, -1, -1):
        known = spark.read.schema(schema).parquet(*[f"{folder}/sums/part={r}" for r in range(back + 1, rounds + 1)])
        gone = spark.read.parquet(f"{folder}/list-{back}").where(_leaves(back))
        nxt = known.select(F.col("item").alias("after"), *[F.col(w).alias(f"_{w}") for w in weights])
        sums = gone.join(nxt, "after").select("item", *[(F.col(w) + F.col(f"_{w}")).alias(w) for w in weights])
        sums.write.parquet(f"{folder}/sums/part={back}")
    return spark.read.schema(schema).parquet(*[f"{folder}/sums/part={r}" for r in range(rounds + 1)])


def _leaves(number: int):
    """Whether an element leaves the list in a round."""
    own, before, after = (F.xxhash64(c, F.lit(number)) for c in ("item", "before", "after"))
    inner = F.col("before").isNotNull() & F.col("after").isNotNull()
    return inner & (own > before) & (own > after)
