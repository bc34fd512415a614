"""Timelines: inverted indexes from each item in a sequence to its steps (the id-lists of SPADE, Zaki 2001).

A timeline is an array of ``item, at, next`` entries. ``at`` lists the 1-based steps that contain the item.
``next[s]`` is the index in ``at`` of the first occurrence after step ``s``; ``next`` ends once none remain.
Finding an item's next occurrence, if any, is therefore a constant-time lookup.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    element_at,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from tillscope.functions.columns import let


def build_timeline(
    steps: Column, items: Column, encode: Callable[[Column], Column] = lambda item: item
) -> Column:
    """Build the timeline of the distinct ``items`` in the nested array ``steps``, labelling entries with ``encode``."""
    step_numbers = sequence(lit(1), size(steps))

    def build_entry(item: Column) -> Column:
        def index_positions(positions: Column) -> Column:
            spans = transform(
                positions,
                lambda step, i: array_repeat(
                    i, step - coalesce(get(positions, i - 1), lit(0))
                ),
            )
            return struct(
                encode(item).alias("item"),
                positions.alias("at"),
                flatten(spans).alias("next"),
            )

        return let(
            F.filter(
                step_numbers, lambda step: array_contains(element_at(steps, step), item)
            ),
            index_positions,
        )

    return transform(items, build_entry)


def occurs_after(entry: Column, step: Column) -> Column:
    """Return whether the entry's item occurs after ``step``."""
    return size(entry["next"]) > step


def first_step_after(entry: Column, step: Column) -> Column:
    """Return the first step after ``step`` that contains the entry's item, or 0 if there is none."""
    return coalesce(get(entry["at"], get(entry["next"], step)), lit(0))


def all_steps_after(entry: Column, step: Column) -> Column:
    """Return all steps after ``step`` that contain the entry's item, or null if there are none."""
    return F.slice(entry["at"], get(entry["next"], step) + 1, size(entry["at"]))


def prune_steps(steps: Column, max_items: int) -> Column:
    """Prune the nested array ``steps`` to those needed to match patterns of up to ``max_items`` single items.

    A pattern can always be matched greedily by taking the earliest matching step, so a step is only needed
    if a greedy match reaches it within ``max_items`` transitions (Simon's congruence; Fleischer and
    Kufleitner 2018). With ``a`` distinct items, fewer than ``comb(a + max_items, max_items)`` steps remain.
    """

    def find_reachable_steps(entries: Column) -> Column:
        def advance(ends: Column, _: Column) -> Column:
            next_steps = transform(
                entries,
                lambda entry: transform(ends, lambda end: first_step_after(entry, end)),
            )
            return array_union(ends, flatten(next_steps))

        return aggregate(array_repeat(lit(0), max_items), lit([0]), advance)

    reachable_steps = let(
        build_timeline(steps, array_distinct(flatten(steps))), find_reachable_steps
    )
    return transform(
        sort_array(array_remove(reachable_steps, 0)),
        lambda step: element_at(steps, step),
    )
