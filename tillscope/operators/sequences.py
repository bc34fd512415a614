"""Sequential pattern mining over sequences of any length.

A sequence is a row whose ``steps`` column is an array of item arrays. The three miners differ only in how they
extend a pattern on a sequence's timeline. Each sequence counts at most once towards a pattern's support.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_max,
    array_remove,
    arrays_overlap,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    explode_outer,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    unix_date,
    when,
)

from tillscope.functions.columns import let
from tillscope.functions.numbers import sum_or_zero
from tillscope.operators.growth import (
    ItemVocabulary,
    ExtendFn,
    build_item_vocabulary,
    grow_patterns,
    support,
)
from tillscope.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    choose_task_count,
)
from tillscope.operators.ranking import count_rows
from tillscope.operators.timelines import (
    all_steps_after,
    first_step_after,
    occurs_after,
    prune_steps,
    build_timeline,
)
from tillscope.workspace import materialize, materialize_measured

# Maximum number of steps, or pruned runs of steps, collected into one row at a time.
FAN_IN = 4096
# Up to this many items and candidate patterns, a single counting pass is faster than level-wise pruning.
MAX_LISTED_ITEMS = 32
MAX_LISTED_PATTERNS = 250_000


def build_sequences(
    steps: DataFrame, key: str, order: Sequence[str], item: str, max_items: int
) -> DataFrame:
    """Build one ``key, steps`` sequence per key, exactly preserving its patterns of up to ``max_items`` steps.

    Each row becomes a single-item step, sorted by ``order`` ascending, nulls first. ``steps`` is scanned more
    than once, so it should be materialized. Short sequences are collected and sorted in one shuffle. Long ones
    are never collected in full: sorted runs of steps are pruned in parallel, then merged and pruned again.
    """
    # Short runs gain little from pruning, so skipping them avoids the search for most sequences.
    pruned = when(
        size("steps") > 8 * max_items, prune_steps(col("steps"), max_items)
    ).otherwise(col("steps"))
    items = sort_array(collect_list(struct(*order, col(item).alias("_item"))))["_item"]
    sorted_steps = transform(items, lambda x: array(x)).alias("steps")

    hot_keys = count_rows(steps, [key]).where(col("n") > FAN_IN)
    hot_keys, (n_keys, n_rows) = materialize_measured(hot_keys, count("*"), F.sum("n"))
    projected = steps.select(*dict.fromkeys([key, *order, item]))
    short_df, long_df = (
        null_safe_join(projected, broadcast_if_small(hot_keys, n_keys), [key], how)
        for how in ("anti", "semi")
    )
    sequences = short_df.groupBy(key).agg(sorted_steps).withColumn("steps", pruned)
    if not n_keys:
        return sequences

    runs, max_run_id = _assign_run_ids(long_df, [key, *order], n_rows)
    runs = runs.groupBy(key, "run").agg(sorted_steps).withColumn("steps", pruned)
    merged_steps = flatten(
        sort_array(collect_list(struct("run", "steps")))["steps"]
    ).alias("steps")
    while max_run_id:
        runs = runs.groupBy(key, expr(f"run DIV {FAN_IN}").alias("joined")).agg(
            merged_steps
        )
        runs = runs.select(key, col("joined").alias("run"), pruned.alias("steps"))
        max_run_id = max_run_id // FAN_IN
    return sequences.unionByName(runs.drop("run"))


def sequential_patterns(
    sequences: DataFrame, min_support: float, max_items: int
) -> DataFrame:
    """Return ``items, freq, total`` for the sequential patterns with support of at least ``min_support``.

    Each item must occur in a later step than the previous one, with no limit on the gap.
    """
    records, vocabulary = _records(sequences.select("steps"), min_support, end=lit(0))
    if (
        vocabulary.size <= MAX_LISTED_ITEMS
        and 1 < vocabulary.size**max_items <= MAX_LISTED_PATTERNS
    ):
        counts = _count_all_patterns(records, vocabulary.size, max_items)
        total = lit(vocabulary.total).cast("bigint")
        patterns = materialize(
            counts.withColumn("total", total).where(support() >= min_support)
        )
    else:
        patterns = grow_patterns(
            materialize(records),
            vocabulary.total,
            _extend_by_step,
            min_support,
            max_items,
        )
    return patterns.withColumn("items", vocabulary.decode(col("items")))


def basket_patterns(
    events: DataFrame, key: str, day: str, item: str, min_support: float, max_items: int
) -> DataFrame:
    """Mine sequential patterns of itemsets, treating a key's items on the same day as one step.

    Returns ``steps, freq, total``, where ``steps`` is an array of sorted arrays with at most ``max_items``
    items in total.
    """
    sequences = _build_daily_histories(events, key, day, item).select("steps")
    records, vocabulary = _records(
        sequences, min_support, by_hash=True, ends=lit([0]), last=lit(-1)
    )

    def extension_mask(entry: Column, step: Column) -> Column:
        in_same_step = first_step_after(entry, step - 1) == step
        in_later_step = occurs_after(entry, step)
        return _bit_mask(entry["item"] * 2) * (
            in_same_step.cast("int") + 2 * in_later_step.cast("int")
        )

    # Only items that sort after the last item can extend its itemset, so clear the even bits up to and including its own.
    excluded_mask = (_bit_mask(col("last") * 2 + 1) - 1).bitwiseAND(
        0x5555_5555_5555_5555
    )
    next_item_mask = _NextItemMask(2 * vocabulary.size, extension_mask, excluded_mask)
    patterns = next_item_mask.grow(
        records, vocabulary.total, _extend_by_step_or_item, min_support, max_items
    )
    return patterns.select(
        transform(_split_steps(col("items")), vocabulary.decode).alias("steps"),
        "freq",
        "total",
    )


def gap_limited_patterns(
    events: DataFrame,
    key: str,
    day: str,
    item: str,
    max_gap: int,
    min_support: float,
    max_items: int,
) -> DataFrame:
    """Mine sequential patterns whose consecutive items are 1 to ``max_gap`` days apart.

    Returns ``items, freq, total``. The earliest occurrence of a pattern may have no extension within the gap,
    so every possible end day is tracked.
    """
    days = col("days")

    def last_step_in_gap(start: Column, index: Column) -> Column:
        return (
            index
            + 1
            + size(
                F.filter(
                    F.slice(days, index + 2, max_gap),
                    lambda later_day: later_day <= start + max_gap,
                )
            )
        )

    # A pattern can start anywhere, so the horizon of step 0 is the last step. No step can follow the last one.
    last_step = array(size("steps"))
    horizon = concat(last_step, transform(days, last_step_in_gap), last_step)
    compacted = _merge_isolated_days(
        _build_daily_histories(events, key, day, item), max_gap
    )
    sequences = compacted.select("steps", horizon.alias("horizon"))
    records, vocabulary = _records(sequences, min_support, by_hash=True, ends=lit([0]))

    def extension_mask(entry: Column, step: Column) -> Column:
        return _bit_mask(entry["item"]) * first_step_after(entry, step).between(
            1, col("horizon")[step]
        ).cast("int")

    next_item_mask = _NextItemMask(vocabulary.size, extension_mask, lit(0))
    patterns = next_item_mask.grow(
        records, vocabulary.total, _extend_within_gap, min_support, max_items
    )
    return patterns.withColumn("items", vocabulary.decode(col("items")))


def sequential_rules(patterns: DataFrame, min_confidence: float) -> DataFrame:
    """Derive ``antecedent, consequent, freq, confidence, lift`` rules, with each pattern's last step as the consequent."""
    n_steps = size("items")
    antecedents = patterns.select(
        col("items").alias("antecedent"), col("freq").alias("antecedent_freq")
    )
    consequents = patterns.where(n_steps == 1).select(
        col("items")[0].alias("consequent"),
        (col("freq") / col("total")).alias("consequent_share"),
    )
    rules = patterns.where(n_steps > 1).select(
        F.slice("items", 1, n_steps - 1).alias("antecedent"),
        element_at("items", -1).alias("consequent"),
        "freq",
    )
    confidence = col("freq") / col("antecedent_freq")
    lift = confidence / col("consequent_share")
    return (
        rules.join(antecedents, "antecedent")
        .where(confidence >= min_confidence)
        .join(consequents, "consequent")
        .select(
            "antecedent",
            "consequent",
            "freq",
            confidence.alias("confidence"),
            lift.alias("lift"),
        )
    )


@dataclass(frozen=True)
class _NextItemMask:
    """Encode a pattern's candidate extensions as a bitmask to avoid exploding the longest patterns into rows.

    ``follows`` returns the bits a timeline entry sets for a pattern ending at a given step. ``barred`` holds
    the bits excluded from a match regardless of where it ends.
    """

    n_bits: int
    follows: Callable[[Column, Column], Column]
    barred: Column

    def grow(
        self,
        records: DataFrame,
        total: int,
        extend: ExtendFn,
        min_support: float,
        max_items: int,
    ) -> DataFrame:
        """Grow patterns with ``extend``, using per-bit counters for the last item if the mask fits in a bigint."""
        if not 0 < self.n_bits < 63:
            return grow_patterns(
                materialize(records), total, extend, min_support, max_items
            )
        steps = sequence(
            lit(1), array_max(transform("timeline", lambda entry: size(entry["next"])))
        )
        step_masks = transform(
            steps,
            lambda step: _combine_bit_masks(
                "timeline", lambda entry: self.follows(entry, step)
            ),
        )
        materialized = materialize(records.withColumn("follows", step_masks))
        return grow_patterns(
            materialized, total, extend, min_support, max_items, finish=self._count
        )

    def _count(self, matches: DataFrame) -> DataFrame:
        mask = _combine_bit_masks(
            "ends", lambda end: element_at("follows", end)
        ).bitwiseAND(bitwise_not(self.barred))
        counters = array(
            *(
                expr(f"sum(weight * getbit(bits, {item}))")
                for item in range(self.n_bits)
            )
        )
        counts = (
            matches.withColumn("bits", mask)
            .groupBy("node")
            .agg(counters.alias("counters"))
        )
        return counts.select("node", posexplode("counters").alias("item", "weight"))


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def _combine_bit_masks(values: str, mask_fn: Callable[[Column], Column]) -> Column:
    """Return the bitwise OR of ``mask_fn`` applied to each element of the ``values`` array."""
    return aggregate(
        values, lit(0).cast("bigint"), lambda acc, value: acc.bitwiseOR(mask_fn(value))
    )


def _assign_run_ids(
    df: DataFrame, order: Sequence[str], n_rows: int
) -> tuple[DataFrame, int]:
    """Add a ``run`` ID that increases with ``order``, with at most ``FAN_IN`` rows per run. Also return its upper bound."""
    n_partitions = choose_task_count(df)
    runs_per_partition = n_rows // FAN_IN + 1
    # Salt the rows so that even large groups of duplicates are split. Range boundaries are sampled, so the
    # result is materialized to keep them stable across task retries.
    salted = df.withColumn("run", F.hash(monotonically_increasing_id()))
    partitioned = salted.repartitionByRange(
        n_partitions, *order, "run"
    ).sortWithinPartitions(*order)
    # The lower 33 bits of this ID are the row number within the partition.
    local_run_id = expr(f"monotonically_increasing_id() % {2**33} DIV {FAN_IN}")
    with_run_ids = partitioned.withColumn(
        "run", spark_partition_id().cast("bigint") * runs_per_partition + local_run_id
    )
    return materialize(with_run_ids), n_partitions * runs_per_partition - 1


def _build_daily_histories(
    events: DataFrame, key: str, day: str, item: str
) -> DataFrame:
    """Return one row per key with its sorted ``days`` and each day's sorted items as ``steps``.

    A key's events are collected in one shuffle and then split by day. Events are deduplicated map-side first,
    so even a hot key's shuffle size and memory use are bounded by the number of distinct days and items.
    """
    valid_events = events.select(key, unix_date(day).alias("day"), item).dropna(
        subset=["day", item]
    )
    event = struct("day", col(item).alias("item"))
    histories = valid_events.groupBy(key).agg(
        sort_array(collect_set(event)).alias("history")
    )
    history = col("history")
    starts = col("starts")

    def day_at(position: Column) -> Column:
        return element_at(history, position)["day"]

    def is_day_start(position: Column) -> Column:
        return when(position > 1, day_at(position) != day_at(position - 1)).otherwise(
            True
        )

    def get_day_items(start: Column, index: Column) -> Column:
        return F.slice(
            history, start, coalesce(get(starts, index + 1), size(history) + 1) - start
        )["item"]

    with_starts = histories.withColumn(
        "starts", F.filter(sequence(lit(1), size(history)), is_day_start)
    )
    return with_starts.select(
        transform(starts, day_at).alias("days"),
        transform(starts, get_day_items).alias("steps"),
    )


def _merge_isolated_days(sequences: DataFrame, max_gap: int) -> DataFrame:
    """Keep ``days`` and ``steps`` within ``max_gap`` of another day, and append the remaining items as an undated step.

    An isolated day only supports single-item patterns, for which dates and duplicates are irrelevant. Dropping
    them makes sequences shorter and more likely to deduplicate.
    """
    days = col("days")

    def has_neighbour(_: Column, index: Column) -> Column:
        return (
            least(
                days[index] - get(days, index - 1), get(days, index + 1) - days[index]
            )
            <= max_gap
        )

    isolated_items = sort_array(array_except(flatten("steps"), flatten("linked")))
    return sequences.withColumn("linked", F.filter("steps", has_neighbour)).select(
        F.filter(days, has_neighbour).alias("days"),
        concat("linked", array(isolated_items)).alias("steps"),
    )


def _records(
    sequences: DataFrame,
    min_support: float,
    by_hash: bool = False,
    **initial_state: Column,
) -> tuple[DataFrame, ItemVocabulary]:
    """Return distinct sequences with a ``weight``, an encoded ``timeline`` and ``initial_state``, plus the vocabulary.

    Rows are partitioned round-robin, or by hash if ``by_hash`` is set. Hash partitioning reuses the
    deduplication shuffle, unless the input needs more tasks than there are shuffle partitions.
    """
    n_tasks = choose_task_count(sequences)
    weighted = count_rows(sequences, sequences.columns, "weight")
    if by_hash:
        weighted = weighted.repartition(n_tasks, *sequences.columns)
    deduplicated, (total,) = materialize_measured(weighted, sum_or_zero("weight"))
    items = flatten("steps")
    vocabulary = build_item_vocabulary(deduplicated, total, items, min_support)
    timeline = build_timeline(col("steps"), vocabulary.within(items), vocabulary.code)
    partitioned = deduplicated if by_hash else deduplicated.repartition(n_tasks)
    return (
        partitioned.withColumns({"timeline": timeline, **initial_state}).drop("steps"),
        vocabulary,
    )


def _explode_entries_after(matches: DataFrame, step: Column) -> DataFrame:
    """Return one row per match and timeline ``entry`` whose item occurs after ``step``."""
    # With a plain explode, Spark infers a filter on the array and recomputes every timeline to evaluate it.
    return matches.withColumn("entry", explode_outer("timeline")).where(
        occurs_after(col("entry"), step)
    )


def _extend_by_step(matches: DataFrame) -> DataFrame:
    """Extend each match by one step. ``end`` is the earliest step at which the pattern is complete."""
    end, entry = col("end"), col("entry")
    return _explode_entries_after(matches, end).withColumns(
        {"item": entry["item"], "end": first_step_after(entry, end)}
    )


def _count_all_patterns(records: DataFrame, n_codes: int, max_items: int) -> DataFrame:
    """Return ``items, freq`` for all patterns in one scan without pruning. ``freq`` is null for unmatched patterns.

    Each prefix is encoded as an integer grouping key with one digit per item. The last item uses one counter
    per code, so the longest and most numerous patterns are not exploded into rows before aggregation.
    """
    last_step_by_item = expr(
        "map_from_arrays(timeline.item, transform(timeline, entry -> size(entry.next)))"
    )
    last_steps = {f"last_{code}": expr(f"last_of[{code}]") for code in range(n_codes)}
    counters = array(
        *(expr(f"sum(weight) FILTER (WHERE {last} > `end`)") for last in last_steps)
    )
    # A padding item (digit 0) left-pads shorter patterns. It can only match before the first real item.
    padded = expr(
        "concat(timeline, array(named_struct('item', -1, 'at', array(0), 'next', array(0))))"
    )
    matches = records.withColumn("last_of", last_step_by_item).withColumns(
        {"number": lit(0), "timeline": padded, **last_steps}
    )
    base, powers = n_codes + 1, range(max_items - 1)
    for _ in powers:
        matches = _extend_by_step(matches).withColumn(
            "number", col("number") * base + col("item") + 1
        )
    digits = [
        expr(f"int(number DIV {base**power} % {base}) - 1")
        for power in reversed(powers)
    ]
    counts = matches.groupBy("number").agg(counters.alias("counters"))
    counts = counts.select("number", posexplode("counters").alias("item", "freq"))
    return counts.select(
        array_remove(array(*digits, "item"), -1).alias("items"), "freq"
    )


def _extend_by_step_or_item(matches: DataFrame) -> DataFrame:
    """Extend each match by one item. ``ends`` lists its possible end steps and ``last`` is its last item.

    An item either starts a new step after the earliest end (sequence extension) or is added to the last step on
    a day that contains both (itemset extension). It is encoded as twice its code, plus 1 if it starts a step.
    """
    ends = col("ends")
    entry = col("entry")
    is_new_step = col("opens")
    can_extend_itemset = (entry["item"] > col("last")) & arrays_overlap(
        entry["at"], ends
    )
    # The last fallback is unreachable. It marks the array as non-nullable so Spark does not evaluate it twice.
    new_ends = coalesce(
        when(is_new_step, all_steps_after(entry, ends[0])),
        array_intersect(ends, entry["at"]),
        ends,
    )
    return (
        _explode_entries_after(matches, ends[0] - 1)
        .withColumn("opens", explode(lit([True, False])))
        .where(
            when(is_new_step, occurs_after(entry, ends[0])).otherwise(
                can_extend_itemset
            )
        )
        .withColumns(
            {
                "item": entry["item"] * 2 + is_new_step.cast("int"),
                "last": entry["item"],
                "ends": new_ends,
            }
        )
    )


def _split_steps(items: Column) -> Column:
    """Split a pattern encoded by :func:`_extend_by_step_or_item` into one array of item codes per step."""
    codes = transform(items, lambda item: shiftright(item, 1))
    starts = F.filter(
        sequence(lit(1), size(items)), lambda i: element_at(items, i) % 2 == 1
    )
    return transform(
        starts,
        lambda start, k: F.slice(
            codes, start, coalesce(get(starts, k + 1), size(items) + 1) - start
        ),
    )


def _extend_within_gap(matches: DataFrame) -> DataFrame:
    """Extend each match from its possible end steps, ``ends``. ``horizon[s]`` is the last step allowed to follow ``s``."""
    ends = col("ends")

    def get_reachable_steps(end: Column, index: Column) -> Column:
        # Stop at the next end step, whose own range covers the rest, to avoid duplicate steps.
        return array_remove(
            sequence(end, least(col("horizon")[end], get(ends, index + 1))), end
        )

    def build_extensions(reachable: Column) -> Column:
        entries = transform(
            "timeline",
            lambda entry: struct(
                entry["item"], array_intersect(reachable, entry["at"])
            ),
        )
        return when(size(reachable) > 0, entries)

    extended = inline(
        let(flatten(transform(ends, get_reachable_steps)), build_extensions)
    ).alias("item", "ends")
    return matches.select(*matches.drop("ends").columns, extended).where(
        size("ends") > 0
    )
