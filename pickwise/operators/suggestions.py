"""'Did you mean' suggestions: fuzzy-match the handle of a failed request to the most likely known handle.

Handles are normalized by lowercasing and removing whitespace. Each is expanded into all patterns with one
wildcard substituted or inserted, and two handles share a pattern if and only if their edit distance is at
most 1. So only the best handle per pattern needs to be kept, and no pairwise comparison is required.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    desc,
    length,
    lit,
    lower,
    posexplode,
    regexp_replace,
    split,
    xxhash64,
)

from pickwise.operators.joins import HotKeys, join_lookup, prefilter
from pickwise.operators.ordered import with_position
from pickwise.operators.relational import first_per_group, repartition_for_fanout
from pickwise.sources.scratch import materialize


def suggest_handles(requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Return each requested `handle` that matches no account, with its `requests` count and any `suggestion`.

    A known handle with the same normalized form has 0 `edits` and ranks above one that is 1 edit away. Ties
    are broken by highest request count, then by name. `owners` is the output of `get_handle_owners`.
    Pattern rows carry a handle's sort position instead of its text, so the cost is linear in its length.
    """
    request_counts = (
        requests.filter("handle IS NOT NULL")
        .groupBy("handle")
        .agg(count("*").alias("requests"))
    )
    handles = with_position(request_counts.join(owners, "handle", "full"), ["handle"])
    unmatched = handles.filter("player_id IS NULL").drop("player_id")
    known = handles.filter("player_id IS NOT NULL")
    query_patterns = materialize(
        _build_wildcard_patterns(unmatched).select("position", "pattern"), "patterns"
    )
    known_patterns = _build_wildcard_patterns(known).selectExpr(
        "pattern", "position AS suggested", "edits", "requests AS popularity"
    )
    order_by = ["edits", desc("popularity"), "suggested"]
    best_per_pattern = first_per_group(
        prefilter(known_patterns, query_patterns, "pattern"), ["pattern"], order_by
    )
    # The join can be skewed, as many unmatched handles can share a pattern. Hint a sort-merge join because size
    # estimates ignore the number of patterns per handle.
    candidates = HotKeys(query_patterns, ["pattern"]).join(
        query_patterns, best_per_pattern.hint("merge")
    )
    suggestions = materialize(
        first_per_group(candidates, ["position"], order_by), "suggestions"
    )
    handle_lookup = known.selectExpr(
        "position AS suggested", "handle AS suggestion", "player_id"
    )
    return unmatched.join(
        join_lookup(suggestions, handle_lookup, ["suggested"]), "position", "left"
    ).select("handle", "requests", "suggestion", "player_id", "edits")


def _build_wildcard_patterns(handles: DataFrame) -> DataFrame:
    """Build a hashed `pattern` for each normalized handle (0 `edits`) and each of its wildcard variants (1).

    Prefixes are hashed character by character from the start and suffixes from the end, so all patterns derive
    from two cumulative XORs. A trailing space is a sentinel for insertion after the last character.
    """
    normalized = regexp_replace(lower("handle"), r"\p{IsWhite_Space}", "")
    handle_window = Window.partitionBy("position")
    prefix_window = handle_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = handle_window.orderBy("to_go").rowsBetween(
        Window.unboundedPreceding, 0
    )
    variants_sql = """
        stack(
            3,
            if(place = 0, rest, NULL), 0,
            xxhash64(place, before, rest), 1,
            if(to_go > 0, xxhash64(place, before, rest ^ xxhash64(to_go, letter)), NULL), 1
        ) AS (pattern, edits)
    """
    characters = posexplode(split(concat("plain", lit(" ")), "")).alias(
        "place", "letter"
    )
    return (
        repartition_for_fanout(
            handles.select("position", "requests", normalized.alias("plain")),
            ["position"],
        )
        .withColumn("length", length("plain"))
        .select("position", "requests", "length", characters)
        .withColumn("to_go", col("length") - col("place"))
        .withColumn("before", bit_xor(xxhash64("place", "letter")).over(prefix_window))
        .withColumn("rest", bit_xor(xxhash64("to_go", "letter")).over(suffix_window))
        .selectExpr("position", "requests", variants_sql)
        .filter("pattern IS NOT NULL")
    )
