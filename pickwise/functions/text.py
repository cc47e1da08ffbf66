"""String expressions for names, handles, tags, versions and image URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from pickwise.rules import ASSET_BASE_URL

_OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def name_key(name: Column, keep_digits: bool = False) -> Column:
    """Normalize a name to a lowercase join key, keeping only a-z and 0, or a-z and 0-9 with `keep_digits`."""
    return regexp_replace(lower(name), "[^a-z0-9]" if keep_digits else "[^a-z0]", "")


def parse_handle(handle: Column) -> Column:
    """Parse `Name#TAG` into a struct of name and tag, untrimmed; null unless there is exactly one '#'."""
    parts = struct(
        substring_index(handle, "#", 1).alias("name"),
        substring_index(handle, "#", -1).alias("tag"),
    )
    return when(regexp_count(handle, lit("#")) == 1, parts)


def patch_of(version: Column) -> Column:
    """Extract the major.minor prefix of a version ('15.10' for '15.10.675.2'), or null if there is none."""
    return regexp_substr(version, lit(r"^[0-9]+\.[0-9]+"))


def split_tags(tags: Column) -> Column:
    """Split comma-separated text into trimmed, non-empty tags, preserving order. Null gives an empty array."""
    parts = split(coalesce(tags, lit("")), ",")
    return array_remove(
        transform(parts, lambda tag: regexp_replace(tag, _OUTER_WHITE_SPACE, "")), ""
    )


def join_labels(labels: Column, separator: str = ",") -> Column:
    """Join labels in order. A null label becomes an empty string, preserving its position."""
    return array_join(labels, separator, "")


def splash_url(champion_id: Column, base_url: str = ASSET_BASE_URL) -> Column:
    """Return the URL of a champion's full-size splash image."""
    return concat(lit(f"{base_url}/img/champion/splash/"), champion_id, lit("_0.jpg"))


def icon_url(
    champion_id: Column, version: str, base_url: str = ASSET_BASE_URL
) -> Column:
    """Return the URL of a champion's icon for the given catalog version."""
    return concat(lit(f"{base_url}/{version}/img/champion/"), champion_id, lit(".png"))
