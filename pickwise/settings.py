"""Recommender configuration, validated and passed to jobs as a single immutable object."""

import math
import re
import tomllib
from dataclasses import dataclass, fields
from pathlib import Path
from typing import Self

from pickwise import rules
from pickwise.rules import Weights
from pickwise.sources.schemas import DUMP_FIELDS, DocumentFields

_MIN_VALUES = {
    "history_length": 1,
    "min_games": 0,
    "favorite_roles": 1,
    "recommendations": 1,
}
_SECTION_TYPES = {"weights": Weights, "document_fields": DocumentFields}


@dataclass(frozen=True)
class Settings:
    """Recommender settings. The defaults produce the standard recommendations.

    `distinct_champions` prevents recommending the same champion to a player twice. `normalize_names` reconciles
    champion name variants in matches and the dump with the catalog; without it, names must match exactly. If
    `bucketed_matches` or `match_store` is set, documents are read from that path instead of the `matches` table.
    `document_fields` gives the field paths for raw JSON documents whose schema differs from the dump's.
    """

    history_length: int = rules.HISTORY_LENGTH
    min_games: int = rules.MIN_GAMES
    favorite_roles: int = rules.FAVORITE_ROLES
    recommendations: int = rules.RECOMMENDATIONS
    weights: Weights = rules.DEFAULT_WEIGHTS
    distinct_champions: bool = False
    normalize_names: bool = False
    bucketed_matches: str = ""
    match_store: str = ""
    document_fields: DocumentFields = DUMP_FIELDS
    asset_version: str = rules.ASSET_VERSION
    asset_base_url: str = rules.ASSET_BASE_URL

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if type(value) is not field.type:
                raise ValueError(
                    f"{field.name} must be of type {field.type.__name__}, not {value!r}"
                )
            if field.name in _MIN_VALUES and value < _MIN_VALUES[field.name]:
                raise ValueError(
                    f"{field.name} must be at least {_MIN_VALUES[field.name]}"
                )
        if not all(
            isinstance(weight, int | float) and math.isfinite(weight)
            for weight in self.weights
        ):
            raise ValueError("weights must be finite numbers")
        if not all(
            isinstance(path, str) and re.fullmatch(r"\w+(\.\w+)*", path)
            for path in self.document_fields
        ):
            raise ValueError(
                "document_fields must be field names, or paths of them joined by dots"
            )
        if self.bucketed_matches and self.match_store:
            raise ValueError("Set only one of bucketed_matches and match_store")

    @classmethod
    def load(cls, path: str) -> Self:
        """Load settings from a TOML file. Omitted keys keep their defaults."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        unknown_keys = config.keys() - {field.name for field in fields(cls)}
        for name, section_type in _SECTION_TYPES.items():
            if not isinstance(config.setdefault(name, {}), dict):
                raise ValueError(
                    f"{name} must be a table with any of the keys {', '.join(section_type._fields)}"
                )
            unknown_keys |= config[name].keys() - section_type._fields
        if unknown_keys:
            raise ValueError(f"Unknown settings: {', '.join(sorted(unknown_keys))}")
        return cls(
            **config
            | {
                name: section_type(**config[name])
                for name, section_type in _SECTION_TYPES.items()
            }
        )


DEFAULTS = Settings()
