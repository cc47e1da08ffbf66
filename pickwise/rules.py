"""Domain constants and default settings."""

from datetime import datetime
from typing import NamedTuple

# Number of most recent matches in a player's history.
HISTORY_LENGTH = 50
# A champion-role pair needs strictly more games than this to be included in the meta.
MIN_GAMES = 100
# Number of roles searched and champions recommended per player.
FAVORITE_ROLES = 2
RECOMMENDATIONS = 3

# Catalog features range from 0 to FEATURE_SCALE. LEVEL_THRESHOLDS separate low, medium and high.
FEATURES = ("attack", "defense", "magic", "difficulty")
STYLES = ("attack", "defense", "magic")
FEATURE_SCALE = 10
LEVEL_THRESHOLDS = (4, 7)

# Per-participant match metrics, and the subset reported in profiles.
COUNTERS = (
    "kills",
    "deaths",
    "assists",
    "damage_dealt",
    "damage_taken",
    "gold",
    "vision",
)
PERFORMANCE_COUNTERS = ("kills", "assists", "vision")

# Constants used in match documents. All bots share one player id.
ROLES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")
TEAMS = (100, 200)
TEAM_SIZE = 5
RANKED = "RANKED"
BOT = "BOT"

# Fallback lane for champions that match no lane rule.
DEFAULT_LANE = "Other"

# Pinned catalog version and base URL for champion images.
ASSET_VERSION = "15.10.1"
ASSET_BASE_URL = "https://assets.example/cdn"

# Train/test split time in UTC. Models and backtests train on earlier data and are evaluated on the rest.
CUTOFF = datetime(2025, 6, 1)


class Weights(NamedTuple):
    """Weights of the recommendation score terms. Field names match the terms' column names."""

    similarity: float = 0.4
    win_rate: float = 0.4
    popularity: float = 0.1
    difficulty_fit: float = 0.1


DEFAULT_WEIGHTS = Weights()
SCORE_TERMS = Weights._fields
