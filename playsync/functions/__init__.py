"""Column functions: ID parsing, play dates, caller addresses and match keys."""

from playsync.functions.address import client_address
from playsync.functions.dates import (ZERO_TIME_SECONDS, format_played_date, is_rfc3339,
                                      played_epoch, played_instant)
from playsync.functions.keys import episode_match_key, key_tier, match_key, movie_match_key

__all__ = [
    "ZERO_TIME_SECONDS", "client_address", "episode_match_key", "format_played_date",
    "is_rfc3339", "key_tier", "match_key", "movie_match_key",
    "played_epoch", "played_instant",
]
