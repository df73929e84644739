"""Cross-server match keys.

A title is recognised on another server by its best external ID, else by a
descriptive fallback.  Only the best ID counts: a movie with IMDb and TMDb IDs
never shares a key with one that has only the TMDb ID.  Text is used exactly
(case, spaces, Unicode form and '_' included).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def movie_match_key() -> Column:
    """imdb_<id>, else tmdb_<id>, else name_<name>_<runtime>."""
    return F.coalesce(
        F.concat(F.lit("imdb_"), F.col("imdb_id").cast("string")),
        F.concat(F.lit("tmdb_"), F.col("tmdb_id").cast("string")),
        F.concat(F.lit("name_"), F.col("name"), F.lit("_"), F.col("runtime").cast("string")),
    )


def episode_match_key() -> Column:
    """imdb_, tmdb_, tvdb_<id>, else name_<name>_<series>_<season>_<runtime>."""
    return F.coalesce(
        F.concat(F.lit("imdb_"), F.col("imdb_id").cast("string")),
        F.concat(F.lit("tmdb_"), F.col("tmdb_id").cast("string")),
        F.concat(F.lit("tvdb_"), F.col("tvdb_id").cast("string")),
        F.concat(F.lit("name_"), F.col("name"), F.lit("_"), F.col("series_name"), F.lit("_"),
                 F.col("season_name"), F.lit("_"), F.col("runtime").cast("string")),
    )


def match_key() -> Column:
    """The key for either item type; a movie never matches an episode.

    Callers also join on ``item_type``, so equal key strings of a movie and
    an episode stay apart.
    """
    return F.when(F.col("item_type") == "Movie", movie_match_key()).otherwise(episode_match_key())


def key_tier() -> Column:
    """Which ID tier the match key came from: imdb, tmdb, tvdb or name."""
    return (F.when(F.col("imdb_id").isNotNull(), F.lit("imdb"))
            .when(F.col("tmdb_id").isNotNull(), F.lit("tmdb"))
            .when((F.col("item_type") != "Movie") & F.col("tvdb_id").isNotNull(), F.lit("tvdb"))
            .otherwise(F.lit("name")))
