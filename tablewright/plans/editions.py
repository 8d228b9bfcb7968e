"""Albums that are wholly on another album of the same artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import folded_text
from tablewright.sources.store import TableStore
from tablewright.sources.tables import read_table


def contained_albums(albums: DataFrame, tracks: DataFrame) -> DataFrame:
    """Pairs of an artist's albums where every song of the first is also on the second.

    Songs are an album's different track names; case and extra spaces don't matter, and albums without songs or
    artist are in no pair. An album can only be on one that has its rarest song, so only albums that share
    this song meet, not all albums of an artist. Their songs in common are then counted row by row.
    """
    store = TableStore(albums.sparkSession)
    titles = albums.select("album_id", "title", folded_text("artist").alias("artist"))
    songs = tracks.select("album_id", folded_text("name").alias("song")).dropna().distinct()
    songs = store.staged("songs", songs.join(titles.select("album_id", "artist").dropna(), "album_id"))
    sizes = songs.groupBy("album_id").agg(F.count("*").alias("songs"))
    shared = songs.groupBy("artist", "song").agg(F.count("*").alias("albums"))
    # By album, as an album's songs are few however many albums an artist has.
    rarest = songs.join(shared, ["artist", "song"]).groupBy("album_id", "artist").agg(F.min(F.struct("albums", "song")).alias("rarest"))
    rarest = rarest.filter("rarest.albums > 1").select("album_id", "artist", "rarest.song").join(sizes, "album_id")
    others = songs.join(sizes, "album_id").select("artist", "song", F.col("album_id").alias("in_album_id"), F.col("songs").alias("in_songs"))
    pairs = rarest.join(others, ["artist", "song"]).filter("album_id <> in_album_id and songs <= in_songs")
    pairs = store.staged("album_pairs", pairs.select("album_id", "songs", "in_album_id", "in_songs"))
    wanted = pairs.filter("songs > 1").join(songs.select("album_id", "song"), "album_id")
    common = wanted.join(songs.select(F.col("album_id").alias("in_album_id"), "song"), ["in_album_id", "song"])
    whole = common.groupBy("album_id", "songs", "in_album_id", "in_songs").agg(F.count("*").alias("common")).filter("common = songs")
    found = pairs.filter("songs = 1").unionByName(whole.drop("common"))
    named = found.join(titles.select("album_id", "title"), "album_id")
    named = named.join(titles.select(F.col("album_id").alias("in_album_id"), F.col("title").alias("in_title")), "in_album_id")
    return named.select("album_id", "title", "songs", "in_album_id", "in_title", "in_songs")


def album_editions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Singles and re-releases in the catalogue."""
    return contained_albums(read_table(spark, base_dir, "albums"), read_table(spark, base_dir, "tracks"))


ALBUM_EDITIONS_SQL = """
WITH named AS (
    SELECT album_id, title, trim(regexp_replace(lower(artist), ' +', ' ', 'g'), ' ') AS artist FROM albums
),
songs AS (
    SELECT DISTINCT album_id, artist, title, trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' ') AS song
    FROM tracks JOIN named USING (album_id) WHERE artist <> ''
),
sets AS (SELECT album_id, artist, title, list(song) AS songs FROM songs WHERE song <> '' GROUP BY ALL)
SELECT a.album_id, a.title, len(a.songs) AS songs, b.album_id AS in_album_id, b.title AS in_title, len(b.songs) AS in_songs
FROM sets a JOIN sets b ON a.artist = b.artist AND a.album_id <> b.album_id AND list_has_all(b.songs, a.songs)
"""
