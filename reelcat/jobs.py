"""Runnable jobs: each takes a session and the folder of a raw snapshot.

The folder holds one Parquet table per raw catalogue table (all text, as
delivered) plus the ratings feed and delivered landing lines.  Jobs that work
on cleaned tables clean them from the raw snapshot in the same plan; they fail
with an error naming the table and the broken rules when one is rejected.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reelcat.operators import (
    analyses, cleaning, feed, graph, integrity, learning, quality, report_days, reports, search, similarity, stats,
)
from reelcat.functions.nulls import NULL_TOKENS
from reelcat.plans import delivery, dictionary, partial_load, refresh, snapshot
from reelcat.schema import SPECS
from reelcat.sinks import tsv
from reelcat.streaming import feed_stream, landing_stream, report_stream
from reelcat.sources import landing
from reelcat.sources.raw import (
    read_landing_lines, read_rating_feed, read_raw_tables, read_raw_tables_allowing_missing,
    stream_path, table_path,
)


log = logging.getLogger(__name__)

# Set to "true" to read cleaned tables from the published refresh of the same
# input instead of cleaning the raw tables in every job.
READ_PUBLISHED_CONF = "reelcat.read.published"

# What cleaning did to each table of an input snapshot, keyed by the snapshot's
# file fingerprint (paths, sizes, modification times) and table name.
_TALLIES: dict[tuple[str, str], cleaning.Tally] = {}


class Snapshot:
    """Raw and cleaned views of one raw snapshot folder, built lazily.

    Each table's checks run once per input snapshot: the tally is kept for
    the snapshot's file fingerprint, so jobs over the same files plan over
    plain cleaned rows instead of re-checking every table they touch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @cached_property
    def fingerprint(self) -> str:
        """Fingerprint of the raw catalogue tables this snapshot reads."""
        return refresh.path_fingerprint(self.spark, [table_path(self.root, name) for name in self.raw])

    def tally(self, name: str) -> cleaning.Tally:
        """Rows read, kept and in violation of one table (counted once per input snapshot, and logged)."""
        key = (self.fingerprint, name)
        if key not in _TALLIES:
            _TALLIES[key] = found = self.cleaners[name].tally()
            log.info("%s: %d rows read, %d kept, %d dropped", name, found.read, found.kept, found.read - found.kept)
        return _TALLIES[key]

    @cached_property
    def raw(self) -> dict[str, DataFrame]:
        return read_raw_tables(self.spark, self.root)

    @cached_property
    def cleaners(self) -> dict[str, cleaning.CleanedTable]:
        return cleaning.clean_catalog(self.raw)

    @cached_property
    def is_published(self) -> bool:
        """True when the newest published catalogue was made from exactly these input files."""
        manifest = snapshot.latest_manifest(self.spark, refresh.CATALOG_AREA)
        return manifest is not None and manifest.info.get("fingerprint") == self.fingerprint

    def clean(self, name: str) -> DataFrame:
        """The cleaned table; raises ``RejectedTable`` when the table breaks its rules.

        Cleaned from the raw table, or read from the published refresh when
        ``reelcat.read.published`` asks for it.
        """
        if self.spark.conf.get(READ_PUBLISHED_CONF, "false") == "true":
            if not self.is_published:
                raise RuntimeError(f"the published catalogue was not made from {self.root}")
            return refresh.read_catalog(self.spark)[name]
        self.tally(name).require()
        return self.cleaners[name].rows

    @cached_property
    def cleaned(self) -> dict[str, DataFrame]:
        return {name: self.clean(name) for name in self.cleaners}

    @cached_property
    def feed(self) -> DataFrame:
        return read_rating_feed(self.spark, self.root)

    @cached_property
    def landing(self) -> DataFrame:
        return read_landing_lines(self.spark, self.root)


# Cleaning ---------------------------------------------------------------

def clean_title_basics(spark: SparkSession, root: str) -> DataFrame:
    """Typed titles: filled names, adult flag, integer years and runtime, genre lists."""
    return Snapshot(spark, root).clean("title_basics")


def clean_name_basics(spark: SparkSession, root: str) -> DataFrame:
    """Typed people: filled names, strict integer years, never-null profession and known-for lists."""
    return Snapshot(spark, root).clean("name_basics")


def clean_title_akas(spark: SparkSession, root: str) -> DataFrame:
    """Typed alternate titles with filled titles and type lists; orphan rows dropped."""
    return Snapshot(spark, root).clean("title_akas")


def clean_title_crew(spark: SparkSession, root: str) -> DataFrame:
    """Crew director and writer fields split into lists of person ids."""
    return Snapshot(spark, root).clean("title_crew")


def clean_title_episode(spark: SparkSession, root: str) -> DataFrame:
    """Typed episodes: integer season and episode numbers; the parent series must exist."""
    return Snapshot(spark, root).clean("title_episode")


def clean_title_principals(spark: SparkSession, root: str) -> DataFrame:
    """Credits whose title and person both exist, with a typed ordering."""
    return Snapshot(spark, root).clean("title_principals")


def clean_title_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed ratings: one-decimal rating, integer votes; the title must exist."""
    return Snapshot(spark, root).clean("title_ratings")


# Rating reports ---------------------------------------------------------

def actor_ratings(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    report = reports.actor_ratings(s.clean("name_basics"), s.clean("title_principals"), s.clean("title_ratings"))
    return refresh.store_report(spark, "actor_ratings", report)


def director_ratings(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    report = reports.director_ratings(s.clean("name_basics"), s.clean("title_principals"), s.clean("title_ratings"))
    return refresh.store_report(spark, "director_ratings", report)


def country_ratings(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    report = reports.country_ratings(s.clean("title_akas"), s.clean("title_ratings"))
    return refresh.store_report(spark, "country_ratings", report)


def original_title_ratings(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    report = reports.original_title_ratings(s.clean("title_akas"), s.clean("title_ratings"))
    return refresh.store_report(spark, "original_title_ratings", report)


def top_global_ratings(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    report = reports.top_global_ratings(s.clean("title_basics"), s.clean("title_ratings"))
    return refresh.store_report(spark, "top_global_ratings", report)


def genre_ratings(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    report = reports.genre_ratings(s.clean("title_basics"), s.clean("title_ratings"))
    return refresh.store_report(spark, "genre_ratings", report)


# Checks -------------------------------------------------------------------

def _rows_before_rejection(s: Snapshot) -> dict[str, DataFrame]:
    return {name: c.rows for name, c in s.cleaners.items()}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_not_null(_rows_before_rejection(Snapshot(spark, root)))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_primary_key(_rows_before_rejection(Snapshot(spark, root)))


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_foreign_key(Snapshot(spark, root).raw)


def check_strict_casts(spark: SparkSession, root: str) -> DataFrame:
    return integrity.check_strict_casts(Snapshot(spark, root).raw)


def null_token_profile(spark: SparkSession, root: str) -> DataFrame:
    return integrity.null_token_profile(Snapshot(spark, root).raw)


def cascade_delete(spark: SparkSession, root: str, deleted_ids: DataFrame | None = None) -> DataFrame:
    """Delete titles without a start year (or ``deleted_ids``) and write the reduced snapshot."""
    s = Snapshot(spark, root)
    ids = integrity.default_deleted_ids(s.clean("title_basics")) if deleted_ids is None else deleted_ids
    _, counts = snapshot.write_snapshot(spark, "cascade_delete", integrity.cascade_delete(s.cleaned, ids))
    return snapshot.counts_frame(spark, counts, "table_name", "rows_left")


def truncate_cascade(spark: SparkSession, root: str, table: str = "title_basics") -> DataFrame:
    """Empty ``table`` and its dependants and write the resulting snapshot."""
    s = Snapshot(spark, root)
    _, counts = snapshot.write_snapshot(spark, "truncate_cascade", integrity.truncate_cascade(s.cleaned, table))
    return snapshot.counts_frame(spark, counts, "table_name", "rows_left")


# Analyses -----------------------------------------------------------------

def series_episode_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.series_episode_summary(s.clean("title_episode"), s.clean("title_basics"), s.clean("title_ratings"))


def episode_numbering_gaps(spark: SparkSession, root: str) -> DataFrame:
    return analyses.episode_numbering_gaps(Snapshot(spark, root).clean("title_episode"))


def person_filmography(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.person_filmography(s.clean("title_principals"), s.clean("title_basics"), s.clean("name_basics"))


def career_span(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.career_span(s.clean("title_principals"), s.clean("title_basics"))


def collaboration_pairs(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.collaboration_pairs(s.clean("title_principals"), s.clean("title_ratings"))


def genre_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return analyses.genre_cooccurrence(Snapshot(spark, root).clean("title_basics"))


def genre_decade_ratings(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.genre_decade_ratings(s.clean("title_basics"), s.clean("title_ratings"))


def weighted_rating_ranking(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.weighted_rating_ranking(s.clean("title_basics"), s.clean("title_ratings"))


def region_language_matrix(spark: SparkSession, root: str) -> DataFrame:
    return analyses.region_language_matrix(Snapshot(spark, root).clean("title_akas"))


def top_titles_per_genre(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.top_titles_per_genre(s.clean("title_basics"), s.clean("title_ratings"))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    return analyses.rating_histogram(Snapshot(spark, root).clean("title_ratings"))


def most_credited_people(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.most_credited_people(s.clean("title_principals"), s.clean("name_basics"))


def credits_by_category(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.credits_by_category(s.clean("title_principals"), s.clean("title_basics"))


def adult_share_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return analyses.adult_share_by_genre(Snapshot(spark, root).clean("title_basics"))


def explode_crew(spark: SparkSession, root: str) -> DataFrame:
    return analyses.explode_crew(Snapshot(spark, root).clean("title_crew"))


def parse_characters(spark: SparkSession, root: str) -> DataFrame:
    return analyses.parse_characters(Snapshot(spark, root).clean("title_principals"))


def known_for_dangling(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return quality.known_for_dangling(s.clean("name_basics"), s.clean("title_basics"))


def crew_vs_principals_directors(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return quality.crew_vs_principals_directors(s.clean("title_crew"), s.clean("title_principals"))


def profession_mismatch(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return quality.profession_mismatch(s.clean("title_principals"), s.clean("name_basics"))


def credits_after_death(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return quality.credits_after_death(s.clean("title_principals"), s.clean("name_basics"), s.clean("title_basics"))


def namesake_groups(spark: SparkSession, root: str) -> DataFrame:
    return quality.namesake_groups(Snapshot(spark, root).clean("name_basics"))


def duplicate_title_candidates(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_title_candidates(Snapshot(spark, root).clean("title_basics"))


def title_search_index(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return search.title_search_index(s.clean("title_basics"), s.clean("title_akas"))


def runtime_quantiles_by_type(spark: SparkSession, root: str) -> DataFrame:
    return stats.runtime_quantiles_by_type(Snapshot(spark, root).clean("title_basics"))


def vote_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.vote_quantiles(Snapshot(spark, root).clean("title_ratings"))


def approx_distinct_people_by_genre(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return stats.approx_distinct_people_by_genre(s.clean("title_principals"), s.clean("title_basics"))


def stratified_title_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    return stats.stratified_title_sample(Snapshot(spark, root).clean("title_basics"), fraction, seed)


# Ratings feed -------------------------------------------------------------

def latest_feed_ratings(spark: SparkSession, root: str) -> DataFrame:
    """The feed's latest state per title, computed as a batch."""
    return feed.latest_ratings(Snapshot(spark, root).feed)


def dedupe_rating_feed(spark: SparkSession, root: str) -> DataFrame:
    """Collapse redelivered copies of feed rows and publish the deduplicated feed."""
    manifest, _ = snapshot.write_snapshot(spark, "rating_feed_deduplicated",
                                          {"rating_feed": feed.dedupe_rating_feed(Snapshot(spark, root).feed)})
    return spark.read.parquet(manifest.tables["rating_feed"])


def late_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    return feed.late_feed_rows(Snapshot(spark, root).feed)


def daily_vote_growth(spark: SparkSession, root: str) -> DataFrame:
    return feed.daily_vote_growth(Snapshot(spark, root).feed)


def vote_velocity_top_titles(spark: SparkSession, root: str) -> DataFrame:
    return feed.vote_velocity_top_titles(feed.daily_vote_growth(Snapshot(spark, root).feed))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return feed.feed_quality_report(s.feed, s.raw["title_basics"])


def ratings_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return feed.ratings_snapshot_diff(s.clean("title_ratings"), feed.latest_ratings(s.feed))


def rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Dated periods of every title's past ratings, stored apart from the catalogue that reloads replace."""
    return refresh.store_report(spark, "rating_history", feed.rating_history(Snapshot(spark, root).feed), "history")


def rating_views_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The six rating reports as they stood on every day of the feed, stored apart from the catalogue that reloads replace."""
    s = Snapshot(spark, root)
    return refresh.store_report(spark, "rating_views_by_day", report_days.rating_views_by_day(s.feed, s.cleaned), "history")


def new_vote_scores(spark: SparkSession, root: str) -> DataFrame:
    """How the votes arriving between two feed days score a title, and changes that no votes explain."""
    return feed.new_vote_scores(Snapshot(spark, root).feed)


# Delivered landing lines --------------------------------------------------

def parse_landing_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed rating rows of delivered lines, each with the problems that would fail the load."""
    s = Snapshot(spark, root)
    return landing.typed_ratings_rows(s.landing, s.raw["title_basics"])


def parse_landing_names(spark: SparkSession, root: str) -> DataFrame:
    """Typed people rows of delivered lines, each with the problems that would fail the load."""
    return landing.typed_name_rows(Snapshot(spark, root).landing)


def parse_landing_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Typed episode rows of delivered lines, each with the problems that would fail the load."""
    s = Snapshot(spark, root)
    return landing.typed_episode_rows(s.landing, s.raw["title_basics"])


def delivery_quoting(spark: SparkSession, root: str) -> DataFrame:
    """For each delivered file, whether double quotes enclose its fields or are plain text."""
    return landing.delivery_quoting(Snapshot(spark, root).landing)


# Refresh, publish and export ---------------------------------------------

def _refresh(spark: SparkSession, root: str) -> DataFrame:
    tables, missing = read_raw_tables_allowing_missing(spark, root)
    present = {name: table_path(root, name) for name in tables if name not in missing}
    parts = snapshot.run_concurrently({name: (lambda path=path: refresh.path_fingerprint(spark, [path])) for name, path in present.items()})
    return refresh.full_refresh(spark, tables, fingerprint=refresh.path_fingerprint(spark, list(present.values())),
                                missing=missing, parts=parts)


def _publish(spark: SparkSession, root: str) -> None:
    """Make the snapshot the published catalogue; raises an error that names a rejected table and its broken rules."""
    rejected = [r.table_name for r in _refresh(spark, root).collect() if not r.passed]
    for name in rejected:
        Snapshot(spark, root).tally(name).require()
    if rejected:
        raise cleaning.RejectedTable(f"table {rejected[0]} cannot be read")


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Clean, check and publish the snapshot and its views; status per table."""
    return _refresh(spark, root)


def publish_loadable_rows(spark: SparkSession, root: str, null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """Publish every row of the snapshot that can be loaded; the others, each with its problems."""
    return partial_load.publish_loadable_rows(spark, Snapshot(spark, root).raw, null_tokens)


def restart_refresh_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Start or resume the refresh of this snapshot, reusing completed work of a stopped run."""
    return _refresh(spark, root)


def refresh_views(spark: SparkSession, root: str) -> DataFrame:
    return refresh.refresh_views(spark, Snapshot(spark, root).cleaned)


def export_cleaned_tsv(spark: SparkSession, root: str) -> DataFrame:
    return tsv.export_cleaned_tsv(spark, Snapshot(spark, root).cleaned)


def merge_feed_into_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the feed's latest ratings and publish the catalogue with the merged ratings table.

    The snapshot is refreshed first unless it is the published one.  Readers of
    the catalogue see the old ratings and reports, or all the new ones.
    """
    s = Snapshot(spark, root)
    merged = feed.merge_feed_into_ratings(s.clean("title_ratings"), s.clean("title_basics"),
                                          feed.latest_ratings(s.feed))
    if not s.is_published:
        _publish(spark, root)
    return spark.read.parquet(refresh.republish(spark, {"title_ratings": merged}).tables["title_ratings"])


def apply_delivery(spark: SparkSession, root: str, null_tokens: Iterable[str] = NULL_TOKENS, quoted: bool | None = True) -> DataFrame:
    """Publish the snapshot and load its delivered ratings, people and episodes into it; what became of each applied row.

    To load a delivery into the catalogue as it stands, call ``reelcat.plans.delivery.apply_delivery``.
    """
    _publish(spark, root)
    return delivery.apply_delivery(spark, Snapshot(spark, root).landing, null_tokens, quoted)


def data_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Publish the snapshot and describe every table and report as a later session finds it by name."""
    _publish(spark, root)
    return dictionary.describe_names(spark, [*SPECS, *reports.VIEW_NAMES, "title_overview"])


# Streaming ----------------------------------------------------------------

def stream_latest_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Latest rating and votes of every title, maintained from the feed read as a stream."""
    return feed_stream.stream_latest_ratings(spark, stream_path(root, "rating_feed"))


def hourly_feed_volume(spark: SparkSession, root: str) -> DataFrame:
    """Feed arrivals and distinct titles per hour of arrival, from a windowed streaming aggregate."""
    return feed_stream.hourly_feed_volume(spark, stream_path(root, "rating_feed"))


def stream_rating_views(spark: SparkSession, root: str) -> DataFrame:
    """The six rating reports, stored again after each part of the feed read as a stream."""
    return report_stream.stream_rating_views(spark, stream_path(root, "rating_feed"), Snapshot(spark, root).cleaned)


def stream_landing_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Delivered ratings files loaded as they land, each once, with the same rows and problems as a batch parse."""
    s = Snapshot(spark, root)
    return landing_stream.stream_landing_ratings(spark, stream_path(root, "landing_lines"), s.raw["title_basics"])


def quarantine_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Set aside undeliverable lines of the delivery and publish them for review."""
    quarantined = landing.quarantine_landing_lines(Snapshot(spark, root).landing)
    manifest, _ = snapshot.write_snapshot(spark, "quarantine", {"landing_lines": quarantined})
    return spark.read.parquet(manifest.tables["landing_lines"])


# Co-credit graph ----------------------------------------------------------

def co_credit_components(spark: SparkSession, root: str) -> DataFrame:
    return graph.co_credit_components(Snapshot(spark, root).clean("title_principals"))


def degrees_of_separation(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    return graph.degrees_of_separation(Snapshot(spark, root).clean("title_principals"), source)


def person_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return graph.person_pagerank(Snapshot(spark, root).clean("title_principals"))


def similar_titles_by_cast(spark: SparkSession, root: str) -> DataFrame:
    return similarity.similar_titles_by_cast(Snapshot(spark, root).clean("title_principals"))


# Learned jobs ---------------------------------------------------------------

def rating_prediction(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return learning.rating_prediction(s.clean("title_basics"), s.clean("title_ratings"), s.clean("title_principals"))


def genre_prediction(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return learning.genre_prediction(s.clean("title_basics"), s.clean("title_principals"))


def title_clusters(spark: SparkSession, root: str) -> DataFrame:
    return learning.title_clusters(Snapshot(spark, root).clean("title_basics"))


def title_type_year_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.title_type_year_summary(s.clean("title_basics"), s.clean("title_ratings"))


def season_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    s = Snapshot(spark, root)
    return analyses.season_rating_trend(s.clean("title_episode"), s.clean("title_ratings"))


def title_overview(spark: SparkSession, root: str) -> DataFrame:
    """One flat, stored row per title for dashboards: rating, people, regions and series."""
    return refresh.store_report(spark, "title_overview", analyses.title_overview(Snapshot(spark, root).cleaned))
