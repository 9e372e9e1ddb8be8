"""Ingest: from fetched pages to landed match, point and player records.

The jobs read the pages the crawler fetched (``listing_pages``,
``match_pages``, ``player_pages``), skip URLs already known, extract records
and merge them into the histories.  Base URLs and the title's site suffix are
parameters.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rallyframe.operators import history_store as store
from rallyframe.operators.sequence import ordered_positions
from rallyframe.sources import pages as pg
from rallyframe.sources import tables

CHARTING_BASE = "https://charting.example.net/charting/"
PLAYER_BASE = "https://charting.example.net/cgi-bin/"
TITLE_SUFFIX = " Detailed Stats | Point Ledger"


def latest_fetch(pages: DataFrame) -> DataFrame:
    """The latest fetch of each page URL (ties broken by the page text, deterministically)."""
    latest = pages.groupBy("page_url").agg(F.max(F.struct("fetched_at", "html")).alias("_p"))
    return latest.select("page_url", "_p.fetched_at", "_p.html")


def match_links(listing: DataFrame, base_url: str = CHARTING_BASE) -> DataFrame:
    """Every link in the last paragraph of each index page (page URL ending '.html')."""
    index = listing.where(F.col("page_url").endswith(".html")).select("page_url", "html")
    links = pg.links_in_last_paragraph(index)
    return links.select(
        "page_url", F.posexplode("links").alias("_pos", "href")
    ).select(
        "page_url",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.concat(F.lit(base_url), F.col("href")).alias("match_url"),
    )


def read_match_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_links(tables.read_table(spark, base_dir, "listing_pages"))


def url_fields(urls: DataFrame) -> DataFrame:
    """URL fields for each row of ``urls`` (column ``match_url``); URLs with under six fields drop out."""
    f = pg.match_url_fields(F.col("match_url"))
    cols = [f[n].alias(n) for n in ["match_date", "match_gender", "match_tournament", "match_round",
                                    "match_player_one", "match_player_two"]]
    return urls.where(f["_fields"] >= 6).select("match_url", *cols)


def distinct_match_url_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """URL fields of every distinct match URL landed in match or point batches."""
    urls = tables.match_batches(spark, base_dir).select("match_url").unionByName(
        tables.point_batches(spark, base_dir).select("match_url")
    ).distinct()
    return url_fields(urls)


def page_fields(match_pages: DataFrame, suffix: str = TITLE_SUFFIX) -> DataFrame:
    """Title (cut before the site suffix) and result line of each fetched match page."""
    x = pg.title_and_result(match_pages.select("page_url", "fetched_at", "html"))
    return x.select(
        "page_url", "fetched_at",
        F.split_part(F.col("_page.title"), F.lit(suffix), F.lit(1)).alias("match_title"),
        F.col("_page.result").alias("match_result"),
    )


def read_page_match_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return page_fields(tables.read_table(spark, base_dir, "match_pages"))


def new_match_records(links: DataFrame, match_pages: DataFrame, known: DataFrame,
                      suffix: str = TITLE_SUFFIX) -> DataFrame:
    """Landed match records for linked URLs with no known match row.

    A URL whose page is missing or failed still yields a row (title and
    result NULL), as the URL alone carries the match's identity.
    """
    pending = links.select("match_url").join(known.select("match_url"), "match_url", "left_anti").distinct()
    fields = url_fields(pending)
    needed = match_pages.join(fields.select(F.col("match_url").alias("page_url")), "page_url", "left_semi")
    pages = page_fields(latest_fetch(needed), suffix).select(
        F.col("page_url").alias("match_url"), "match_title", "match_result"
    )
    return fields.join(pages, "match_url", "left")


def match_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """New match records from the index and fetched pages, merged into the match history; returns the records.

    The history under ``target`` first takes the landed runs it lacks; URLs it
    knows are skipped, and a failed page still gives a row.
    """
    landed, pages = tables.match_batches(spark, base_dir), tables.read_table(spark, base_dir, "match_pages")

    def records(known: DataFrame) -> DataFrame:
        return new_match_records(read_match_links(spark, base_dir), pages, known)

    return merge_new(spark, landed, pages, records, target, "match_ingest", tables.MATCH_KEY, tables.MATCH_PAYLOAD)


def extract_point_rows(pages: DataFrame) -> DataFrame:
    """Point-log rows of each page (``page_url``, ``html`` and any other columns kept).

    The point log is the raw value of script variable ``pointlog``, read as an
    HTML table; pages without one give no rows.
    """
    with_log = pages.select(
        *[c for c in pages.columns if c != "html"],
        pg.script_var(F.col("html"), "pointlog").alias("pointlog"),
    ).where(F.col("pointlog").isNotNull())
    rows = pg.point_log_rows(with_log)
    exploded = rows.select(
        *[c for c in rows.columns if c != "rows"], F.posexplode("rows").alias("_pos", "_cells")
    )
    cells = F.col("_cells")
    return exploded.select(
        *[c for c in rows.columns if c != "rows"],
        (F.col("_pos") + 1).cast("string").alias("point_number"),
        cells[0].alias("server"),
        cells[1].alias("sets"),
        cells[2].alias("games"),
        cells[3].alias("points"),
        cells[4].alias("point_description"),
    )


def page_point_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Point-log rows of every fetched match page, each fetch separately."""
    pages = tables.read_table(spark, base_dir, "match_pages").select("page_url", "fetched_at", "html")
    return extract_point_rows(pages)


def new_point_rows(match_pages: DataFrame, known_points: DataFrame) -> DataFrame:
    """Point rows of the latest fetch of pages whose URL has no landed points."""
    unknown = match_pages.join(
        known_points.select(F.col("match_url").alias("page_url")).distinct(), "page_url", "left_anti"
    )
    pages = latest_fetch(unknown).select(F.col("page_url").alias("match_url"), "html")
    return extract_point_rows(pages)


def point_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Point rows of fetched pages whose URL has no points yet, merged into the point history; returns the rows."""
    landed, pages = tables.point_batches(spark, base_dir), tables.read_table(spark, base_dir, "match_pages")
    return merge_new(spark, landed, pages, lambda known: new_point_rows(pages, known), target, "point_ingest",
                     tables.POINT_KEY, tables.POINT_PAYLOAD)


def player_urls(listing: DataFrame, base_url: str = PLAYER_BASE) -> DataFrame:
    """Distinct player URLs (and genders) from every published ``playerlist`` array."""
    lists = listing.select(pg.player_list_entries(F.col("html")).alias("_entries")).where(
        F.col("_entries").isNotNull()
    )
    entries = lists.select(F.explode("_entries").alias("entry")).where(F.col("entry").isNotNull())
    urls = entries.select(
        pg.player_url(pg.entry_gender(F.col("entry")), pg.entry_name(F.col("entry")), base_url).alias("player_url")
    ).distinct()
    return urls.select("player_url", pg.player_gender_from_url(F.col("player_url")).alias("player_gender"))


def profile_records(urls: DataFrame, player_pages: DataFrame) -> DataFrame:
    """The 29 raw profile variables of each player URL from its latest fetched page."""
    pages = latest_fetch(player_pages).select(
        F.col("page_url").alias("player_url"), pg.profile_script(F.col("html")).alias("_script")
    )
    j = urls.join(pages, "player_url", "left")
    script = F.col("_script")
    return j.select(
        "player_url", "player_gender",
        *[pg.script_var(script, v).alias(v) for v in tables.PLAYER_PROFILE_VARS],
    )


def player_ingest(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The profile of every listed player, merged into the player history; returns the profiles as fetched.

    A failed page gives a row here but is not merged over a known player.
    """
    landed, pages = tables.player_batches(spark, base_dir), tables.read_table(spark, base_dir, "player_pages")

    def records(_: DataFrame) -> DataFrame:
        return profile_records(player_urls(tables.read_table(spark, base_dir, "listing_pages")), pages)

    return merge_new(spark, landed, pages, records, target, "player_ingest", tables.PLAYER_KEY, tables.PLAYER_PAYLOAD,
                     failed_columns=tables.PLAYER_PROFILE_VARS)


def pending_links(links: DataFrame, known_points: DataFrame, limit: int | None = None) -> DataFrame:
    """Linked match URLs without point rows, in listing order, numbered from 1, optionally the first N."""
    pending = links.join(
        known_points.select("match_url").distinct(), "match_url", "left_anti"
    )
    ranked = ordered_positions(pending, "page_url", "position", "rank")
    out = ranked.select("match_url", F.col("rank").cast("int").alias("position"))
    if limit is not None:
        out = out.where(F.col("position") <= F.lit(limit))
    return out


def pending_point_pages(spark: SparkSession, base_dir: str, limit: int | None = None) -> DataFrame:
    """Listed match URLs that still lack point rows, in listing order, optionally capped."""
    return pending_links(read_match_links(spark, base_dir), tables.point_batches(spark, base_dir), limit)


# --------------------------------------------------------------------------
# merging extracted records into the histories


def next_run(*landed: DataFrame | None) -> int:
    """The run id after all runs landed in any of the tables."""
    return 1 + max([0, *(t.agg(F.max("run_id")).first()[0] or 0 for t in landed if t is not None)])


def land_and_merge(
    spark: SparkSession, records: DataFrame, history_target: str, keys, payload, run_id: int, as_of,
    failed_columns=None,
) -> DataFrame:
    """Merges extracted records as one run into the history under ``history_target``."""
    batch = records.select(
        *keys, *payload,
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(as_of).cast("timestamp_ntz").alias("loaded_at"),
    )
    return store.load_history(spark, batch, history_target, keys, payload, failed_columns=failed_columns)


def merge_new(
    spark: SparkSession, landed: DataFrame, pages: DataFrame, records: Callable[[DataFrame], DataFrame],
    target: str | None, label: str, keys, payload, failed_columns=None,
) -> DataFrame:
    """Brings a history up to date, merges ``records(known rows)`` as the next run and returns them as landed."""
    target = target or tables.new_work_path(spark, label)
    known = store.load_history(
        spark, landed.select(*keys, *payload, "run_id", "loaded_at"), target, keys, payload,
        failed_columns=failed_columns,
    )
    run = next_run(store.landed_rows(spark, target))
    latest = pages.agg(F.max("fetched_at")).first()[0]
    land_and_merge(spark, records(known), target, keys, payload, run, latest, failed_columns)
    rows = store.landed_rows(spark, target)
    if rows is None:
        return known.select(*keys, *payload)
    return rows.where(F.col("run_id") == run).select(*keys, *payload)
