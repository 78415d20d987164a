"""The object catalog of the remote archive and reports over it.

The catalog is every key found on the pages of complete listings, typed from
the listing metadata. Reports join it with the mirror's file list, the
manifests on disk or itself; all are equi-joins and partial aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorlake.functions.listing import utc_wall_clock
from mirrorlake.operators.mirror import DONE_SUFFIX

CHECKSUM_SUFFIX = ".CHECKSUM"
ARCHIVE_SUFFIX = ".zip"
# Daily archive names end with '-YYYY-MM-DD.zip'.
DAY_RE = r"-(\d{4}-\d{2}-\d{2})\.zip\z"


def catalog_snapshot(objects: DataFrame) -> DataFrame:
    """key, prefix, size_bytes, last_modified, etag, is_archive: one row per
    distinct key, valued from the page fetched last."""
    latest = objects.groupBy("key").agg(F.max(F.struct(
        "fetched_at", "page_no", "prefix", "size_text", "modified_text", "etag_text")).alias("o"))
    return latest.select(
        "key",
        F.col("o.prefix").alias("prefix"),
        F.expr("try_cast(o.size_text AS BIGINT)").alias("size_bytes"),
        utc_wall_clock(F.col("o.modified_text")).alias("last_modified"),
        F.btrim(F.col("o.etag_text"), F.lit('"')).alias("etag"),
        F.col("key").endswith(ARCHIVE_SUFFIX).alias("is_archive"),
    )


def archives(catalog: DataFrame) -> DataFrame:
    return catalog.where("is_archive")


def archive_day(key) -> F.Column:
    """Day of a daily archive name, null for other names or invalid dates."""
    return F.try_to_date(F.regexp_extract(key, DAY_RE, 1), "yyyy-MM-dd")


def coverage_by_prefix(catalog: DataFrame, held: DataFrame, host: str) -> DataFrame:
    """prefix, archives, mirrored, missing, missing_bytes for prefixes with
    archives; `held` is scan_mirror's output, `host` the mirror's top folder
    with a trailing '/'."""
    have = held.select(F.col("path").alias("p"), F.lit(True).alias("hit"))
    a = archives(catalog).select("prefix", "key", "size_bytes")
    j = a.join(have, F.concat(F.lit(host), F.col("key")) == F.col("p"), "left")
    missing = F.col("hit").isNull()
    return j.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("archives"),
        F.count_if(~missing).alias("mirrored"),
        F.count_if(missing).alias("missing"),
        F.coalesce(F.sum(F.when(missing, F.coalesce("size_bytes", F.lit(0)))), F.lit(0)).cast("bigint").alias("missing_bytes"),
    )


def largest_prefixes(catalog: DataFrame, n: int = 20) -> DataFrame:
    """The n prefixes with most archives (ties by prefix): per-partition top-k
    and a final merge, never a global sort of every prefix."""
    per = archives(catalog).groupBy("prefix").agg(
        F.count(F.lit(1)).alias("archives"),
        F.coalesce(F.sum(F.coalesce("size_bytes", F.lit(0))), F.lit(0)).cast("bigint").alias("bytes"))
    top = per.orderBy(F.col("archives").desc(), F.col("prefix").asc()).limit(n)
    w = Window.orderBy(F.col("archives").desc(), F.col("prefix").asc())
    return top.select("prefix", "archives", "bytes", F.row_number().over(w).cast("int").alias("rank"))


def dataset_of(key) -> F.Column:
    """The key with its fifth segment (the symbol) replaced by 'SYMBOL' and its
    last segment removed, keeping the trailing '/'."""
    segs = F.split(key, "/")
    named = F.transform(segs, lambda s, i: F.when(i == 4, F.lit("SYMBOL")).otherwise(s))
    n = F.size(segs)
    return F.when(n > 1, F.concat(F.array_join(F.slice(named, 1, n - 1), "/"), F.lit("/"))).otherwise(F.lit(""))


def approx_archive_size_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """dataset, archives, p50, p90, p99 from mergeable quantile sketches
    (rank error at most 1/accuracy of the count)."""
    a = archives(catalog).where(F.col("size_bytes").isNotNull())
    q = a.groupBy(dataset_of(F.col("key")).alias("dataset")).agg(
        F.count(F.lit(1)).alias("archives"),
        F.percentile_approx("size_bytes", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("dataset", "archives", *[F.col("q")[i].cast("bigint").alias(c) for i, c in enumerate(("p50", "p90", "p99"))])


def archive_span_by_prefix(catalog: DataFrame) -> DataFrame:
    daily = archives(catalog).select("prefix", archive_day(F.col("key")).alias("day")).where(F.col("day").isNotNull())
    return daily.groupBy("prefix").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("archives"),
    ).withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("int"))


def missing_archive_days(catalog: DataFrame) -> DataFrame:
    """prefix, missing_day: days strictly inside a prefix's daily series that
    have no archive. Each archive day is compared with the next one, and only
    the days of a gap are generated."""
    daily = (archives(catalog).select("prefix", archive_day(F.col("key")).alias("day"))
             .where(F.col("day").isNotNull()).distinct())
    following = F.lead("day").over(Window.partitionBy("prefix").orderBy("day"))
    gaps = daily.withColumn("following", following).where(F.datediff("following", "day") > 1)
    return gaps.select(
        "prefix", F.explode(F.sequence(F.date_add("day", 1), F.date_sub("following", 1))).alias("missing_day"))


def missing_checksums(catalog: DataFrame) -> DataFrame:
    """key, issue: archives without a checksum object ('no_checksum') and
    checksum objects without an archive ('no_archive'). Both kinds meet under
    the archive's key, so the catalog is read once."""
    key = F.col("key")
    is_sum = key.endswith(ARCHIVE_SUFFIX + CHECKSUM_SUFFIX)
    archive = F.when(is_sum, F.expr(f"substring(key, 1, length(key) - {len(CHECKSUM_SUFFIX)})")).otherwise(key)
    pairs = catalog.where(is_sum | key.endswith(ARCHIVE_SUFFIX)).groupBy(archive.alias("archive")).agg(
        F.bool_or(is_sum).alias("has_sum"), F.bool_or(~is_sum).alias("has_archive"))
    return pairs.where(~F.col("has_sum") | ~F.col("has_archive")).select(
        F.when(F.col("has_sum"), F.concat("archive", F.lit(CHECKSUM_SUFFIX))).otherwise(F.col("archive")).alias("key"),
        F.when(F.col("has_sum"), F.lit("no_archive")).otherwise(F.lit("no_checksum")).alias("issue"))


def _mirrored_archives(mirror_files: DataFrame, catalog: DataFrame, host: str) -> DataFrame:
    files = mirror_files.where(~F.col("path").endswith(DONE_SUFFIX))
    a = archives(catalog).select(F.concat(F.lit(host), F.col("key")).alias("path"), "size_bytes", "last_modified")
    return files.join(a.withColumnRenamed("size_bytes", "listed_size"), "path")


def partial_downloads(mirror_files: DataFrame, catalog: DataFrame, host: str) -> DataFrame:
    j = _mirrored_archives(mirror_files, catalog, host)
    return j.where(F.col("listed_size").isNotNull() & (F.col("size_bytes") != F.col("listed_size"))).select(
        "path", "size_bytes", "listed_size")


def outdated_mirror_files(mirror_files: DataFrame, catalog: DataFrame, host: str) -> DataFrame:
    j = _mirrored_archives(mirror_files, catalog, host)
    return j.where(F.col("modified_at") < F.col("last_modified")).select("path", "modified_at", "last_modified")


def orphan_mirror_files(mirror_files: DataFrame, catalog: DataFrame, host: str) -> DataFrame:
    """Mirror paths that are neither a listed key nor its done-marker."""
    listed = catalog.select(F.concat(F.lit(host), F.col("key")).alias("path"))
    p = F.col("path")
    base = F.when(p.endswith(DONE_SUFFIX), F.expr(f"substring(path, 1, length(path) - {len(DONE_SUFFIX)})")).otherwise(p)
    files = mirror_files.select("path", "size_bytes", base.alias("base"))
    not_file = files.join(listed, "path", "left_anti")
    not_marker = not_file.join(listed.withColumnRenamed("path", "base"), "base", "left_anti")
    return not_marker.select("path", "size_bytes", p.endswith(DONE_SUFFIX).alias("is_marker"))


def download_volume(pending: DataFrame, catalog: DataFrame, manifests: DataFrame, base_url: str) -> DataFrame:
    """manifest, pending, unlisted, listed_bytes: what each manifest still has
    to download, priced with the listed archive sizes."""
    p = pending.select("manifest", "url").distinct().select(
        "manifest", "url", F.when(F.col("url").startswith(base_url), F.substring("url", len(base_url) + 1, 2**31 - 1)).alias("key"))
    sized = p.join(catalog.select("key", F.col("size_bytes").alias("sz"), F.lit(True).alias("listed")), "key", "left")
    per = sized.groupBy("manifest").agg(
        F.count(F.lit(1)).alias("pending"),
        F.count_if(F.col("listed").isNull()).alias("unlisted"),
        F.sum(F.when(F.col("listed"), F.coalesce("sz", F.lit(0)))).alias("listed_bytes"))
    zero = F.lit(0).cast("bigint")
    return manifests.select("manifest").distinct().join(per, "manifest", "left").select(
        "manifest", F.coalesce("pending", zero).alias("pending"), F.coalesce("unlisted", zero).alias("unlisted"),
        F.coalesce("listed_bytes", zero).cast("bigint").alias("listed_bytes"))


def catalog_merge(known_keys: DataFrame, catalog: DataFrame) -> DataFrame:
    """key, status ('new', 'kept', 'withdrawn'), size_bytes, last_modified:
    the current listing merged with the keys already known from manifests."""
    known = known_keys.select("key").distinct().withColumn("known", F.lit(True))
    listed = archives(catalog).select("key", "size_bytes", "last_modified", F.lit(True).alias("listed"))
    j = known.join(listed, "key", "full")
    status = (F.when(F.col("known") & F.col("listed"), F.lit("kept"))
              .when(F.col("listed"), F.lit("new")).otherwise(F.lit("withdrawn")))
    return j.select("key", status.alias("status"), "size_bytes", "last_modified")


def manifest_keys(urls: DataFrame, base_url: str) -> DataFrame:
    """key of every manifest URL on the public host."""
    return urls.where(F.col("url").startswith(base_url)).select(
        F.substring("url", len(base_url) + 1, 2**31 - 1).alias("key"))


def overlapping_jobs(manifests: DataFrame) -> DataFrame:
    """manifest_a, manifest_b, shared: pairs of manifests sharing URLs.

    URLs are first grouped by the set of manifests that hold them, so the
    pair expansion runs once per distinct manifest set (bounded by the job
    table), never once per URL."""
    per_url = manifests.where(F.col("url").isNotNull()).select("manifest", "url").distinct().groupBy("url").agg(
        F.array_sort(F.collect_set("manifest")).alias("ms"))
    sigs = per_url.where(F.size("ms") > 1).groupBy("ms").agg(F.count(F.lit(1)).alias("n"))
    pairs = sigs.select(F.explode("ms").alias("manifest_a"), "ms", "n").select(
        "manifest_a", F.explode("ms").alias("manifest_b"), "n").where(F.col("manifest_a") < F.col("manifest_b"))
    return pairs.groupBy("manifest_a", "manifest_b").agg(F.sum("n").cast("bigint").alias("shared"))


def new_symbols(roots: DataFrame, symbols: DataFrame, urls: DataFrame, base_url: str) -> DataFrame:
    """root, symbol: listed symbols that no manifest URL mentions yet.

    The folders that URLs name are made distinct first, then each is cut at
    every '/' into (root candidate, next segment) and equi-joined with the
    roots; no "starts with" join against every root is needed."""
    folders = manifest_keys(urls, base_url).select(F.regexp_extract("key", r"(?s)\A(.*)/", 1).alias("folder"),
                                                   F.instr("key", "/").alias("at")).where("at > 0").select("folder").distinct()
    segments = folders.select(F.split("folder", "/").alias("s"))
    mentioned = segments.select("s", F.explode(F.sequence(F.lit(0), F.size("s") - 1)).alias("n")).select(
        F.when(F.col("n") == 0, F.lit("")).otherwise(
            F.concat(F.array_join(F.slice("s", F.lit(1), F.col("n")), "/"), F.lit("/"))).alias("root"),
        F.get("s", F.col("n")).alias("symbol")).distinct()
    listed = symbols.join(roots, ["pattern", "symbol_glob"]).select("root", "symbol").distinct()
    return listed.join(mentioned, ["root", "symbol"], "left_anti")


def duplicate_urls(rows: DataFrame) -> DataFrame:
    per = rows.groupBy("url", "manifest").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("url").agg(F.sum("n").alias("lines"), F.count(F.lit(1)).alias("manifests")).where(
        F.col("lines") > 1).select("url", F.col("lines").cast("bigint"), F.col("manifests").cast("bigint"))


def manifest_line_quality(manifest_lines: DataFrame) -> DataFrame:
    """lines, blank, padded, repeats, urls per manifest file. Distinct URLs are
    counted in two steps ((manifest, url) first), which spreads a large
    manifest over many tasks."""
    from mirrorlake.functions.text import strip_ws

    s = manifest_lines.select("manifest", "line", strip_ws("line").alias("u"))
    per_url = s.groupBy("manifest", "u").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("line") != F.col("u")).alias("changed"))
    blank = F.col("u") == ""
    return per_url.groupBy("manifest").agg(
        F.sum("n").cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(blank, F.col("n"))), F.lit(0)).cast("bigint").alias("blank"),
        F.coalesce(F.sum(F.when(~blank, F.col("changed"))), F.lit(0)).cast("bigint").alias("padded"),
        F.coalesce(F.sum(F.when(~blank, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("repeats"),
        F.count_if(~blank).cast("bigint").alias("urls"),
    )


def approx_distinct_urls(rows: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """manifest, distinct_urls estimated with mergeable HLL sketches
    (DataSketches). Small counts are kept as exact coupon lists inside the
    sketch, so they come out exact; large ones have a relative standard error
    of about 1.04 / sqrt(2**lg_config_k), 0.4% at the default."""
    sketches = rows.groupBy("manifest").agg(F.hll_sketch_agg("url", lg_config_k).alias("s"))
    return sketches.select("manifest", F.hll_sketch_estimate("s").cast("double").alias("distinct_urls"))


def templates_of(catalog: DataFrame, patterns: DataFrame) -> DataFrame:
    """prefix, dataset, symbol of every catalog prefix that a path template
    (`pattern`, with SYMBOL as a whole segment) can name. Each segment in turn
    is taken for the symbol, and what results is looked up among the
    templates, so templates may differ in depth."""
    prefixes = catalog.select("prefix").distinct().withColumn("s", F.split("prefix", "/"))
    tried = prefixes.select("prefix", "s", F.explode(F.array_distinct("s")).alias("symbol")).where("symbol != ''")
    named = tried.select("prefix", "symbol", F.array_join(
        F.transform("s", lambda x: F.when(x == F.col("symbol"), F.lit("SYMBOL")).otherwise(x)), "/").alias("dataset"))
    known = patterns.select(F.col("pattern").alias("dataset")).distinct()
    return named.join(known, "dataset", "left_semi").groupBy("prefix").agg(
        F.min(F.struct("dataset", "symbol")).alias("t")).select("prefix", "t.dataset", "t.symbol")


def dataset_coverage(catalog: DataFrame, held: DataFrame, host: str, patterns: DataFrame) -> DataFrame:
    """dataset, archives, mirrored, missing, mirrored_bytes, missing_bytes:
    how much of each dataset (template with SYMBOL) the mirror holds, the
    transfer-planning view of coverage_by_prefix. Archives under a prefix
    that no template names count under that prefix."""
    have = held.select(F.col("path").alias("p"), F.lit(True).alias("hit"))
    a = archives(catalog).join(templates_of(catalog, patterns), "prefix", "left").select(
        F.coalesce("dataset", "prefix").alias("dataset"), "key", F.coalesce("size_bytes", F.lit(0)).alias("sz"))
    j = a.join(have, F.concat(F.lit(host), F.col("key")) == F.col("p"), "left")
    hit = F.col("hit").isNotNull()
    return j.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("archives"),
        F.count_if(hit).alias("mirrored"),
        F.count_if(~hit).alias("missing"),
        F.coalesce(F.sum(F.when(hit, F.col("sz"))), F.lit(0)).cast("bigint").alias("mirrored_bytes"),
        F.coalesce(F.sum(F.when(~hit, F.col("sz"))), F.lit(0)).cast("bigint").alias("missing_bytes"),
    )


def stale_manifest_urls(urls: DataFrame, catalog: DataFrame, walked_ok: DataFrame, base_url: str) -> DataFrame:
    """manifest, url, prefix: manifest URLs whose folder was listed completely
    now but no longer holds the key (withdrawn archives). A download run
    would spend all its attempts on them. URLs of folders whose listing did
    not complete are not judged."""
    keyed = urls.select("manifest", "url").distinct().where(F.col("url").startswith(base_url)).select(
        "manifest", "url", F.substring("url", len(base_url) + 1, 2**31 - 1).alias("key"))
    keyed = keyed.withColumn("prefix", F.regexp_extract("key", r"(?s)\A(.*/)", 1))
    judged = keyed.join(walked_ok.select("prefix"), "prefix", "left_semi")
    return judged.join(catalog.select("key"), "key", "left_anti").select("manifest", "url", "prefix")


def symbol_lifecycle(catalog: DataFrame, patterns: DataFrame) -> DataFrame:
    """dataset, symbol, first_day, last_day, archives, delisted: the daily
    archive span of every symbol per dataset, and whether its series stops
    before the dataset's latest day (a delisted or paused symbol)."""
    daily = archives(catalog).join(templates_of(catalog, patterns), "prefix").select(
        "dataset", "symbol", archive_day(F.col("key")).alias("day")).where(F.col("day").isNotNull())
    per = daily.groupBy("dataset", "symbol").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("archives"))
    latest = per.groupBy("dataset").agg(F.max("last_day").alias("dataset_last"))
    return per.join(latest, "dataset").select(
        "dataset", "symbol", "first_day", "last_day", "archives",
        (F.col("last_day") < F.col("dataset_last")).alias("delisted"))


def republished_archives(catalog: DataFrame, min_lag_days: int = 7) -> DataFrame:
    """key, prefix, day, last_modified, lag_days: daily archives published
    again more than `min_lag_days` after their day, whose mirrored copies
    may be out of date."""
    daily = archives(catalog).select(
        "key", "prefix", archive_day(F.col("key")).alias("day"), "last_modified").where(
        F.col("day").isNotNull() & F.col("last_modified").isNotNull())
    lag = F.datediff(F.to_date("last_modified"), F.col("day"))
    return daily.select("key", "prefix", "day", "last_modified", lag.alias("lag_days")).where(
        F.col("lag_days") > min_lag_days)
