"""Ready-made jobs over a folder of mirror tables.

Every function takes a Spark session and a folder holding the tables named
in sources.tables (`<name>.parquet`), reads them, and returns the result as a
DataFrame. Jobs with side effects (manifests, mirror files, failure logs,
state tables, bundles) write into a fresh run folder under the session's
shared checkpoint folder, do their writing once, and return a DataFrame over
what they wrote, so collecting the result never repeats a download.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.functions.text import mirror_path
from mirrorlake.operators import catalog as C
from mirrorlake.operators import failures as FL
from mirrorlake.operators import jobs as J
from mirrorlake.operators import landing as L
from mirrorlake.operators import listing as LS
from mirrorlake.operators import mirror as M
from mirrorlake.operators import transfers as T
from mirrorlake.operators.fetch import fetch_urls as fetch_table
from mirrorlake.operators.fetch import retry_profile as retry_table
from mirrorlake.plans import sync as S
from mirrorlake.plans.generate import ManifestGeneration, publish
from mirrorlake.plans.listing import ListingRun
from mirrorlake.session import cut_lineage, work_dir
from mirrorlake.sources.manifests import manifest_files, manifest_rows
from mirrorlake.sources.tables import load

# Public download host of the archive; manifests hold URLs on it and the
# mirror keeps them under the host name as top folder.
BASE_URL = "https://archive.example/"
HOST_FOLDER = BASE_URL.removeprefix("https://")

# The job a single-manifest run uses when none is given.
DEFAULT_PATTERN = "data/spot/daily/bars/SYMBOL/1m/"
DEFAULT_GLOB = "*ZUSD"


def _one_job(spark: SparkSession, d: str, pattern: str, glob: str) -> ManifestGeneration:
    """The generation of a single job. It reads only pages below the job's
    listing root, and the scan filters them before they are parsed."""
    jobs = spark.createDataFrame([(pattern, glob)], "pattern string, symbol_glob string")
    below = F.col("prefix").startswith(pattern.partition("SYMBOL")[0])
    listing = ListingRun(load(spark, d, "landing_pages").where(below), load(spark, d, "listing_pages").where(below))
    return ManifestGeneration(jobs, listing, BASE_URL, check_collisions=False)


def _listing(spark: SparkSession, d: str) -> ListingRun:
    return ListingRun(load(spark, d, "landing_pages"), load(spark, d, "listing_pages"))


def _generation(spark: SparkSession, d: str) -> ManifestGeneration:
    return ManifestGeneration(load(spark, d, "catalog_jobs"), _listing(spark, d), BASE_URL)


def _catalog(spark: SparkSession, d: str) -> DataFrame:
    run = _listing(spark, d)
    return C.catalog_snapshot(LS.walked_objects(run.pages, run.steps, run.outcomes))


def _urls(spark: SparkSession, d: str) -> DataFrame:
    return manifest_rows(load(spark, d, "manifest_lines"))


def _held(spark: SparkSession, d: str) -> DataFrame:
    return M.scan_mirror(load(spark, d, "mirror_files"))


# -- jobs and symbols -------------------------------------------------------

def validate_jobs(spark: SparkSession, d: str) -> DataFrame:
    """Name each listing job's manifest and reject jobs without a glob,
    without a SYMBOL segment, or whose manifest name collides."""
    return J.validate_jobs(load(spark, d, "catalog_jobs"))


def discover_symbols(spark: SparkSession, d: str) -> DataFrame:
    """Symbols (sub-directories) under each valid job's listing root."""
    return _generation(spark, d).symbols


def filter_symbols(spark: SparkSession, d: str) -> DataFrame:
    """Discovered symbols that match their job's shell glob."""
    return _generation(spark, d).matched


def expand_prefixes(spark: SparkSession, d: str) -> DataFrame:
    """The prefix to list for every matched symbol of every job."""
    return _generation(spark, d).expanded


def build_urls(spark: SparkSession, d: str) -> DataFrame:
    """Public download URL of every archive under each job's prefixes."""
    return _generation(spark, d).urls


def run_counts(spark: SparkSession, d: str) -> DataFrame:
    """Listed symbols, matched symbols and URLs per valid job, and whether it publishes."""
    return _generation(spark, d).counts.select("manifest", "all_symbols", "matched_symbols", "urls", "published")


def listing_request_counts(spark: SparkSession, d: str) -> DataFrame:
    """Requests per valid job to the browse site and to the bucket."""
    return _generation(spark, d).request_counts()


def new_archives(spark: SparkSession, d: str) -> DataFrame:
    """Per publishing job, archives listed now that its manifest on disk lacks."""
    g = _generation(spark, d)
    fresh = g.manifests.where(F.col("url").isNotNull())
    on_disk = _urls(spark, d).select("manifest", "url")
    return fresh.join(on_disk, ["manifest", "url"], "left_anti")


def new_symbols(spark: SparkSession, d: str) -> DataFrame:
    """Symbols listed at a job's root that no manifest URL mentions yet."""
    g = _generation(spark, d)
    roots = J.with_roots(g.valid).select("pattern", "symbol_glob", "root")
    return C.new_symbols(roots, g.symbols, _urls(spark, d), BASE_URL)


def overlapping_jobs(spark: SparkSession, d: str) -> DataFrame:
    """Pairs of published manifests that share URLs."""
    return C.overlapping_jobs(_generation(spark, d).manifests)


# -- browse pages and listings ----------------------------------------------

def resolve_buckets(spark: SparkSession, d: str) -> DataFrame:
    """The bucket endpoint each browse page names, per prefix."""
    return L.resolve_buckets(load(spark, d, "landing_pages")).select("prefix", "bucket_url", "error")


def landing_errors(spark: SparkSession, d: str) -> DataFrame:
    """Prefixes whose browse page failed or names no bucket."""
    return L.landing_errors(L.resolve_buckets(load(spark, d, "landing_pages")))


def bucket_mismatches(spark: SparkSession, d: str) -> DataFrame:
    """Prefixes whose bucket differs from their listing root's."""
    return L.bucket_mismatches(_listing(spark, d).buckets)


def parse_listing_entries(spark: SparkSession, d: str) -> DataFrame:
    """Ordered entries (directories, then archives) of every answered page."""
    return LS.parse_listing_entries(LS.parse_listing_pages(load(spark, d, "listing_pages")))


def listing_cursors(spark: SparkSession, d: str) -> DataFrame:
    """Whether each answered page continues, and from which marker."""
    pages = LS.parse_listing_pages(load(spark, d, "listing_pages"))
    return LS.listing_cursors(LS.listing_requests(pages))


def list_prefixes(spark: SparkSession, d: str) -> DataFrame:
    """All entries of every prefix whose paged listing completes."""
    return _listing(spark, d).entries


def listing_errors(spark: SparkSession, d: str) -> DataFrame:
    """The request at which each failing paged listing breaks, and why."""
    return LS.listing_errors(_listing(spark, d).outcomes)


def listing_page_sizes(spark: SparkSession, d: str) -> DataFrame:
    """Requests per walked prefix and how full its listing pages are."""
    run = _listing(spark, d)
    return LS.listing_page_sizes(run.pages, run.steps, run.outcomes)


def listing_failures(spark: SparkSession, d: str) -> DataFrame:
    """Browse-page and listing requests that failed three times; appended to
    the listing failure log of the run."""
    run = _listing(spark, d)
    fails = FL.listing_failures(run.buckets, run.requests).select("stage", "url", "attempts", "last_status")
    out = work_dir(spark, "listing_failures")
    log_dir = os.path.join(out, "failure_log")
    fails.withColumn("run_id", F.lit(S.new_run_id())).write.mode("append").partitionBy("run_id").parquet(log_dir)
    return spark.read.schema(fails.schema).parquet(log_dir).select(fails.columns)


# -- catalog ----------------------------------------------------------------

def catalog_snapshot(spark: SparkSession, d: str) -> DataFrame:
    """Every object found by complete listings, with size, time and entity tag."""
    return _catalog(spark, d)


def coverage_by_prefix(spark: SparkSession, d: str) -> DataFrame:
    """How much of each prefix's archive series the mirror holds."""
    return C.coverage_by_prefix(_catalog(spark, d), _held(spark, d), HOST_FOLDER)


def largest_prefixes(spark: SparkSession, d: str) -> DataFrame:
    """The twenty prefixes with most archives."""
    return C.largest_prefixes(_catalog(spark, d), 20)


def approx_archive_size_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile archive size per dataset."""
    return C.approx_archive_size_quantiles(_catalog(spark, d))


def archive_span_by_prefix(spark: SparkSession, d: str) -> DataFrame:
    """First and last archive day and count per prefix."""
    return C.archive_span_by_prefix(_catalog(spark, d))


def missing_archive_days(spark: SparkSession, d: str) -> DataFrame:
    """Days missing inside each prefix's run of daily archives."""
    return C.missing_archive_days(_catalog(spark, d))


def missing_checksums(spark: SparkSession, d: str) -> DataFrame:
    """Archives without a checksum object and checksums without an archive."""
    return C.missing_checksums(_catalog(spark, d))


def partial_downloads(spark: SparkSession, d: str) -> DataFrame:
    """Mirrored archives whose size differs from the listed size."""
    return C.partial_downloads(load(spark, d, "mirror_files"), _catalog(spark, d), HOST_FOLDER)


def outdated_mirror_files(spark: SparkSession, d: str) -> DataFrame:
    """Mirrored archives older than their current publication."""
    return C.outdated_mirror_files(load(spark, d, "mirror_files"), _catalog(spark, d), HOST_FOLDER)


def orphan_mirror_files(spark: SparkSession, d: str) -> DataFrame:
    """Mirror files that no listed object accounts for."""
    return C.orphan_mirror_files(load(spark, d, "mirror_files"), _catalog(spark, d), HOST_FOLDER)


def download_volume(spark: SparkSession, d: str) -> DataFrame:
    """Bytes each manifest still has to download, priced from the listing."""
    urls = _urls(spark, d)
    pending = M.pending_urls(urls, _held(spark, d))
    return C.download_volume(pending, _catalog(spark, d), urls, BASE_URL)


def catalog_merge(spark: SparkSession, d: str) -> DataFrame:
    """Merge the current listing into the catalog known from the manifests
    and upsert the result into the catalog state table by key."""
    from mirrorlake.sinks.tables import upsert

    merged = C.catalog_merge(C.manifest_keys(_urls(spark, d), BASE_URL), _catalog(spark, d))
    return upsert(merged, os.path.join(work_dir(spark, "catalog_merge"), "catalog"), ["key"])


def dataset_coverage(spark: SparkSession, d: str) -> DataFrame:
    """Archives, mirrored and missing counts and bytes per dataset template."""
    return C.dataset_coverage(_catalog(spark, d), _held(spark, d), HOST_FOLDER, load(spark, d, "catalog_jobs"))


def symbol_lifecycle(spark: SparkSession, d: str) -> DataFrame:
    """First and last archive day per symbol and dataset, and whether the
    symbol stopped before its dataset's latest day."""
    return C.symbol_lifecycle(_catalog(spark, d), load(spark, d, "catalog_jobs"))


def republished_archives(spark: SparkSession, d: str) -> DataFrame:
    """Daily archives published again more than a week after their day."""
    return C.republished_archives(_catalog(spark, d), 7)


def stale_manifest_urls(spark: SparkSession, d: str) -> DataFrame:
    """Manifest URLs whose completely listed folder no longer holds the key."""
    run = _listing(spark, d)
    cat = C.catalog_snapshot(LS.walked_objects(run.pages, run.steps, run.outcomes))
    return C.stale_manifest_urls(_urls(spark, d), cat, run.outcomes.where("ok"), BASE_URL)


# -- planning transfers -----------------------------------------------------

def refetch_plan(spark: SparkSession, d: str) -> DataFrame:
    """Mirrored archives that are partial, outdated or republished, with the
    bytes that downloading them again would move per manifest."""
    return T.refetch_plan(_catalog(spark, d), load(spark, d, "mirror_files"), _urls(spark, d), BASE_URL, HOST_FOLDER)


def monthly_first_manifest(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Monthly archives where they exist and daily ones for the other months,
    also written as a manifest for the downloader."""
    from mirrorlake.sinks.manifests import write_manifests

    chosen = cut_lineage(T.monthly_first(_catalog(spark, d), BASE_URL), "monthly-first")
    name = F.lit("monthly_first.txt").alias("manifest")
    empty = spark.range(1).select(name, F.lit(None).cast("string").alias("url"))
    write_manifests(chosen.select(name, "url").unionByName(empty), out or work_dir(spark, "monthly_first"), S.new_run_id())
    return chosen


def split_download(spark: SparkSession, d: str, machines: int = 16, out: str | None = None) -> DataFrame:
    """Everything still to be downloaded, split into manifests of nearly equal
    bytes, one per machine, even where one stays empty."""
    from mirrorlake.sinks.manifests import write_manifests

    sizes = _catalog(spark, d).select(F.concat(F.lit(BASE_URL), "key").alias("url"), "size_bytes")
    sized = pending_urls(spark, d).select("url").distinct().join(sizes, "url", "left").select(
        "url", F.greatest(F.coalesce("size_bytes", F.lit(0)), F.lit(0)).cast("bigint").alias("bytes"))
    split = cut_lineage(T.split_evenly(cut_lineage(sized, "pending-sizes"), machines), "split-download")
    rows = split.select("part", "url").unionByName(
        spark.range(machines).select(F.col("id").cast("int").alias("part"), F.lit(None).cast("string").alias("url")))
    named = rows.select(F.format_string("part-%03d.txt", "part").alias("manifest"), "url")
    write_manifests(named, out or work_dir(spark, "split_download"), S.new_run_id())
    return split


def refresh_mirror(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Download missing, partial and outdated archives, check each against its
    listed size and published checksum, and store only sound ones."""
    from mirrorlake.plans.refresh import refresh_mirror as refresh

    catalog = cut_lineage(_catalog(spark, d), "catalog")
    stale = T.refetch_plan(catalog, load(spark, d, "mirror_files"), _urls(spark, d), BASE_URL, HOST_FOLDER)
    return refresh(T.refresh_targets(pending_urls(spark, d), stale), load(spark, d, "fetch_responses"),
                   load(spark, d, "fetch_checks"), catalog, BASE_URL, out or work_dir(spark, "refresh_mirror"))


# -- manifests on disk ------------------------------------------------------

def read_manifests(spark: SparkSession, d: str) -> DataFrame:
    """Manifest files on disk as clean URL rows."""
    return _urls(spark, d)


def map_paths(spark: SparkSession, d: str) -> DataFrame:
    """Mirror path of every manifest URL."""
    return M.map_paths(_urls(spark, d))


def unsafe_paths(spark: SparkSession, d: str) -> DataFrame:
    """Manifest URLs that would land outside the mirror root or under a scheme folder."""
    return M.unsafe_paths(_urls(spark, d))


def duplicate_urls(spark: SparkSession, d: str) -> DataFrame:
    """URLs on more than one manifest line."""
    return C.duplicate_urls(_urls(spark, d))


def manifest_line_quality(spark: SparkSession, d: str) -> DataFrame:
    """Blank, padded, repeated and distinct lines per manifest file."""
    return C.manifest_line_quality(load(spark, d, "manifest_lines"))


def approx_distinct_urls(spark: SparkSession, d: str) -> DataFrame:
    """Estimated distinct URLs per manifest."""
    return C.approx_distinct_urls(_urls(spark, d))


# -- mirror and downloads ---------------------------------------------------

def scan_mirror(spark: SparkSession, d: str) -> DataFrame:
    """Archive files and done-markers the mirror holds, by archive path."""
    return _held(spark, d)


def mirror_usage(spark: SparkSession, d: str) -> DataFrame:
    """Files, markers and bytes per mirror folder."""
    return M.mirror_usage(load(spark, d, "mirror_files"))


def pending_urls(spark: SparkSession, d: str) -> DataFrame:
    """Manifest URLs whose archive is neither mirrored nor marked done."""
    return M.pending_urls(_urls(spark, d), _held(spark, d))


def fetch_urls(spark: SparkSession, d: str) -> DataFrame:
    """Outcome of fetching every pending URL with up to three attempts."""
    pending = M.pending_urls(_urls(spark, d), _held(spark, d)).select("url").distinct()
    return fetch_table(pending, load(spark, d, "fetch_responses"))


def retry_profile(spark: SparkSession, d: str) -> DataFrame:
    """Attempts needed by pending downloads and the back-off they would cost."""
    return retry_table(fetch_urls(spark, d))


def failure_history(spark: SparkSession, d: str) -> DataFrame:
    """Earlier download failures per URL and whether they are settled now."""
    return FL.failure_history(load(spark, d, "failure_logs"), _held(spark, d))


def write_failures(spark: SparkSession, d: str, run_id: str | None = None, out: str | None = None) -> DataFrame:
    """Append the URLs that used up their download attempts to the failure log
    in folder `out`, and return those of this run."""
    run_id = run_id or S.new_run_id()
    pending = M.pending_urls(_urls(spark, d), _held(spark, d))
    fetched = fetch_table(pending.select("url").distinct(), load(spark, d, "fetch_responses"))
    failed = pending.join(fetched.where(~F.col("ok")), "url").select(
        F.lit(run_id).alias("run_id"), F.lit("download").alias("stage"), "manifest", "url",
        F.col("attempts").cast("int").alias("attempts"), "error")
    log_dir = os.path.join(out or work_dir(spark, "write_failures"), "failure_log")
    S.append_failure_log(failed, log_dir)
    return spark.read.schema(failed.schema).parquet(log_dir).where(F.col("run_id") == run_id).select(
        "run_id", "stage", "manifest", "url", "attempts", "error")


def _sync(spark: SparkSession, d: str, name: str, prior=None, mirror_files=None, urls=None):
    out = work_dir(spark, name)
    run = S.sync_manifests(
        spark, urls if urls is not None else _urls(spark, d),
        mirror_files if mirror_files is not None else load(spark, d, "mirror_files"),
        os.path.join(out, "mirror"), os.path.join(out, "state"),
        responses=load(spark, d, "fetch_responses"), prior=prior)
    S.append_failure_log(S.failed_downloads(run), os.path.join(out, "state", "failure_log"))
    return run, out


def write_mirror(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Download each pending archive once into the mirror tree under
    `<out>/mirror`; one status row per path. Paths that would leave the
    mirror root are not fetched."""
    out = out or work_dir(spark, "write_mirror")
    pending = M.pending_urls(_urls(spark, d), _held(spark, d))
    paths = pending.groupBy("path").agg(F.min("url").alias("url"))
    status = S.fetch_and_write(spark, paths.where(~_unsafe()), os.path.join(out, "mirror"),
                               os.path.join(out, "status"), responses=load(spark, d, "fetch_responses"))
    got = F.col("ok") & F.col("written")
    done = status.select("path", got.alias("ok"), "attempts", F.when(got, F.col("bytes")).alias("bytes"),
                         F.coalesce("write_error", "error").alias("error"))
    rejected = paths.where(_unsafe()).select(
        "path", F.lit(False).alias("ok"), F.lit(0).cast("int").alias("attempts"),
        F.lit(None).cast("bigint").alias("bytes"), F.lit("unsafe_path").alias("error"))
    return done.unionByName(rejected)


def _unsafe():
    from mirrorlake.functions.text import path_escapes_root

    return path_escapes_root("path")


def sync_manifests(spark: SparkSession, d: str) -> DataFrame:
    """One download run over every manifest: skip mirrored archives, fetch the
    rest with retries, write them atomically, log failures, record completion."""
    run, out = _sync(spark, d, "sync_manifests")
    status = S.manifest_status(run, manifest_files(load(spark, d, "manifest_lines")))
    status.withColumn("run_id", F.lit(run.run_id)).write.mode("append").parquet(
        os.path.join(out, "state", "manifest_status"))
    return run.result()


def manifest_status(spark: SparkSession, d: str) -> DataFrame:
    """Which manifests a download run completed and which must be retried."""
    run, _ = _sync(spark, d, "manifest_status")
    return S.manifest_status(run, manifest_files(load(spark, d, "manifest_lines")))


def resume_sync(spark: SparkSession, d: str) -> DataFrame:
    """A second download run after a first: only what is still missing is fetched."""
    first, _ = _sync(spark, d, "resume_sync_1")
    mirror = S.mirror_after(load(spark, d, "mirror_files"), first)
    second, _ = _sync(spark, d, "resume_sync_2", prior=S.requests_after(None, first), mirror_files=mirror)
    return second.result()


def mirror_merge(spark: SparkSession, d: str) -> DataFrame:
    """Fold a download run's fetched paths into the mirror state table."""
    from mirrorlake.sinks.tables import upsert

    run, out = _sync(spark, d, "mirror_merge")
    table = os.path.join(out, "state", "mirror")
    existing = load(spark, d, "mirror_files").select("path", "size_bytes", F.lit("existing").alias("source"))
    upsert(existing, table, ["path"])
    fetched = run.paths.where(F.col("ok") & F.col("written")).select(
        "path", F.col("bytes").alias("size_bytes"), F.lit("fetched").alias("source"))
    return upsert(fetched, table, ["path"])


def sync_until_complete(spark: SparkSession, d: str) -> DataFrame:
    """Repeat download runs until one fetches nothing new; report where each URL ended."""
    from mirrorlake.plans.loop import sync_until_complete as loop

    out = work_dir(spark, "sync_until_complete")
    return loop(spark, _urls(spark, d), load(spark, d, "mirror_files"), load(spark, d, "fetch_responses"), out)


def generate_manifest(spark: SparkSession, d: str, pattern: str = DEFAULT_PATTERN,
                      glob: str = DEFAULT_GLOB) -> DataFrame:
    """Run one listing job end to end and publish its manifest when every
    listing it needs completed; returns the manifest's URLs."""
    g = _one_job(spark, d, pattern, glob)
    out = work_dir(spark, "generate_manifest")
    publish(g, out, S.new_run_id())
    from mirrorlake.sinks.manifests import read_published

    return read_published(spark, os.path.join(out, "manifests"))


def generate_manifests(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Run every job of the job table; publish a manifest per job that lists
    completely (a null url marks an empty one) and record the rest."""
    g = _generation(spark, d)
    out = out or work_dir(spark, "generate_manifests")
    publish(g, out, S.new_run_id())
    return g.manifests


def write_manifests(spark: SparkSession, d: str, out: str | None = None) -> DataFrame:
    """Write one URL manifest per publishing job and report what each holds."""
    g = _generation(spark, d)
    return publish(g, out or work_dir(spark, "write_manifests"), S.new_run_id())


def catalog_to_mirror(spark: SparkSession, d: str) -> DataFrame:
    """From the job table to the mirror in one job: publish current manifests
    from the listing, then download what the mirror lacks."""
    from mirrorlake.sinks.manifests import read_published

    g = _generation(spark, d)
    out = work_dir(spark, "catalog_to_mirror")
    publish(g, out, S.new_run_id())
    urls = read_published(spark, os.path.join(out, "manifests"))
    run = S.sync_manifests(spark, urls, load(spark, d, "mirror_files"), os.path.join(out, "mirror"),
                           os.path.join(out, "state"), responses=load(spark, d, "fetch_responses"))
    S.append_failure_log(S.failed_downloads(run), os.path.join(out, "state", "failure_log"))
    return run.result()


def write_bundles(spark: SparkSession, d: str, run_date: dt.date | None = None) -> DataFrame:
    """Pack every manifest file on disk into the dated flat bundle of the run."""
    from mirrorlake.sinks.bundles import manifest_members, write_bundle

    rows = manifest_members(load(spark, d, "manifest_lines"))
    return write_bundle(rows, work_dir(spark, "write_bundles"), run_date or today())


def bundle_manifests(spark: SparkSession, d: str, run_date: dt.date | None = None) -> DataFrame:
    """Generate and publish all manifests, then pack the published ones into
    one dated bundle for the download side."""
    from mirrorlake.sinks.bundles import write_bundle

    g = _generation(spark, d)
    out = work_dir(spark, "bundle_manifests")
    publish(g, out, S.new_run_id())
    rows = g.manifests.select(F.col("manifest").alias("member"), F.col("url").alias("line_no"),
                              F.col("url").alias("line"))
    packed = write_bundle(rows, os.path.join(out, "bundles"), run_date or today())
    return packed.select("bundle", "member", F.col("lines").alias("urls"), "bytes")


def pending_archives(spark: SparkSession, d: str) -> DataFrame:
    """Daily one-minute spot archives of the ZUSD-quoted symbols that are
    listed but not yet in the mirror."""
    g = _one_job(spark, d, DEFAULT_PATTERN, DEFAULT_GLOB)
    urls = g.urls.select("url").distinct().withColumn("path", mirror_path("url"))
    return urls.join(_held(spark, d).select("path"), "path", "left_anti").select("url", "path")


def today() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()
