"""From listing jobs to URL manifests.

jobs -> validate -> symbols at each root -> glob filter -> prefixes -> archive
URLs -> manifests. A job publishes its manifest only when its root and every
matched prefix resolve and list completely; one failing job never stops the
others.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.functions.listing import may_be_since
from mirrorlake.operators import jobs as J
from mirrorlake.operators.catalog import catalog_snapshot
from mirrorlake.operators.listing import walked_objects
from mirrorlake.plans.listing import ListingRun
from mirrorlake.session import cut_lineage
from mirrorlake.sinks.manifests import write_manifests


@dataclass
class ManifestGeneration:
    jobs: DataFrame
    listing: ListingRun
    base_url: str
    check_collisions: bool = True

    @cached_property
    def validated(self) -> DataFrame:
        return cut_lineage(J.validate_jobs(self.jobs, self.check_collisions), "jobs")

    @cached_property
    def valid(self) -> DataFrame:
        return self.validated.where("valid").select("pattern", "symbol_glob", "manifest")

    @cached_property
    def symbols(self) -> DataFrame:
        return cut_lineage(J.discover_symbols(self.valid, self.listing.health, self.listing.entries), "job-symbols")

    @cached_property
    def matched(self) -> DataFrame:
        return cut_lineage(J.filter_symbols(self.symbols, self.valid), "job-matched")

    @cached_property
    def expanded(self) -> DataFrame:
        return cut_lineage(J.expand_prefixes(self.matched), "job-prefixes")

    @cached_property
    def urls(self) -> DataFrame:
        return cut_lineage(J.build_urls(self.expanded, self.valid, self.listing.health, self.listing.entries,
                                        self.base_url), "job-urls")

    @cached_property
    def counts(self) -> DataFrame:
        return cut_lineage(J.run_counts(self.valid, self.listing.health, self.symbols, self.matched, self.expanded,
                                        self.urls), "job-counts")

    @cached_property
    def published(self) -> DataFrame:
        """manifest of every job that publishes."""
        return self.counts.where("published").select("manifest")

    @cached_property
    def manifests(self) -> DataFrame:
        """manifest, url for every publishing job; a job without urls gives one
        row with a null url so that its (empty) manifest is not lost."""
        return self._manifests_of(self.urls)

    def manifests_before(self, moment: dt.datetime) -> DataFrame:
        """`manifests` without the archives last modified at or after `moment`,
        so that a run for an earlier date names what that date had."""
        objects = walked_objects(self.listing.pages, self.listing.steps, self.listing.outcomes)
        # A key counts by its latest row, which is needed only if some row is that late.
        late = cut_lineage(objects.where(may_be_since("modified_text", moment)).select("key").distinct(), "late-keys")
        later = catalog_snapshot(objects.join(late, "key", "left_semi")).where(
            F.col("last_modified") >= F.lit(moment).cast("timestamp_ntz")).select(
            F.concat(F.lit(self.base_url), "key").alias("url"))
        return self._manifests_of(self.urls.join(later, "url", "left_anti"))

    def _manifests_of(self, urls: DataFrame) -> DataFrame:
        pub_urls = urls.join(self.published, "manifest", "left_semi").select("manifest", "url")
        empty = self.published.join(pub_urls.select("manifest").distinct(), "manifest", "left_anti").select(
            "manifest", F.lit(None).cast("string").alias("url"))
        return pub_urls.unionByName(empty)

    def request_counts(self) -> DataFrame:
        return J.listing_request_counts(self.valid, self.listing.buckets, self.listing.health,
                                        self.listing.steps, self.expanded)

    def failed_requests(self) -> DataFrame:
        """stage, url, attempts, last_status, manifest: requests of each valid
        job (browse pages of its root and prefixes, listing pages of its walks)
        that failed three times."""
        from mirrorlake.operators.failures import listing_failures

        fails = listing_failures(self.listing.buckets, self.listing.requests)
        roots = J.with_roots(self.valid).select("manifest", F.col("root").alias("prefix"))
        prefixes = self.expanded.join(self.valid, ["pattern", "symbol_glob"]).select("manifest", "prefix")
        owned = roots.unionByName(prefixes).distinct()
        return fails.join(owned, "prefix")


def publish(g: ManifestGeneration, out: str, run_id: str, manifests: DataFrame | None = None) -> DataFrame:
    """Write the manifests of every publishing job (`manifests` instead of all
    its urls, if given), the failure log of the listing stage, the per-job
    counts and the rejected jobs. Returns manifest, urls, bytes."""
    state = os.path.join(out, "state")
    written = write_manifests(g.manifests if manifests is None else manifests, os.path.join(out, "manifests"), run_id)
    fails = g.failed_requests().select(F.lit(run_id).alias("run_id"), "stage", "manifest", "url", "attempts", "last_status")
    for name, rows in (("listing_failure_log", fails), ("run_counts", g.counts), ("rejected_jobs", g.validated.where(~F.col("valid")))):
        rows.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id").parquet(os.path.join(state, name))
    return written
