"""One listing pass over recorded browse and listing pages.

Parsing, request selection and the cursor walk are shared by every job and
report that reads the remote catalog, so they are computed once per run and
reused. Parsed pages, requests, entries and per-prefix health are written to
the shared folder, so every later plan starts from a flat scan instead of
carrying the whole listing plan along, and every run sees the tables as they
are when it starts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from mirrorlake.operators import landing, listing
from mirrorlake.operators.jobs import prefix_health
from mirrorlake.session import cut_lineage


@dataclass
class ListingRun:
    landing_pages: DataFrame
    listing_pages: DataFrame
    suffix: str = ".zip"

    @cached_property
    def buckets(self) -> DataFrame:
        return cut_lineage(landing.resolve_buckets(self.landing_pages), "buckets")

    @cached_property
    def pages(self) -> DataFrame:
        return cut_lineage(listing.parse_listing_pages(self.listing_pages), "pages")

    @cached_property
    def requests(self) -> DataFrame:
        return cut_lineage(listing.listing_requests(self.pages), "listing-requests")

    @cached_property
    def _walk(self) -> tuple[DataFrame, DataFrame]:
        return listing.walk_listings(self.requests)

    @property
    def steps(self) -> DataFrame:
        return self._walk[0]

    @property
    def outcomes(self) -> DataFrame:
        return self._walk[1]

    @cached_property
    def entries(self) -> DataFrame:
        return cut_lineage(listing.list_prefixes(self.pages, self.steps, self.outcomes, self.suffix), "listing-entries")

    @cached_property
    def health(self) -> DataFrame:
        return cut_lineage(prefix_health(self.buckets, self.outcomes), "listing-health")
