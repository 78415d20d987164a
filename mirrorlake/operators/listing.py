"""Bucket listings: answers, entries, cursors and the paged walk per prefix.

A listing request is a (prefix, marker) pair; a null marker is the first
page. Several rows can record one request (retries, repeats). Its answer is
the lowest attempt among 1-3 with status 200, and the one fetched last when
that attempt was recorded more than once.

The walk that follows cursors from the first page is the serial part of a
listing. Here it runs as a distributed list-ranking job: every request knows
its successor (the request its cursor names), and each round doubles the
distance a pointer jumps, so a prefix with P pages needs about log2(P) rounds
of joins and no prefix is ever gathered into one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.functions import listing as lx
from mirrorlake.session import cut_lineage

_MAX_ATTEMPTS = 3


def _answered(attempt="attempt", status="status"):
    return (F.col(status) == 200) & F.col(attempt).between(1, _MAX_ATTEMPTS)


def answer_order(attempt: str = "attempt", fetched_at: str = "fetched_at"):
    """Ordering key of a request's successful rows, smallest first: the
    lowest attempt, and among rows recorded for the same attempt the one
    fetched last."""
    return F.struct(F.col(attempt).alias("attempt"),
                    (F.lit(0) - F.unix_micros(F.col(fetched_at).cast("timestamp"))).alias("recency"))


def parse_listing_pages(listing_pages: DataFrame) -> DataFrame:
    """Row-wise parse of every recorded listing response. Whether a page
    continues, and from where, stands beside it, so that following cursors
    doesn't read the keys."""
    parsed = listing_pages.select(
        "prefix", "marker", "attempt", "status", "fetched_at", "request_url", "xml",
        lx.parse_page("xml").alias("page"),
    )
    return parsed.select(
        "prefix", "marker", "attempt", "status", "fetched_at", "request_url", "page",
        lx.page_is_truncated(F.col("page")).alias("is_truncated"),
        lx.page_cursor(F.col("page")).alias("cursor"),
        _answered().alias("ok"),
        lx.page_is_malformed("xml", F.col("page")).alias("malformed"),
    ).drop("xml")


def listing_requests(pages: DataFrame) -> DataFrame:
    """One row per recorded request: whether it was answered, the answer's
    attempt and cursor fields, and how many requests it cost (attempts up to
    the first success, or all three)."""
    small = pages.select(
        "prefix", "marker", "attempt", "ok", "request_url", "status",
        F.when(F.col("ok"), F.struct(
            answer_order().alias("order"),
            F.col("attempt"),
            F.col("malformed"),
            F.when(~F.col("malformed"), F.col("is_truncated")).alias("is_truncated"),
            F.when(~F.col("malformed"), F.col("cursor")).alias("cursor"),
        )).alias("answer"),
    )
    return small.groupBy("prefix", "marker").agg(
        F.min("answer").alias("answer"),
        F.count_distinct("attempt").alias("attempts_recorded"),
        F.max(F.struct(F.col("attempt"), F.col("status"))).alias("highest"),
        F.min("request_url").alias("request_url"),
    ).select(
        "prefix", "marker", "request_url", "attempts_recorded",
        F.col("answer").isNotNull().alias("answered"),
        F.col("answer.attempt").alias("answer_attempt"),
        F.col("answer.malformed").alias("malformed"),
        F.col("answer.is_truncated").alias("is_truncated"),
        F.when(F.col("answer.is_truncated"), F.col("answer.cursor")).alias("next_cursor"),
        F.coalesce(F.col("answer.attempt"), F.lit(_MAX_ATTEMPTS)).alias("requests_made"),
        F.col("highest.status").alias("last_status"),
    )


def listing_cursors(requests: DataFrame) -> DataFrame:
    """Per answered request: does the listing continue, and from which marker."""
    return requests.where("answered").select(
        "prefix", "marker",
        F.when(~F.col("malformed"), F.col("is_truncated")).alias("is_truncated"),
        F.when(~F.col("malformed"), F.col("next_cursor")).alias("next_cursor"),
        F.when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("is_truncated") & F.col("next_cursor").isNull(), F.lit("no_cursor"))
        .alias("error"),
    )


def parse_listing_entries(pages: DataFrame, suffix: str = ".zip") -> DataFrame:
    """Ordered entries of every answer: sub-directories, then `suffix` files."""
    answers = _answer_rows(pages)
    return answers.select(
        "prefix", "marker",
        F.posexplode(lx.page_entries(F.col("page"), F.col("prefix"), suffix)).alias("pos", "entry"),
    ).select("prefix", "marker", "pos", "entry.kind", "entry.name").dropDuplicates(["prefix", "marker", "pos"])


def _answer_rows(pages: DataFrame) -> DataFrame:
    """The answering row of each request (see answer_order), well-formed only.
    Exact repeats of that row may remain; consumers drop them by key."""
    first_ok = pages.where("ok").groupBy("prefix", "marker").agg(F.min(answer_order()).alias("o")).select(
        "prefix", "marker", F.col("o.attempt").alias("attempt"), F.col("o.recency").alias("recency"))
    keyed = pages.where("ok AND NOT malformed").withColumn("recency", answer_order()["recency"])
    return _join(keyed, first_ok, ["prefix", NullSafe("marker"), "attempt", "recency"], "left_semi").drop("recency")


class NullSafe(str):
    """A join key that also matches nulls (the first page has a null marker)."""


def _join(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on `keys` (plain names or NullSafe names), keeping the left
    columns and the right's non-key columns. Aliases keep self-joins of one
    lineage unambiguous."""
    lt, rt = left.alias("_lt"), right.alias("_rt")
    cond = None
    for k in keys:
        a, b = F.col(f"_lt.{k}"), F.col(f"_rt.{k}")
        c = a.eqNullSafe(b) if isinstance(k, NullSafe) else a == b
        cond = c if cond is None else cond & c
    out = lt.join(rt, cond, how)
    cols = [F.col(f"_lt.{c}") for c in left.columns]
    if how not in ("left_semi", "left_anti"):
        cols += [F.col(f"_rt.{c}") for c in right.columns if c not in keys]
    return out.select(*cols)


def walk_listings(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Follow cursors from each prefix's first page.

    Returns `(steps, outcomes)`.
    steps: prefix, marker, page_no, recorded, requests_made - every request the
    walk makes, up to and including the one where it fails.
    outcomes: prefix, ok, marker, error - one row per walked prefix; `marker`
    and `error` name the failing request ('fetch_failed', 'malformed',
    'no_cursor' or 'cursor_loop').
    A request that no row records is an empty page that is not truncated.

    Method (pointer doubling): the state holds, per request, the request 2**k
    cursor steps ahead and, once known, its first position on the walk. Round
    k joins the state with itself once: every request of known position p
    passes position p + 2**k to the request 2**k ahead, and every pointer
    doubles. A request keeps its smallest position, so after the rounds every
    request of the walk has its first position. A cursor loop is the one walk
    request whose cursor points to a request at an equal or earlier position.
    """
    recorded = requests.select(
        "prefix", "marker",
        F.when(~F.col("answered"), F.lit("fetch_failed"))
        .when(F.col("malformed"), F.lit("malformed"))
        .when(F.col("is_truncated") & F.col("next_cursor").isNull(), F.lit("no_cursor"))
        .alias("step_error"),
        F.when(F.col("answered") & ~F.col("malformed") & F.col("is_truncated"), F.col("next_cursor")).alias("next"),
        F.lit(True).alias("recorded"),
        F.col("requests_made").cast("int").alias("requests_made"),
    )
    targets = recorded.where(F.col("next").isNotNull()).select("prefix", F.col("next").alias("marker")).distinct()
    unrecorded = _join(targets, recorded.select("prefix", "marker"), ["prefix", NullSafe("marker")], "left_anti").select(
        "prefix", "marker",
        F.lit(None).cast("string").alias("step_error"),
        F.lit(None).cast("string").alias("next"),
        F.lit(False).alias("recorded"),
        F.lit(1).alias("requests_made"),
    )
    nodes = cut_lineage(recorded.unionByName(unrecorded), "walk-nodes")

    # A walk makes each request at most once before it ends or loops, so with
    # n requests per prefix, positions up to n are enough: ceil(log2(n + 1))
    # rounds cover them.
    widest = nodes.groupBy("prefix").count().agg(F.max("count")).first()[0] or 0
    rounds = max(1, math.ceil(math.log2(widest + 1)))

    state = nodes.select(
        "prefix", "marker", F.col("next").alias("ahead"),
        F.when(F.col("marker").isNull(), F.lit(0)).alias("pos"))
    for k in range(rounds):
        stride = 2**k
        far = state.select("prefix", F.col("marker").alias("ahead"), F.col("ahead").alias("further"))
        j = state.join(far, ["prefix", "ahead"], "left")
        moved = j.select("prefix", "marker", F.col("further").alias("ahead"), "pos")
        passed = j.where(F.col("pos").isNotNull() & F.col("ahead").isNotNull()).select(
            "prefix", F.col("ahead").alias("marker"), F.lit(None).cast("string").alias("ahead"),
            (F.col("pos") + F.lit(stride)).alias("pos"))
        # The state table joins itself every round; writing each round keeps
        # the plan flat instead of doubling in size.
        state = cut_lineage(
            moved.unionByName(passed).groupBy("prefix", "marker").agg(
                F.max("ahead").alias("ahead"), F.min("pos").alias("pos")),
            "walk-state")

    on_walk = _join(state.where(F.col("pos").isNotNull()).select("prefix", "marker", "pos"),
                    nodes, ["prefix", NullSafe("marker")])
    seen = on_walk.select("prefix", F.col("marker").alias("next"), F.col("pos").alias("seen_pos"))
    loops = on_walk.join(seen, ["prefix", "next"]).where(F.col("seen_pos") <= F.col("pos")).select(
        "prefix", F.col("pos").alias("loop_pos"))
    steps = on_walk.join(loops, "prefix", "left").where(
        F.col("loop_pos").isNull() | (F.col("pos") <= F.col("loop_pos"))).select(
        "prefix", "marker", F.col("pos").cast("int").alias("page_no"), "recorded", "requests_made", "step_error",
        F.col("loop_pos").isNotNull().alias("loops"))
    steps = cut_lineage(steps, "walk-steps")
    last = steps.groupBy("prefix").agg(
        F.max(F.struct("page_no", "marker", "step_error", "loops")).alias("last"))
    error = F.when(F.col("last.loops"), F.lit("cursor_loop")).otherwise(F.col("last.step_error"))
    outcomes = last.select(
        "prefix",
        error.isNull().alias("ok"),
        F.when(error.isNotNull(), F.col("last.marker")).alias("marker"),
        error.alias("error"),
    )
    return steps.select("prefix", "marker", "page_no", "recorded", "requests_made"), outcomes


def _walked_requests(pages: DataFrame, steps: DataFrame, outcomes: DataFrame) -> DataFrame:
    """prefix, marker, page_no, attempt, recency, copies: which row answers each
    request of the complete walks, and how many equal it. Written as a small
    table, so that pages usually meet it without a shuffle of their keys."""
    order = answer_order()
    answers = pages.where("ok").groupBy("prefix", "marker", order["attempt"].alias("attempt"), order["recency"].alias("recency")).count()
    first = answers.groupBy("prefix", "marker").agg(F.min(F.struct("attempt", "recency", "count")).alias("o"))
    ok_steps = steps.where("recorded").join(outcomes.where("ok").select("prefix"), "prefix", "left_semi")
    found = _join(ok_steps.select("prefix", "marker", "page_no"), first, ["prefix", NullSafe("marker")])
    return cut_lineage(found.select("prefix", "marker", "page_no", "o.attempt", "o.recency", F.col("o.count").alias("copies")), "walked-requests")


def _pages_of(pages: DataFrame, requests: DataFrame) -> DataFrame:
    """prefix, marker, page_no, fetched_at, page of `_walked_requests` rows."""
    keyed = pages.where("ok AND NOT malformed").select(
        "prefix", "marker", "attempt", answer_order()["recency"].alias("recency"), "fetched_at", "page")
    return _join(keyed, requests.drop("copies"), ["prefix", NullSafe("marker"), "attempt", "recency"])


def list_prefixes(pages: DataFrame, steps: DataFrame, outcomes: DataFrame, suffix: str = ".zip") -> DataFrame:
    """All entries of every complete walk, numbered by page and position."""
    requests = _walked_requests(pages, steps, outcomes)

    def entries(some: DataFrame) -> DataFrame:
        return _pages_of(pages, some).select(
            "prefix", F.col("page_no").cast("int").alias("page_no"),
            F.posexplode(lx.page_entries(F.col("page"), F.col("prefix"), suffix)).alias("pos", "entry"),
        ).select("prefix", "page_no", "pos", "entry.kind", "entry.name")

    # Only answers that were recorded more than once give an entry twice.
    return entries(requests.where("copies = 1")).unionByName(
        entries(requests.where("copies > 1")).dropDuplicates(["prefix", "page_no", "pos"]))


def listing_errors(outcomes: DataFrame) -> DataFrame:
    """The request at which each failed walk breaks, and why."""
    return outcomes.where(~F.col("ok")).select("prefix", "marker", "error")


def walked_objects(pages: DataFrame, steps: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Every non-empty Contents/Key on the pages of complete walks, with the
    page's fetch time: prefix, page_no, fetched_at, key, size_text,
    modified_text, etag_text."""
    answers = _pages_of(pages, _walked_requests(pages, steps, outcomes))
    return answers.select("prefix", "page_no", "fetched_at", F.explode("page.Contents").alias("o")).where("o.Key != ''").select(
        "prefix", "page_no", "fetched_at", F.col("o.Key").alias("key"), F.col("o.Size").alias("size_text"),
        F.col("o.LastModified").alias("modified_text"), F.col("o.ETag").alias("etag_text"))


def listing_page_sizes(pages: DataFrame, steps: DataFrame, outcomes: DataFrame) -> DataFrame:
    """prefix, complete, pages, keys, largest_page: how many requests each
    walked prefix takes and how full its pages are (non-empty keys of any
    suffix), to size page and concurrency settings for a bucket."""
    answers = _answer_rows(pages).select(
        "prefix", "marker",
        F.size(F.filter(F.coalesce(F.col("page.Contents"), F.array()),
                        lambda c: c["Key"].isNotNull() & (c["Key"] != ""))).alias("n_keys"))
    answers = answers.groupBy("prefix", "marker").agg(F.max("n_keys").alias("n_keys"))
    per_step = _join(steps.select("prefix", "marker", "page_no"), answers, ["prefix", NullSafe("marker")], "left")
    sized = per_step.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum("n_keys"), F.lit(0)).cast("bigint").alias("keys"),
        F.coalesce(F.max("n_keys"), F.lit(0)).cast("int").alias("largest_page"))
    return sized.join(outcomes.select("prefix", F.col("ok").alias("complete")), "prefix").select(
        "prefix", "complete", F.col("pages").cast("bigint").alias("pages"), "keys", "largest_page")
