"""Enrichment lookups: the tools' answers as keyed joins against your own tables.

Each lookup first reduces its table to **one row per key**, then left-joins it
to the requests, so a lookup never multiplies or loses input rows and a miss
is a null (or empty) result. Reductions use map-side partial
aggregation (``max_by`` over an ordering struct), which stays
balanced when one key holds a large share of the rows. Top-k lists use a
two-stage ranking over salted sub-groups, so a hot key is ranked by many
tasks before its few survivors meet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.text import domain_key, html_to_text, norm_email, norm_email_strict, strip_ws, url_host

# Sub-groups a key is split into before the final top-k ranking.
TOP_K_SALT = 32


def latest_per_key(df: DataFrame, key: str, order: list[str], keep: list[str], count_as: str | None = None) -> DataFrame:
    """One row per ``key``: the row greatest by ``order`` (nulls lowest), its ``keep`` columns.

    ``count_as`` adds the number of rows with that key.
    """
    best = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    aggs = [best.alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(key).agg(*aggs)
    return out.select(key, *[F.col(f"_best.{c}").alias(c) for c in keep], *([count_as] if count_as else []))


def top_k_per_key(df: DataFrame, key: str, order: list[Column], k: int, tie_id: str) -> DataFrame:
    """Rows ranked 1..k within ``key`` by ``order``, with column ``rank``.

    Ranks first inside ``TOP_K_SALT`` sub-groups of each key (salted by
    ``tie_id``), then among at most ``k * TOP_K_SALT`` survivors per key.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(tie_id)), F.lit(TOP_K_SALT)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(key, "_salt").orderBy(*order))).where(
        F.col("_r") <= k
    )
    second = first.withColumn("rank", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return second.where(F.col("rank") <= k).drop("_salt", "_r")


def ranked_list(top: DataFrame, key: str, value: Column, alias: str) -> DataFrame:
    """Collect a top-k table (at most k rows per key) into a list ordered by rank."""
    agg = top.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(F.col("rank"), value.alias("v")))).alias("_l"))
    return agg.select(key, F.transform("_l", lambda x: x.v).alias(alias))


# ----------------------------------------------------------------------------- CRM


CRM_COLUMNS = ["interaction_id", "contact_email", "company_name", "interaction_ts", "channel", "status",
               "deal_value", "notes", "updated_ts"]


def crm_current(crm: DataFrame) -> DataFrame:
    """Current version of each CRM interaction, plus ``versions`` (distinct rows per id).

    The greatest ``updated_ts`` wins; ties go to the greatest status, then
    channel (binary order), then deal value and notes (nulls lowest).
    """
    best = F.max_by(
        F.struct(*[F.col(c) for c in CRM_COLUMNS if c != "interaction_id"]),
        F.struct("updated_ts", "status", "channel", "deal_value", "notes"),
    )
    versions = F.count_distinct(F.struct(*[F.col(c) for c in CRM_COLUMNS]))
    out = crm.groupBy("interaction_id").agg(best.alias("_b"), versions.alias("versions"))
    return out.select("interaction_id", *[F.col(f"_b.{c}").alias(c) for c in CRM_COLUMNS if c != "interaction_id"],
                      "versions")


def crm_history_by_email(current: DataFrame) -> DataFrame:
    """Per lead email: interaction count, total deal value, last contact and its status.

    Emails match trimmed and lower-cased; obfuscated ' at ' addresses and
    nulls never match.
    """
    c = current.withColumn("email_key", norm_email_strict("contact_email")).where(F.col("email_key").isNotNull())
    return c.groupBy("email_key").agg(
        F.count_distinct("interaction_id").alias("interactions"),
        F.sum("deal_value").alias("total_deal_value"),
        F.max("interaction_ts").alias("last_interaction_ts"),
        F.max_by("status", F.struct("interaction_ts", "interaction_id")).alias("last_status"),
    )


def lookup_crm_history(leads: DataFrame, crm: DataFrame) -> DataFrame:
    """Each lead with its CRM history; no history is a valid answer (0 interactions)."""
    hist = crm_history_by_email(crm_current(crm))
    l = leads.withColumn("email_key", norm_email_strict("email"))
    j = l.join(hist, "email_key", "left")
    return j.withColumn("interactions", F.coalesce("interactions", F.lit(0)).cast("bigint")).drop("email_key")


# ----------------------------------------------------------------------------- profiles


def company_latest(companies: DataFrame) -> DataFrame:
    """Current profile per company domain key, with ``versions`` and sorted distinct technologies."""
    c = companies.withColumn("domain_key", url_host("domain")).where(F.col("domain_key").isNotNull())
    keep = ["company_id", "name", "industry", "sector", "employee_count", "annual_revenue", "company_type",
            "headquarters", "technologies", "funding", "open_positions", "updated_ts"]
    out = latest_per_key(c, "domain_key", ["updated_ts", "company_id"], keep, count_as="versions")
    return out.withColumn("technologies", F.array_sort(F.array_distinct("technologies")))


def contact_latest(contacts: DataFrame) -> DataFrame:
    """Current person profile per normalised work email, with ``records`` merged."""
    c = contacts.withColumn("email_norm", norm_email("work_email")).where(F.col("email_norm").isNotNull())
    keep = ["contact_id", "full_name", "job_title", "company_id", "linkedin_url", "twitter_handle", "location",
            "work_phone", "employment_history", "updated_ts"]
    return latest_per_key(c, "email_norm", ["updated_ts", "contact_id"], keep, count_as="records")


def lookup_company_profile(leads: DataFrame, contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """Each lead with its person profile (by email) and company profile (by domain key)."""
    person = contact_latest(contacts).select(
        F.col("email_norm").alias("_email"), "contact_id", "full_name", F.col("job_title").alias("person_title")
    )
    company = company_latest(companies).select(
        F.col("domain_key").alias("_domain"),
        "company_id",
        F.col("name").alias("company_profile_name"),
        "industry",
        "employee_count",
        "technologies",
    )
    l = leads.withColumn("_email", norm_email("email")).withColumn("_domain", domain_key("company_website", "email"))
    return l.join(person, "_email", "left").join(company, "_domain", "left").drop("_email", "_domain")


# ----------------------------------------------------------------------------- websites


def page_texts(pages: DataFrame) -> DataFrame:
    """Readable text and host of every successfully fetched page."""
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull() & (F.col("html") != ""))
    return ok.select("page_id", url_host("url").alias("host"), html_to_text("html").alias("text"), "fetched_ts")


def latest_page_per_host(pages: DataFrame) -> DataFrame:
    """The newest good page of each host (ties to the greatest page id)."""
    t = page_texts(pages).where(F.col("host").isNotNull())
    return latest_per_key(t, "host", ["fetched_ts", "page_id"], ["page_id", "text"])


def lookup_website(leads: DataFrame, pages: DataFrame) -> DataFrame:
    """Each lead with the text of its company home page, matched on the normalised host."""
    site = latest_page_per_host(pages).withColumnRenamed("text", "page_text")
    l = leads.withColumn("host", url_host("company_website"))
    return l.join(site, "host", "left")


# ----------------------------------------------------------------------------- social posts


def posts_by_email(posts: DataFrame, k: int = 3) -> DataFrame:
    """Per normalised author email: the k newest post ids (newest first) and the post count."""
    p = posts.withColumn("email_key", norm_email("author_email")).where(F.col("email_key").isNotNull())
    top = top_k_per_key(p, "email_key", [F.col("posted_ts").desc(), F.col("post_id").desc()], k, "post_id")
    lists = ranked_list(top, "email_key", F.struct("post_id", "posted_ts", "platform", "post_text"), "posts")
    counts = p.groupBy("email_key").agg(F.count(F.lit(1)).alias("post_count"))
    return counts.join(lists, "email_key", "left")


def lookup_recent_posts(leads: DataFrame, posts: DataFrame, k: int = 3) -> DataFrame:
    """Each lead with its k newest posts; none gives an empty list and a zero count."""
    per = posts_by_email(posts, k)
    l = leads.withColumn("email_key", norm_email("email"))
    j = l.join(per, "email_key", "left")
    empty = F.array().cast("array<struct<post_id:bigint,posted_ts:timestamp_ntz,platform:string,post_text:string>>")
    return j.withColumn("posts", F.coalesce("posts", empty)).withColumn(
        "post_count", F.coalesce("post_count", F.lit(0)).cast("bigint")
    ).drop("email_key")


def social_activity(posts: DataFrame) -> DataFrame:
    """Per normalised author email: posts, sorted distinct platforms, active period, likes."""
    p = posts.withColumn("email_norm", norm_email("author_email")).where(F.col("email_norm").isNotNull())
    return p.groupBy("email_norm").agg(
        F.count(F.lit(1)).alias("posts"),
        F.array_sort(F.collect_set("platform")).alias("platforms"),
        F.min("posted_ts").alias("first_post_ts"),
        F.max("posted_ts").alias("last_post_ts"),
        F.sum("likes").cast("bigint").alias("total_likes"),
    )


# ----------------------------------------------------------------------------- hotels


def reviews_by_hotel(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Per hotel id: the k newest reviews (ties to the greater id first) and the review count."""
    top = top_k_per_key(reviews, "hotel_id", [F.col("review_ts").desc(), F.col("review_id").desc()], k, "review_id")
    lists = ranked_list(top, "hotel_id", F.struct("review_id", "review_text"), "top_reviews")
    counts = reviews.groupBy("hotel_id").agg(F.count(F.lit(1)).alias("review_count"))
    return counts.join(lists, "hotel_id", "left")


def lookup_hotel_reviews(requests: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """Each hotel request with the k newest reviews of its hotel; none gives an empty list."""
    per = reviews_by_hotel(reviews, k)
    j = requests.join(per, "hotel_id", "left")
    empty = F.array().cast("array<struct<review_id:bigint,review_text:string>>")
    return j.withColumn("top_reviews", F.coalesce("top_reviews", empty)).withColumn(
        "review_count", F.coalesce("review_count", F.lit(0)).cast("bigint")
    )


def clean_amenities(c: Column | str) -> Column:
    """Amenities trimmed and lower-cased, nulls and empties dropped, distinct, sorted."""
    col = F.col(c) if isinstance(c, str) else c
    cleaned = F.filter(F.transform(col, lambda a: F.lower(strip_ws(a))), lambda a: a.isNotNull() & (a != ""))
    return F.array_sort(F.array_distinct(cleaned))


def hotel_amenities(hotels: DataFrame) -> DataFrame:
    """Per hotel id: its cleaned amenity list (empty for a null list)."""
    return hotels.select(
        "hotel_id",
        F.coalesce(clean_amenities("amenities"), F.array().cast("array<string>")).alias("amenities"),
    )


def lookup_hotel_amenities(requests: DataFrame, hotels: DataFrame) -> DataFrame:
    """Each hotel request with its hotel's amenities and whether the hotel is known."""
    per = hotel_amenities(hotels).withColumn("known_hotel", F.lit(True))
    j = requests.join(per, "hotel_id", "left")
    return j.withColumn("known_hotel", F.coalesce("known_hotel", F.lit(False))).withColumn(
        "amenities", F.coalesce("amenities", F.array().cast("array<string>"))
    )
