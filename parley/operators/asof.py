"""What was known at a moment: lookups against tables that keep their old versions.

A moment is never paired with every version of its key. Updates and moments of a key form one
timeline, and running totals along it (sums and greatest values) give each moment what came
before. The totals are taken in two steps, within each day and over whole days, so a key with a
third of all rows is spread over as many tasks as it has days.

A greatest value can be withdrawn, as when a contact's interaction is corrected to belong to
someone else. Such values hold for a span of time. Each span is split into few blocks of the
timeline, of sizes 1, 2, 4 and so on, and a moment looks up the one block of each size around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.text import domain_key, norm_email, norm_email_strict, url_host

LEVELS = 53
"""Block sizes: 2 ** 52 microseconds are 142 years."""


def known_by(moments: DataFrame, updates: DataFrame, sums: list[str], greatest: list[str]) -> DataFrame:
    """``moments`` (``id``, ``key``, ``at``) with totals over the ``updates`` of the same key at or before ``at``.

    ``updates`` has ``key``, ``at`` and the columns named in ``sums`` and ``greatest``; a total over nothing is null.
    """
    columns = [*sums, *greatest]
    line = moments.where("key is not null").select("id", "key", "at").unionByName(updates.where("key is not null"), allowMissingColumns=True)
    line = line.withColumn("day", F.to_date("at"))

    def total(c: str) -> Column:
        return F.sum(c) if c in sums else F.max(c)

    days = line.groupBy("key", "day").agg(*(total(c).alias(c) for c in columns))
    before = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("key", "day", *(total(c).over(before).alias(f"{c}_before") for c in columns))
    today = Window.partitionBy("key", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.select("id", "key", "day", *(total(c).over(today).alias(f"{c}_today") for c in columns)).where("id is not null")

    def both(c: str) -> Column:
        early, late = F.col(f"{c}_before"), F.col(f"{c}_today")
        return F.coalesce(early + late, early, late) if c in sums else F.greatest(early, late)

    return line.join(days, ["key", "day"]).select("id", *(both(c).alias(c) for c in columns))


def greatest_in_span(moments: DataFrame, spans: DataFrame, value: str) -> DataFrame:
    """``id`` and the greatest ``value`` among the ``spans`` (``key``, ``start``, ``stop``) of the same key around ``at``.

    A span holds its start but not its stop. Moments outside all spans give no row.
    """
    micros = {c: F.unix_micros(F.col(c).cast("timestamp")) for c in ("at", "start", "stop")}

    sides = spans.select("key", value, micros["start"].alias("a"), micros["stop"].alias("b")).withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))))
    sides = sides.withColumn("l", F.expr("shiftright(a + shiftleft(1L, level) - 1, level)")).withColumn("r", F.expr("shiftright(b, level)")).where("l < r")
    ends = F.array(F.when(F.col("l") % 2 != 0, F.col("l")), F.when(F.col("r") % 2 != 0, F.col("r") - 1))
    held = sides.select("key", "level", value, F.explode(F.array_compact(ends)).alias("block"))
    held = held.groupBy("key", "level", "block").agg(F.max(value).alias(value))
    asked = moments.join(spans.select("key").distinct(), "key", "left_semi").select("id", "key", micros["at"].alias("t"))
    asked = asked.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).withColumn("block", F.expr("shiftright(t, level)"))
    return asked.join(held, ["key", "level", "block"]).groupBy("id").agg(F.max(value).alias(value))


def crm_versions(crm: DataFrame) -> DataFrame:
    """Each version of a CRM interaction with the span in which it was the current one (``start``, ``stop``).

    Of versions with the same ``updated_ts`` only the one that ``lookups.crm_current`` would take counts.
    ``steady`` interactions never changed hands or moved back in time.
    """
    best = F.max(F.struct("status", "channel", "deal_value", "notes", "contact_email", "interaction_ts")).alias("v")
    v = crm.groupBy("interaction_id", F.col("updated_ts").alias("start")).agg(best).select("interaction_id", "start", "v.*")
    v = v.withColumn("key", norm_email_strict("contact_email"))
    order = Window.partitionBy("interaction_id").orderBy("start")
    same = F.col("key").eqNullSafe(F.lag("key", 1).over(order)) & (F.col("interaction_ts") >= F.lag("interaction_ts", 1).over(order))
    v = v.withColumn("same", F.when(F.row_number().over(order) > 1, same).otherwise(True)).withColumn("stop", F.lead("start").over(order))
    return v.withColumn("steady", F.min("same").over(Window.partitionBy("interaction_id"))).drop("same")


def crm_history_as_of(moments: DataFrame, crm: DataFrame) -> DataFrame:
    """What ``lookups.lookup_crm_history`` would have given at each moment (``id``, ``key``: an email, ``at``)."""
    versions = crm_versions(crm).where("key is not null")
    last = F.struct("interaction_ts", "interaction_id", "start", "status")
    value = F.col("deal_value").cast("decimal(22,2)")
    begun = versions.select("key", F.col("start").alias("at"), F.lit(1).alias("interactions"), value.alias("deals"), F.when(value.isNotNull(), 1).alias("n_deals"),
                            F.when(F.col("steady") | F.col("stop").isNull(), last).alias("last"))
    ended = versions.where("stop is not null").select("key", F.col("stop").alias("at"), F.lit(-1).alias("interactions"), (-value).alias("deals"), F.when(value.isNotNull(), -1).alias("n_deals"))
    known = known_by(moments, begun.unionByName(ended, allowMissingColumns=True), ["interactions", "deals", "n_deals"], ["last"])
    spans = versions.where("stop is not null and not steady").select("key", "start", "stop", last.alias("lost"))
    found = known.join(greatest_in_span(moments, spans, "lost"), "id", "left").withColumn("last", F.greatest("last", "lost"))
    some = F.col("interactions") > 0
    return found.select(
        "id", F.when(some, F.col("interactions")).alias("interactions"), F.when(F.col("n_deals") > 0, F.col("deals")).cast("decimal(22,2)").alias("total_deal_value"),
        F.when(some, F.col("last.interaction_ts")).alias("last_interaction_ts"), F.when(some, F.col("last.status")).alias("last_status"))


def profiles_as_of(moments: DataFrame, table: DataFrame, key: Column, columns: list[str]) -> DataFrame:
    """``id`` and the ``columns`` of the newest row of ``table`` at each moment; ties go to the greater first column."""
    updates = table.select(key.alias("key"), F.col("updated_ts").alias("at"), F.struct("updated_ts", *columns).alias("row"))
    return known_by(moments, updates, [], ["row"]).select("id", *(F.col(f"row.{c}").alias(c) for c in columns))


def lead_lookups_as_of(leads: DataFrame, contacts: DataFrame, companies: DataFrame, crm: DataFrame) -> DataFrame:
    """Each lead with the profile and CRM history on file when it arrived (``produced_ts``)."""

    def moments(key: Column) -> DataFrame:
        return leads.select(F.col("message_id").alias("id"), key.alias("key"), F.col("produced_ts").alias("at"))

    person = profiles_as_of(moments(norm_email("email")), contacts, norm_email("work_email"), ["contact_id"])
    company = profiles_as_of(moments(domain_key("company_website", "email")), companies, url_host("domain"), ["company_id", "industry", "employee_count"])
    history = crm_history_as_of(moments(norm_email_strict("email")), crm)
    out = leads.select(F.col("message_id").alias("id")).join(person, "id", "left").join(company, "id", "left").join(history, "id", "left")
    return out.withColumnRenamed("id", "message_id").withColumn("interactions", F.coalesce("interactions", F.lit(0)).cast("bigint"))
