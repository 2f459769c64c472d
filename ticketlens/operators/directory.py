"""The merchant contact directory: role e-mails, VIP domain contacts, final records.

Long (business_id, e-mail) tables are the working form; arrays are built only for the
directory output.  A VIP on a public mail domain can claim a very large number of users,
so the domain match is a broadcast join of the at-most-k VIP domains against the users
table, which streams through without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import email_domain
from ..functions.time import iso_text

CONTACT_SEGMENTS = ("vip", "verified", "previously_verified")


def business_roles(business_users: DataFrame, users: DataFrame, businesses: DataFrame) -> DataFrame:
    """Each membership with its role, the member's e-mail and the business's e-mail.

    Repeated bridge rows repeat; deleted users and NULL e-mails or roles stay.
    """
    return (
        business_users.join(users.select("user_id", F.col("email").alias("user_email")), "user_id", "inner")
        .join(businesses.select("business_id", F.col("email").alias("business_email")), "business_id", "inner")
        .select("business_id", "user_id", "roles", "user_email", "business_email")
    )


def role_emails_by_business(roles: DataFrame, segments: DataFrame) -> DataFrame:
    """Member e-mails per vip, verified or previously verified business.

    Ordered by role, then e-mail, NULLs first and binary comparison, duplicates kept.
    The list is the directory's output shape, so it is built once per business here.
    """
    eligible = segments.where(F.col("business_type").isin(*CONTACT_SEGMENTS)).select("business_id")
    ordered = F.array_sort(F.collect_list(F.struct("roles", "user_email")))
    return (
        roles.join(eligible, "business_id", "left_semi")
        .groupBy("business_id")
        .agg(F.transform(ordered, lambda r: r["user_email"]).alias("role_emails"))
    )


def email_domains(users: DataFrame, businesses: DataFrame) -> DataFrame:
    """The domain of every user and business address, by the splitting rule."""
    user_rows = users.select(F.lit("user").alias("kind"), F.col("user_id").alias("id"), "email")
    business_rows = businesses.select(F.lit("business").alias("kind"), F.col("business_id").alias("id"), "email")
    return user_rows.unionByName(business_rows).withColumn("domain", email_domain(F.col("email")))


def valid_user_emails(users: DataFrame) -> DataFrame:
    """Live users whose address contains '@', with its domain; case and spaces kept."""
    return users.where(F.col("deleted_at").isNull() & F.col("email").contains("@")).select(
        "user_id", "email", email_domain(F.col("email")).alias("domain")
    )


def vip_domain_rows(vips: DataFrame) -> DataFrame:
    """(business_id, domain) of each VIP whose main address has a domain."""
    return vips.select("business_id", email_domain(F.col("email")).alias("domain")).where(
        F.col("domain").isNotNull()
    )


def vip_domains(vips: DataFrame) -> DataFrame:
    """Distinct VIP main-address domains with the number of VIPs on each."""
    return vip_domain_rows(vips).groupBy("domain").agg(F.count(F.lit(1)).alias("vips"))


def vip_domain_users(vips: DataFrame, valid_users: DataFrame) -> DataFrame:
    """Pairs of a VIP and a live user on the VIP's main-address domain (exact match).

    The VIP side has at most k rows, so it is broadcast; the users table streams.
    """
    vip_side = F.broadcast(vip_domain_rows(vips))
    return valid_users.join(vip_side, "domain", "inner").select("business_id", "domain", "user_id", "email")


def emails_by_domain(vips: DataFrame, valid_users: DataFrame) -> DataFrame:
    """For each VIP domain with matching users, their e-mails sorted, duplicates kept."""
    domains = F.broadcast(vip_domain_rows(vips).select("domain").distinct())
    return (
        valid_users.join(domains, "domain", "left_semi")
        .groupBy("domain")
        .agg(F.sort_array(F.collect_list("email")).alias("emails"))
    )


def merge_vip_emails(vips: DataFrame, role_lists: DataFrame, domain_users: DataFrame) -> DataFrame:
    """A VIP's contacts: its role list, then its domain e-mails (sorted, duplicates kept)
    that do not equal an element of the original role list."""
    vip_roles = role_lists.join(F.broadcast(vips.select("business_id")), "business_id", "left_semi")
    listed = vip_roles.select("business_id", F.explode("role_emails").alias("email"))
    domain_lists = domain_users.join(listed, ["business_id", "email"], "left_anti").groupBy("business_id").agg(
        F.sort_array(F.collect_list("email")).alias("domain_emails")
    )
    empty = F.array().cast("array<string>")
    return (
        vips.select("business_id")
        .join(vip_roles, "business_id", "left")
        .join(domain_lists, "business_id", "left")
        .select("business_id", F.concat(F.coalesce("role_emails", empty), F.coalesce("domain_emails", empty)).alias("role_emails"))
    )


def build_directory(segments: DataFrame, businesses: DataFrame, vips: DataFrame,
                    role_lists: DataFrame, vip_lists: DataFrame) -> DataFrame:
    """One record per segmented business, joined from the pieces.

    role_emails: the merged list for VIPs, the role list for verified and previously
    verified businesses, always empty for unverified; never NULL.
    """
    empty = F.array().cast("array<string>")
    kind = F.col("business_type")
    role_emails = (
        F.when(kind == "vip", F.coalesce(F.col("vip_emails"), empty))
        .when(kind.isin("verified", "previously_verified"), F.coalesce(F.col("role_emails"), empty))
        .otherwise(empty)
    )
    verification_date = (
        F.when(kind == "verified", F.col("verification_success_at"))
        .when(kind == "previously_verified", F.col("verification_first_success_at"))
    )
    vip_money = F.broadcast(vips.select("business_id", F.col("total_amount_eur").cast("double").alias("vip_total")))
    return (
        segments.join(
            businesses.select("business_id", "email", "verification_success_at", "verification_first_success_at"),
            "business_id", "left")
        .join(role_lists, "business_id", "left")
        .join(vip_lists.withColumnRenamed("role_emails", "vip_emails"), "business_id", "left")
        .join(vip_money, "business_id", "left")
        .select(
            "business_id",
            "business_type",
            F.col("email").alias("main_email"),
            role_emails.alias("role_emails"),
            "order_count",
            F.when(kind == "vip", F.col("vip_total")).alias("total_amount_eur"),
            verification_date.alias("verification_date"),
        )
    )


def contact_rows(segments: DataFrame, businesses: DataFrame, roles: DataFrame,
                 domain_users: DataFrame) -> DataFrame:
    """The directory's addresses as a long, distinct (business, e-mail) table.

    Main e-mails of every segmented business, member e-mails of vip, verified and
    previously verified businesses, and VIP domain e-mails: the same addresses as the
    directory's main_email and role_emails, without building or exploding the arrays.
    """
    seg = segments.select("business_id", "business_type", "order_count")
    main = seg.join(businesses.select("business_id", "email"), "business_id", "inner")
    members = seg.where(F.col("business_type").isin(*CONTACT_SEGMENTS)).join(
        roles.select("business_id", F.col("user_email").alias("email")), "business_id", "inner")
    domain = seg.where(F.col("business_type") == "vip").join(
        domain_users.select("business_id", "email"), "business_id", "inner")
    return main.unionByName(members).unionByName(domain).where(F.col("email").isNotNull()).distinct()


def contact_email_stats(directory: DataFrame) -> DataFrame:
    """Businesses, total and mean contact e-mails for vip, verified, previously verified;
    all three rows always present, mean 0.0 for an empty segment."""
    stats = (
        directory.where(F.col("business_type").isin(*CONTACT_SEGMENTS))
        .groupBy("business_type")
        .agg(F.count(F.lit(1)).alias("businesses"), F.sum(F.size("role_emails")).alias("total_emails"))
    )
    names = directory.sparkSession.createDataFrame([(s,) for s in CONTACT_SEGMENTS], "business_type string")
    businesses = F.coalesce(F.col("businesses"), F.lit(0)).cast("bigint")
    total = F.coalesce(F.col("total_emails"), F.lit(0)).cast("bigint")
    return names.join(stats, "business_type", "left").select(
        "business_type",
        businesses.alias("businesses"),
        total.alias("total_emails"),
        F.coalesce(F.try_divide(total.cast("double"), businesses.cast("double")), F.lit(0.0)).alias("mean_emails"),
    )


def verification_dates(directory: DataFrame) -> DataFrame:
    return directory.select("business_id", iso_text(F.col("verification_date")).alias("verification_text"))


def directory_json_lines(directory: DataFrame) -> DataFrame:
    """One JSON object per business with every key present; NULLs written as null."""
    record = F.struct(
        F.col("business_type").alias("type"),
        "main_email",
        "role_emails",
        "order_count",
        "total_amount_eur",
        iso_text(F.col("verification_date")).alias("verification_date"),
    )
    return directory.select("business_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("json"))


DIRECTORY_SCHEMA = ("business_id bigint, business_type string, main_email string, role_emails array<string>, "
                    "order_count bigint, total_amount_eur double, verification_date timestamp")


def directory_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Businesses whose directory record differs: `change` is added, removed or changed, the other
    columns are those of `new`, or of `stored` for a removed business."""
    fields = [c for c in new.columns if c != "business_id"]
    old = stored.select("business_id", F.struct(*fields).alias("old"))
    now = new.select("business_id", F.struct(*fields).alias("now"))
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("now").isNull(), F.lit("removed")).otherwise(F.lit("changed")))
    return (
        old.join(now, "business_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("now")))
        .select("business_id", change.alias("change"), F.coalesce("now", "old").alias("r")).select("business_id", "change", "r.*")
    )


def apply_directory_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """`stored` with added and changed records put in and removed ones taken out."""
    kept = stored.join(changes.select("business_id"), "business_id", "left_anti")
    return kept.unionByName(changes.where(F.col("change") != "removed").drop("change"))


def segment_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Businesses whose segment differs between two segmentations; NULL means none."""
    b = before.select("business_id", F.col("business_type").alias("type_before"))
    a = after.select("business_id", F.col("business_type").alias("type_after"))
    return b.join(a, "business_id", "full_outer").where(
        ~F.col("type_before").eqNullSafe(F.col("type_after"))
    ).select("business_id", "type_before", "type_after")
