"""Audit of malformed, placeholder and shared primary emails, and the report rows they affect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lower, trim, when

from rollbook.audits.duplicates import MAX_CONTACTS_PER_EMAIL
from rollbook.operators.selection import filter_reported
from rollbook.operators.skew import grid_join, find_hot_keys, with_group_totals
from rollbook.schemas import SOURCE, TARGET
from rollbook.sources.tables import TableSource, Tables
from rollbook.workspace import materialize

# Printable ASCII: a local part, one @, and a domain of two or more labels.
_VALID_EMAIL_PATTERN = r"\A[!-~&&[^@]]++@[!-~&&[^@.]]++(?:\.[!-~&&[^@.]]++)++\z"


def mailbox_audit(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each flagged primary email once per reported activity and list it appears in.

    No date filter is applied. An email that is in no list gets one row with null activity and list.
    """
    tables = Tables.of(spark, data)
    email_issues = materialize(find_email_issues(tables))
    contact_ids = email_issues.select("contact_id").distinct()
    links = tables.join_by_contact(
        tables.links(SOURCE, TARGET), contact_ids, "left_semi"
    )
    list_name = when(col("record_type_id") == SOURCE, "source_email").otherwise(
        "target_email"
    )
    reported_links = materialize(
        tables.join_by_activity(
            links, filter_reported(tables.activities).select("activity_id")
        )
        .select("contact_id", "activity_id", list_name.alias("list_name"))
        .distinct()
    )
    return grid_join(
        email_issues,
        reported_links,
        "contact_id",
        "left",
        hot_left=find_hot_keys(email_issues, "contact_id"),
        hot_right=tables.hot("contact_id"),
    )


def find_email_issues(tables: Tables) -> DataFrame:
    """Return existing contacts' primary emails that have a ``problem``, with a ``holders`` count.

    Emails are trimmed and lowercased; ``holders`` counts all contacts with that email, primary or
    not. The first matching problem applies: malformed, placeholder (used by too many contacts or
    ending in ``.invalid``), then shared (used by more than one contact).
    """
    emails = tables["email"].dropna(subset="email")
    contact_emails = (
        tables.join_by_owner(emails, tables.contacts.select("contact_id"), "email")
        .groupBy("contact_id", "email", lower(trim("email")).alias("mailbox"))
        .agg(F.max(col("is_primary") == 1).alias("is_primary"))
    )
    mailbox = col("mailbox")
    contact_count = col("holders")
    problem = (
        when(~mailbox.rlike(_VALID_EMAIL_PATTERN), "malformed")
        .when(
            (contact_count > MAX_CONTACTS_PER_EMAIL) | mailbox.endswith(".invalid"),
            "placeholder",
        )
        .when(contact_count > 1, "shared")
    )
    with_counts = with_group_totals(
        materialize(contact_emails),
        "mailbox",
        count_distinct("contact_id").alias("holders"),
    )
    classified = with_counts.where("is_primary").withColumn("problem", problem)
    return classified.dropna(subset="problem").select(
        "contact_id", "email", "problem", "holders"
    )
