"""Customer identity resolution: matches and conflicts among emails, names and addresses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    length,
    lit,
    lower,
    max_by,
    regexp_replace,
    struct,
    when,
)

from tillscope.functions.measures import first_non_null, total
from tillscope.functions.text import normalize_text, null_if_empty, strip
from tillscope.operators.transactions import MISSING_EMAIL
from tillscope.scaling.components import connected_components
from tillscope.scaling.edit_distance import find_similar_pairs
from tillscope.scaling.joins import skew_join
from tillscope.scaling.ordering import SlicedWindow
from tillscope.scaling.scratch import materialize

MIN_PHONE_DIGITS = 7


def _filter_duplicate_keys(pairs: DataFrame, key: str, count_column: str) -> DataFrame:
    counts = pairs.groupBy(key).agg(count("*").alias(count_column))
    return skew_join(pairs, counts.filter(col(count_column) > 1), key)


def billing_name_conflicts(export: DataFrame) -> DataFrame:
    """Return the billing names and their count for each email used with more than one billing name."""
    return _filter_duplicate_keys(
        export.select("email", "billing_name").dropna().distinct(),
        "email",
        "num_billings",
    )


def names_with_many_emails(export: DataFrame) -> DataFrame:
    """Return the emails for each billing name used with more than one email, ignoring case and spacing."""
    pairs = materialize(
        export.filter(col("billing_name").isNotNull() & col("email").isNotNull())
        .groupBy(
            normalize_text(col("billing_name")).alias("name_key"),
            normalize_text(col("email")).alias("email_key"),
        )
        .agg(count_distinct("transaction_id").alias("order_count"))
    )
    valid_pairs = pairs.filter(
        (col("name_key") != "") & ~col("email_key").isin("", MISSING_EMAIL.lower())
    )
    shared_names = _filter_duplicate_keys(valid_pairs, "name_key", "num_emails")
    return shared_names.select("name_key", "email_key", "num_emails", "order_count")


def misspelled_billing_names(export: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return each normalized billing name with its match count and nearest match within edit distance `max_distance`.

    Ties go to the name with the most orders, as the most likely correct spelling, then to the first in sort order.
    """
    names = materialize(
        export.filter(col("billing_name").isNotNull())
        .groupBy(normalize_text(col("billing_name")).alias("name_key"))
        .agg(count_distinct("transaction_id").alias("order_count"))
        .filter(col("name_key") != "")
    )
    directions = [("text", "other"), ("other", "text")]
    symmetric_pairs = array(
        *(
            struct(col(src).alias("name_key"), col(dst).alias("other"))
            for src, dst in directions
        )
    )
    pairs = find_similar_pairs(names, "name_key", max_distance).select(
        inline(symmetric_pairs), "distance"
    )
    neighbours = (
        skew_join(pairs, names.toDF("other", "other_orders"), "other")
        .groupBy("name_key")
        .agg(
            count("*").alias("count"),
            F.min(struct("distance", -col("other_orders"), "other")).alias("nearest"),
        )
    )
    return names.join(neighbours, "name_key", "left").select(
        *names.columns,
        coalesce("count", lit(0)).alias("near_count"),
        col("nearest.other").alias("nearest_name"),
        col("nearest.distance").alias("nearest_distance"),
    )


def customer_address_history(export: DataFrame) -> DataFrame:
    """Build an SCD Type 2 address history, starting a new version whenever a customer's billing street changes."""
    window = SlicedWindow(["email"], ["created_timestamp", "row_seq"])
    address_columns = ["billing_street", "billing_city", "billing_province"]
    rows = export.dropna(subset=["email", "created_timestamp", "billing_street"])
    rows = window.lag(
        window.cut(rows.select("email", *window.order, *address_columns)),
        "billing_street",
        "street_before",
    )
    street_changed = (~col("billing_street").eqNullSafe(col("street_before"))).cast(
        "long"
    )
    versions = materialize(
        window.running_total(
            rows.withColumn("moved", street_changed), "moved", "version_no"
        )
        .groupBy("email", "version_no")
        .agg(
            *(
                first_non_null(name, struct(*window.order)).alias(name)
                for name in address_columns
            ),
            F.min("created_timestamp").alias("valid_from"),
        )
    )
    end_times = versions.select("email", col("version_no") - 1, "valid_from").toDF(
        "email", "version_no", "valid_to"
    )
    return versions.join(end_times, ["email", "version_no"], "left")


def _normalise(column: str) -> Column:
    return null_if_empty(strip(lower(column), " \t"))


def customer_contacts(export: DataFrame) -> DataFrame:
    """Return the distinct contacts for each normalized email: phone numbers and (billing name, street) pairs.

    A missing phone or address yields a row with a null `contact`, so emails without contacts are not dropped.
    """
    email, name, street = map(_normalise, ("email", "billing_name", "billing_street"))
    digits = regexp_replace("billing_phone", "[^0-9]+", "")
    phone = when(
        (length(digits) >= MIN_PHONE_DIGITS) & digits.rlike("[1-9]"), array(digits)
    )
    address = when(name.isNotNull() & street.isNotNull(), array(name, street))
    return (
        export.select("email", "billing_name", "billing_street", "billing_phone")
        .distinct()
        .select(email.alias("email"), explode(array(phone, address)).alias("contact"))
        .filter(col("email") != MISSING_EMAIL.lower())
        .distinct()
    )


def customer_identity_clusters(export: DataFrame, max_contacts: int = 20) -> DataFrame:
    """Cluster emails into connected components by shared contacts, using the minimum email as the cluster ID.

    An email with more than `max_contacts` contacts is treated as a shared mailbox (e.g. a marketplace's) and gets
    no edges. Emails that share a contact are linked to the minimum email among them instead of pairwise, which
    produces the same clusters with one edge per email and contact.
    """
    contacts = materialize(customer_contacts(export))
    emails = contacts.groupBy("email").agg(count("contact").alias("contacts"))
    shared_mailboxes = emails.filter(col("contacts") > max_contacts)
    personal_contacts = skew_join(
        contacts.dropna(), shared_mailboxes, "email", "left_anti"
    )
    hubs = personal_contacts.groupBy("contact").agg(
        F.min("email").alias("hub"), count("*").alias("holders")
    )
    edges = skew_join(personal_contacts, hubs.filter(col("holders") > 1), "contact")
    members = connected_components(edges, "email", "hub").toDF("email", "cluster_id")
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return emails.join(
        skew_join(members, cluster_sizes, "cluster_id"), "email", "left"
    ).select(
        "email",
        coalesce("cluster_id", "email").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def resolved_customers(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Aggregate purchases per resolved customer: one row per `customer_identity_clusters` cluster with an order.

    `contact_email` is the email with the cluster's latest purchase and should be used for mailings.
    """
    orders = lines.groupBy("email", "transaction_id").agg(
        F.min("created_timestamp").alias("first_purchase"),
        F.max("created_timestamp").alias("last_purchase"),
        total("sku_revenue").alias("revenue"),
    )
    return (
        skew_join(orders.withColumn("email", _normalise("email")), clusters, "email")
        .groupBy("cluster_id", "cluster_size")
        .agg(
            max_by("email", struct("last_purchase", "email")).alias("contact_email"),
            count_distinct("transaction_id").alias("orders"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
            F.sum("revenue").alias("revenue"),
        )
    )
