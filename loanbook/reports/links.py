"""Entity resolution for accounts that share contact details and may belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.functions.columns import has_status
from loanbook.operators.components import connected_components
from loanbook.operators.joins import lookup_join
from loanbook.policy import DEFAULT
from loanbook.workspace import checkpoint

PLACEHOLDER_PHONE = "0000000000"


def build_contact_edges(user_details: DataFrame) -> DataFrame:
    """Build edges ``(a, b)`` from each account to the minimum ``user_id`` sharing its email or phone.

    This star topology yields the same connected components as linking all pairs, but needs only
    one edge per account for each shared contact.
    """
    channels = F.array(
        F.lower(F.trim("user_email")),
        F.nullif(F.trim("phone_number"), F.lit(PLACEHOLDER_PHONE)),
    )
    contacts = (
        user_details.select("user_id", F.posexplode(channels).alias("channel", "value"))
        .filter(F.col("value") != "")
        .select(
            F.col("user_id").alias("a"),
            F.concat_ws(":", "channel", "value").alias("contact"),
        )
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("a").alias("b"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = lookup_join(contacts, shared_contacts, "contact", spread_by="a")
    return edges.filter(F.col("a") != F.col("b")).select("a", "b")


def find_linked_groups(user_details: DataFrame, loans: DataFrame) -> DataFrame:
    """Return each account's linked group, with the group size and number of defaulters.

    Defaulters are not allowed to borrow again, so an account in good standing that is linked to a
    defaulter should be reviewed.
    """
    components = connected_components(build_contact_edges(user_details)).toDF(
        "user_id", "component"
    )
    defaulters = loans.filter(has_status(DEFAULT)).select(
        "user_id", F.lit(1).alias("defaulted")
    )
    accounts = checkpoint(
        user_details.select("user_id")
        .join(components, "user_id", "left")
        .join(defaulters.distinct(), "user_id", "left")
        .withColumn("component", F.coalesce("component", "user_id"))
    )
    group_stats = accounts.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count("defaulted").alias("group_defaulters"),
    )
    return lookup_join(accounts, group_stats, "component", spread_by="user_id").drop(
        "component", "defaulted"
    )
