"""Payment orders that merchants name in their tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import WS_CLASS, clean_message
from ..session import cut_lineage
from .insights import payment_latest_status
from .tickets import speaker

# The word 'order' on its own, at most one '#', then the number.
ORDER_NUMBER = rf"(?<![\p{{L}}\p{{Nd}}])(?i:order){WS_CLASS}*+#?+{WS_CLASS}*+([0-9]++)"


def named_orders(tickets: DataFrame) -> DataFrame:
    """Distinct (ticket_id, order_id) from the merchant's messages; numbers beyond a bigint are left out."""
    own = F.filter("comments", lambda c: speaker(c["author_id"], F.col("requester_id")) == "Merchant")
    numbers = F.transform(own, lambda c: F.regexp_extract_all(F.coalesce(clean_message(c["body"]), F.lit("")), F.lit(ORDER_NUMBER), F.lit(1)))
    return tickets.select("ticket_id", F.explode(F.flatten(numbers)).alias("number")).select(
        "ticket_id", F.col("number").try_cast("bigint").alias("order_id")).where("order_id is not null").distinct()


def link_tickets_to_orders(tickets: DataFrame, first_routes: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order a ticket names, with its current state and whether it is the ticket's own business's.

    `relation` is 'unknown' for an order without payments, 'own', or 'other'.  Only payments of named
    orders are brought to their latest version.
    """
    named = cut_lineage(named_orders(tickets), "named-orders")
    current = payment_latest_status(payments.join(named.select("order_id").distinct(), "order_id", "left_semi")).select(
        "order_id", F.col("business_id").alias("payer"), "status", "amount_eur", F.col("created_at").alias("ordered_at"), F.lit(True).alias("found"))
    relation = F.when(F.col("found").isNull(), "unknown").when(F.col("payer") == F.col("business_id"), "own").otherwise("other")
    return named.join(first_routes.select("ticket_id", "business_id"), "ticket_id", "left").join(current, "order_id", "left").select(
        "ticket_id", "order_id", "business_id", relation.alias("relation"), "status", "amount_eur", "ordered_at")
