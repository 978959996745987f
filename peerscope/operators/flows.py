"""Check traffic flows against intents, each of which denies a guest network access to a server."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, isnotnull, lit

from peerscope.functions.addresses import cidr_range, ipv4_to_long
from peerscope.operators.staging import reshuffle_for_skew_join

INTENT_COLUMNS = ("policy", "guest_network", "finance_server")


def deny_rule() -> Column:
    """Return the ACL rule that enforces the row's intent."""
    return concat(lit("deny ip "), "guest_network", lit(" host "), "finance_server")


def _join_intents(flows: DataFrame, intents: DataFrame, how: str) -> DataFrame:
    """Join flows to the intents they violate.

    Spark broadcasts the intents if they are small enough. Otherwise it shuffles on the server join key
    and splits skewed partitions.
    """
    denied_ranges = reshuffle_for_skew_join(
        intents.select(*INTENT_COLUMNS)
        .distinct()
        .withColumn("barred", cidr_range(col("guest_network")))
    )
    parsed_flows = flows.withColumn("source", ipv4_to_long(col("src")))
    is_guest_source = col("source").between(col("barred.first"), col("barred.last"))
    return parsed_flows.join(
        denied_ranges, (col("dst") == col("finance_server")) & is_guest_source, how
    ).drop("source", "barred")


def find_violations(flows: DataFrame, intents: DataFrame) -> DataFrame:
    """Return one row per flow and violated intent, ignoring duplicates in either input."""
    return _join_intents(flows, intents, "inner").distinct()


def classify(flows: DataFrame, intents: DataFrame) -> DataFrame:
    """Return one row per flow and violated intent, or a single row for a compliant flow."""
    joined = _join_intents(
        flows.select("flow_id", "src", "dst").distinct(), intents, "left"
    )
    return joined.select(
        "flow_id",
        "src",
        "dst",
        isnotnull("policy").alias("violation"),
        "policy",
        "guest_network",
    )


def find_missing_rules(violations: DataFrame, acl: DataFrame) -> DataFrame:
    """Return the deny rules required by the output of ``find_violations`` that are missing from the ACL."""
    return (
        violations.select(deny_rule().alias("acl_rule"))
        .distinct()
        .join(acl, "acl_rule", "left_anti")
    )


def summarize_violations(
    flows: DataFrame, intents: DataFrame, acl: DataFrame
) -> DataFrame:
    """For each intent without null fields, report how often and when it was violated, and if its rule is deployed."""
    totals = (
        find_violations(flows, intents)
        .groupBy(*INTENT_COLUMNS)
        .agg(
            count("*").alias("violations"),
            count_distinct("src").alias("sources"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )
    return (
        intents.select(*INTENT_COLUMNS)
        .dropna()
        .distinct()
        .join(totals, list(INTENT_COLUMNS), "left")
        .fillna(0, ["violations", "sources"])
        .join(acl.select("acl_rule"), col("acl_rule") == deny_rule(), "left")
        .withColumn("rule_deployed", isnotnull("acl_rule"))
        .drop("acl_rule")
    )
