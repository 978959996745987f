"""Jobs that check switches, traffic and configurations against policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, desc, lit, when

from peerscope.operators import config_model, configs, flows, switches
from peerscope.operators.staging import spread, stage, temporary_stages
from peerscope.sinks.reports import format_report_lines, write_report
from peerscope.sinks.upserts import UpsertTable
from peerscope.sources.files import read_files
from peerscope.sources.switches import SWITCH_JSON, parse_switch_json_documents
from peerscope.sources.tables import read_parquet, read_table


def audit_switches(spark: SparkSession, source: str, report: str) -> DataFrame:
    """Validate each interface in JSON switch documents and report the results and any malformed documents."""
    documents_df = parse_switch_json_documents(read_files(spark, source, SWITCH_JSON))
    results_df = stage(switches.audit_interfaces(documents_df))
    status = when(col("errors") == "", "OK").otherwise(concat(lit("FAILED "), "errors"))
    result_lines_df = format_report_lines(
        results_df,
        "%s (file %d), interface %d %s: %s",
        "hostname",
        "file_id",
        "pos",
        "name",
        status,
    )
    malformed_lines_df = format_report_lines(
        documents_df.filter(~col("readable")), "%s: UNREADABLE", "file_name"
    )
    write_report(result_lines_df.union(malformed_lines_df), report)
    return results_df


def enforce_intents(
    spark: SparkSession,
    flow_table: str,
    intent_table: str,
    access_list: str,
    report: str,
) -> DataFrame:
    """Alert on flows that violate an intent, append the missing deny rules to the ACL, and return the ACL."""
    intents_df = read_table(spark, intent_table, "intents")
    violations_df = stage(
        flows.find_violations(read_table(spark, flow_table, "flows"), intents_df)
    )
    template = "ALERT flow %d from %s to %s violates %s"
    write_report(
        format_report_lines(violations_df, template, "flow_id", "src", "dst", "policy"),
        report,
    )
    missing_rules_df = flows.find_missing_rules(
        violations_df, read_table(spark, access_list, "acl_rules")
    )
    missing_rules_df.withColumn("added", lit(True)).write.mode("append").parquet(
        access_list
    )
    return read_parquet(spark, access_list, "acl_rule STRING, added BOOLEAN").fillna(
        False
    )


def apply_config_changes(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Upsert a configuration log into a leaf table and return the effective config. No device is modified.

    A device's latest capture replaces its stored configuration, and later requests are applied on top.
    """
    target_table = UpsertTable(
        spark, table, configs.EDIT_SCHEMA, configs.resolve_edits, ["device"]
    )
    target_table.merge(
        configs.build_leaf_edits(
            configs.filter_since_latest_capture(read_table(spark, source, "config_log"))
        )
    )
    return configs.get_effective_config(target_table.read())


def preview_config_changes(spark: SparkSession, source: str, report: str) -> DataFrame:
    """Report the net diff that pending configuration requests would produce for each device."""
    with temporary_stages() as persist_result:
        diff_df = persist_result(
            configs.preview_changes(read_table(spark, source, "config_log"))
        )
    sorted_df = diff_df.orderBy("device", "path", desc("sign"))
    write_report(
        format_report_lines(
            sorted_df, "%s: %s %s %s", "device", "sign", "path", "value"
        ),
        report,
    )
    return diff_df


def audit_config_requests(spark: SparkSession, source: str, report: str) -> DataFrame:
    """Report what each change request added, removed or modified, ordered by device and request."""
    with temporary_stages() as persist_result:
        diff_df = persist_result(
            configs.diff_requests(read_table(spark, source, "config_log"))
        )
    sorted_df = diff_df.orderBy(*configs.CAPTURE_KEYS, "path", desc("sign"))
    write_report(
        format_report_lines(
            sorted_df,
            "%s, request %d: %s %s %s",
            *configs.CAPTURE_KEYS,
            "sign",
            "path",
            "value"
        ),
        report,
    )
    return diff_df


def _validate(
    fragments_df: DataFrame,
    key_column: str,
    model_table: str,
    default_model: str,
    report: str,
) -> DataFrame:
    models_df = read_table(fragments_df.sparkSession, model_table, "data_models")
    with temporary_stages() as persist_result:
        violations_df = persist_result(
            config_model.validate(fragments_df, [key_column], models_df, default_model)
        )
    write_report(
        format_report_lines(
            violations_df, "%s: %s at %s: %s", key_column, "violation", "path", "value"
        ),
        report,
    )
    return violations_df


def validate_configs(
    spark: SparkSession,
    source: str,
    model_table: str,
    report: str,
    default_model: str = "router",
) -> DataFrame:
    """Report data model violations and malformed fragments in each device's latest configuration."""
    fragments_df = spread(
        configs.get_latest_captures(read_table(spark, source, "config_log"))
    )
    return _validate(fragments_df, "device", model_table, default_model, report)


def validate_switches(
    spark: SparkSession, source: str, model_table: str, report: str
) -> DataFrame:
    """Report data model violations in JSON switch documents, along with any malformed documents."""
    documents_df = read_files(spark, source, SWITCH_JSON).selectExpr(
        "file_id", "'/' AS path", "content AS val"
    )
    return _validate(documents_df, "file_id", model_table, "switch", report)
