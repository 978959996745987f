"""Queries on switch documents, traffic flows and device configurations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from peerscope.jobs import compliance as jobs
from peerscope.operators import configs, flows, switches
from peerscope.plans.workspace import Workspace
from peerscope.sources.switches import (
    SWITCH_JSON,
    SWITCH_XML,
    json_interfaces,
    parse_switch_json_documents,
    xml_interfaces,
)

_CONFIG_LOG_TABLE = "config_log"


def load_switch_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per interface from the JSON switch documents, preserving invalid values as strings."""
    return json_interfaces(Workspace(spark, data_dir).files(SWITCH_JSON))


def load_switch_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per interface from the XML switch documents, preserving invalid values as strings."""
    interfaces = xml_interfaces(Workspace(spark, data_dir).files(SWITCH_XML))
    return interfaces.withColumn("trunked_vlan", array_join("trunked_vlan", ","))


def switch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each switch interface with its validation errors."""
    workspace = Workspace(spark, data_dir)
    return jobs.audit_switches(spark, workspace.path("device_files"), workspace.report)


def switch_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and invalid interfaces in each switch document."""
    return switches.summarize_audit(
        parse_switch_json_documents(Workspace(spark, data_dir).files(SWITCH_JSON))
    )


def switch_model_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations of the data model's key, VLAN, mode and speed constraints in XML switch documents."""
    return switches.find_model_violations(
        xml_interfaces(Workspace(spark, data_dir).files(SWITCH_XML))
    )


def classify_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each flow as compliant, or report a violation for each intent it violates."""
    workspace = Workspace(spark, data_dir)
    return flows.classify(workspace.table("flows"), workspace.table("intents"))


def enforce_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a working copy of the ACL with deny rules added for violated intents."""
    workspace = Workspace(spark, data_dir)
    acl_path = workspace.output("acl_rules")
    workspace.table("acl_rules").write.parquet(acl_path)
    return jobs.enforce_intents(
        spark,
        workspace.path("flows"),
        workspace.path("intents"),
        acl_path,
        workspace.report,
    )


def intent_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each intent's violation count, source count, violation times and rule deployment status."""
    workspace = Workspace(spark, data_dir)
    return flows.summarize_violations(
        workspace.table("flows"),
        workspace.table("intents"),
        workspace.table("acl_rules"),
    )


def config_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each configuration capture into rows of paths and values."""
    return configs.leaves(Workspace(spark, data_dir).table(_CONFIG_LOG_TABLE))


def config_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additions, removals and changes between each device's consecutive captures."""
    return configs.diff_captures(Workspace(spark, data_dir).table(_CONFIG_LOG_TABLE))


def config_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between each device's latest configuration and the fleet majority."""
    return configs.detect_drift(Workspace(spark, data_dir).table(_CONFIG_LOG_TABLE))


def apply_config_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending change requests into each device's latest configuration."""
    workspace = Workspace(spark, data_dir)
    return jobs.apply_config_changes(
        spark, workspace.path(_CONFIG_LOG_TABLE), workspace.output("leaves")
    )


def config_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the net changes that pending requests would make to each device."""
    workspace = Workspace(spark, data_dir)
    return jobs.preview_config_changes(
        spark, workspace.path(_CONFIG_LOG_TABLE), workspace.report
    )


def config_request_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of what each change request added, removed or changed on its device."""
    workspace = Workspace(spark, data_dir)
    return jobs.audit_config_requests(
        spark, workspace.path(_CONFIG_LOG_TABLE), workspace.report
    )


def configured_peer_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each configured or polled BGP peer to identify those that are down, unmonitored or unconfigured."""
    workspace = Workspace(spark, data_dir)
    return configs.audit_peers(
        workspace.table(_CONFIG_LOG_TABLE), workspace.table("state_polls")
    )


def config_model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data model violations in each device's latest configuration."""
    workspace = Workspace(spark, data_dir)
    return jobs.validate_configs(
        spark,
        workspace.path(_CONFIG_LOG_TABLE),
        workspace.path("data_models"),
        workspace.report,
    )


def switch_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data model violations in each saved JSON switch document."""
    workspace = Workspace(spark, data_dir)
    return jobs.validate_switches(
        spark,
        workspace.path("device_files"),
        workspace.path("data_models"),
        workspace.report,
    )
