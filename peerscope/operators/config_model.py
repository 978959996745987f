"""Validation of configuration trees against data models.

The ``data_models`` table defines one ``node`` per row, identified by its schema path: a container, a list
with its ``list_keys``, a leaf or a leaf-list. A scalar has a ``value_type``; ``value_range`` constrains integers,
and ``length_range``, ``allowed`` and ``pattern`` constrain strings. A node may be ``mandatory`` whenever its parent
exists, belong to one branch of a ``choice``, or be allowed ``only_when`` a sibling has a given text value.

Every occurrence of a node is validated, even if another fragment overrides it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    exists,
    explode,
    flatten,
    ifnull,
    inline,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    regexp_replace,
    rlike,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from peerscope.operators import model_trees, ordered
from peerscope.operators.staging import stage

# Definitions are sent to every task, so their number is capped.
_MAX_DEFINITIONS = 50_000
_SCALARS = ("string", "boolean", "integer", "number")

# An unescaped dot outside character classes. In a model it matches all but CR and LF; Java excludes more characters.
_WILDCARD = r"(?s)\G((?:\\.|\[\^?\]?(?:\\.|[^\]])*+\]|[^.])*+)\."


def _collect_model_structure(models: DataFrame) -> model_trees.ModelStructure:
    rows = (
        models.select("node", "kind", "list_keys").limit(_MAX_DEFINITIONS + 1).collect()
    )
    if len(rows) > _MAX_DEFINITIONS:
        raise ValueError(
            f"the data models may have at most {_MAX_DEFINITIONS} definitions"
        )
    return {node: (kind, list_keys) for node, kind, list_keys in rows}


def _node_name(node: Column | str) -> Column:
    return substring_index(node, "/", -1)


def _is_out_of_range(number: Column, range_col: str) -> Column:
    return (number < col(f"{range_col}.low")) | (number > col(f"{range_col}.high"))


def _node_violations(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Validate each node against its own definition."""
    kind = col("kind")
    json_type = col("json_type")
    value = col("value")
    is_member = isnotnull("parent")
    has_valid_type = (
        when(kind.isin("list", "leaf-list") & is_member, json_type == "array")
        .when(
            kind.isin("leaf", "leaf-list"),
            ifnull(json_type == col("value_type"), json_type.isin(*_SCALARS)),
        )
        .when(kind.isNotNull() | ~is_member, json_type == "object")
    )
    is_text = has_valid_type & (json_type == "string")
    # An integer too long for a decimal still exceeds every bound after truncation.
    number = when(
        has_valid_type & (json_type == "integer"),
        left(value, lit(30)).cast("decimal(38,0)"),
    )
    anchored_pattern = concat(lit(r"\A(?:"), "pattern", lit(r")\z"))
    checks = {
        "unknown_node": is_member & kind.isNull(),
        "wrong_type": ~has_valid_type,
        "out_of_range": _is_out_of_range(number, "value_range"),
        "wrong_length": is_text & _is_out_of_range(length(value), "length_range"),
        "value_not_allowed": is_text & ~array_contains("allowed", value),
        "pattern_mismatch": is_text & ~rlike(value, anchored_pattern),
    }
    violations = array_compact(
        array("problem", *(when(condition, name) for name, condition in checks.items()))
    )
    return nodes.select(*keys, "path", "value", explode(violations).alias("violation"))


def _group_object_members(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate each object's ``members`` across all fragments. The model bounds the size of the array."""
    is_member = isnotnull("parent") & isnotnull("kind")
    tested_value = when(array_contains("tested_texts", col("value")), col("value"))
    member = struct(
        _node_name("node").alias("name"),
        "model",
        "choice",
        "only_when",
        tested_value.alias("text"),
    )
    is_object = (col("path") == "") | (
        (col("json_type") == "object")
        & (col("kind") == when(is_member, "container").otherwise("list"))
    )
    members = nodes.filter(is_member).select(
        *keys, col("parent").alias("path"), member.alias("member")
    )
    objects = nodes.filter(is_object).select(*keys, "path", "node")
    return (
        members.unionByName(objects, allowMissingColumns=True)
        .groupBy(*ordered.sort_keys([*keys, "path"]))
        .agg(F.max("node").alias("node"), collect_set("member").alias("members"))
    )


def _sibling_violations(
    nodes: DataFrame, keys: Sequence[str], models: DataFrame, default_model: str
) -> DataFrame:
    """Check each object for choice conflicts, unmet conditions and missing mandatory members."""
    required = collect_list(struct(_node_name("node").alias("name"), "model")).alias(
        "required"
    )
    parent = regexp_replace("node", r"/?[^/]+\z", "").alias("node")
    mandatory = models.filter("mandatory").groupBy(parent).agg(required)
    used_models = when(size("members") > 0, col("members.model")).otherwise(
        lit([default_model])
    )

    def build_violation(name: Column, violation: str, condition: Column) -> Column:
        path = concat_ws("/", nullif("path", lit("")), name)
        return when(
            condition, struct(path.alias("path"), lit(violation).alias("violation"))
        )

    def check_member(member: Column) -> Column:
        choice = member["choice"]
        condition = member["only_when"]
        has_conflict = exists(
            "members.choice",
            lambda other: (other["name"] == choice["name"]) & (other != choice),
        )
        sibling = condition["sibling"]
        text = condition["text"]
        is_met = exists(
            "members",
            lambda other: (other["name"] == sibling) & other["text"].eqNullSafe(text),
        )
        is_unmet = condition.isNotNull() & ~is_met
        return array(
            build_violation(member["name"], "choice_conflict", has_conflict),
            build_violation(member["name"], "condition_not_met", is_unmet),
        )

    def check_mandatory(member: Column) -> Column:
        is_missing = array_contains(used_models, member["model"]) & ~array_contains(
            "members.name", member["name"]
        )
        return build_violation(member["name"], "missing_mandatory", is_missing)

    missing = transform(ifnull("required", array()), check_mandatory)
    violations = array_compact(
        concat(flatten(transform("members", check_member)), missing)
    )
    return (
        _group_object_members(nodes, keys)
        .join(broadcast(mandatory), "node", "left")
        .select(*keys, inline(violations))
    )


def _prepare_definitions(models: DataFrame) -> DataFrame:
    """Add ``tested_texts``, the values referenced by sibling conditions, and convert patterns to Java regexes."""
    sibling = concat(regexp_replace("node", r"[^/]+\z", ""), "only_when.sibling").alias(
        "node"
    )
    tested_texts = models.groupBy(sibling).agg(
        collect_set("only_when.text").alias("tested_texts")
    )
    pattern = regexp_replace("pattern", _WILDCARD, r"$1[^\\r\\n]")
    return models.withColumn("pattern", pattern).join(
        broadcast(tested_texts), "node", "left"
    )


def validate(
    fragments: DataFrame,
    keys: Sequence[str],
    models: DataFrame,
    default_model: str = "router",
) -> DataFrame:
    """Return one row of ``keys``, ``path``, ``value`` and ``violation`` per constraint violation in each tree.

    Each fragment is a JSON ``val`` at a ``path``; fragments with the same ``keys`` form one tree. Its root must
    have the mandatory nodes of the models it uses, or of ``default_model`` if it is empty or can't be parsed.
    """
    nodes = stage(
        model_trees.explode_nodes(
            fragments.select(*keys, "path", "val"), _collect_model_structure(models)
        )
    )
    enriched_nodes = nodes.join(broadcast(_prepare_definitions(models)), "node", "left")
    sibling_violations = _sibling_violations(
        enriched_nodes, keys, models, default_model
    )
    return (
        _node_violations(enriched_nodes, keys)
        .unionByName(sibling_violations, allowMissingColumns=True)
        .distinct()
    )
