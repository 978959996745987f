"""SQL UDFs for router snapshot health checks.

SQL users and the alert job share these definitions. Each takes snapshot fields as VARIANT arguments::

    SELECT total_in_packets(doc:interfaces), neighbor_down(doc:bgp_neighbors)
    FROM (SELECT try_parse_json(payload) AS doc FROM messages)

Spark inlines the function bodies, so no Python runs. A list field that isn't an array is treated as empty.
"""

from pyspark.sql import SparkSession

_SQL_FUNCTION_DEFINITIONS = (
    r"""
    total_in_packets(interfaces VARIANT) RETURNS DECIMAL(38,0)
    COMMENT 'Exact sum of the in_packets that are numbers or digit strings and fit BIGINT'
    RETURN aggregate(
        coalesce(try_cast(interfaces AS ARRAY<STRUCT<in_packets: VARIANT>>).in_packets, array()),
        CAST(0 AS DECIMAL(38,0)),
        (total, packets) -> total + coalesce(
            CASE schema_of_variant(packets)
                WHEN 'BOOLEAN' THEN NULL
                WHEN 'STRING' THEN try_cast(regexp_substr(CAST(packets AS STRING), r'\A-?[0-9]+\z') AS BIGINT)
                ELSE try_cast(packets AS BIGINT)
            END, 0))
    """,
    r"""
    down_neighbors(bgp_neighbors VARIANT) RETURNS INT
    COMMENT 'Number of entries whose state, trimmed and upper-cased, is not ESTABLISHED'
    RETURN array_size(filter(
        coalesce(try_cast(bgp_neighbors AS ARRAY<STRUCT<state: STRING>>).state, array()),
        state -> upper(btrim(state, ' \t\r\n')) IS DISTINCT FROM 'ESTABLISHED'))
    """,
    """
    neighbor_down(bgp_neighbors VARIANT) RETURNS BOOLEAN
    COMMENT 'Whether any neighbor is not established'
    RETURN down_neighbors(bgp_neighbors) > 0
    """,
    """
    make_detail(ts VARIANT, router VARIANT, interfaces VARIANT, bgp_neighbors VARIANT) RETURNS STRING
    COMMENT 'The snapshot as one JSON object, with [] for an absent list and null for an absent scalar'
    RETURN to_json(
        named_struct(
            'ts', ts,
            'router', router,
            'interfaces', nvl2(try_cast(interfaces AS ARRAY<STRUCT<>>), interfaces, parse_json('[]')),
            'bgp_neighbors', nvl2(try_cast(bgp_neighbors AS ARRAY<STRUCT<>>), bgp_neighbors, parse_json('[]'))),
        map('ignoreNullFields', 'false'))
    """,
)


def register_health_functions(spark: SparkSession) -> None:
    """Register ``total_in_packets``, ``down_neighbors``, ``neighbor_down`` and ``make_detail`` in the session."""
    for definition in _SQL_FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
