"""Format DataFrames for import into graph databases."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    TimestampNTZType,
    TimestampType,
)

from supplyweave.functions.instants import format_iso_timestamp, to_utc_timestamp_ntz
from supplyweave.operators.graph.model import GraphElement

SHIPMENT_PROPERTIES = (
    "event_id",
    "shipment_id",
    "order_id",
    "product_id",
    "product_category",
    "supplier_risk_band",
    "event_timestamp",
    "shipment_date",
    "expected_delivery_date",
    "actual_delivery_date",
    "quantity",
    "is_delayed",
    "estimated_shipment_retail_value",
)
SHIPMENT_FALLBACK_COLUMNS = {
    "supplier_risk_band": "computed_supplier_risk_band",
    "product_category": "category",
}

# Maps the exported Spark types to the importer's type names.
_IMPORT_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "int": "int",
    "bigint": "long",
    "double": "double",
}


def select_properties(
    df: DataFrame, properties: Sequence[str], fallback_columns: Mapping[str, str]
) -> DataFrame:
    """Select exactly the listed properties, so that source schema changes do not break the importer.

    A missing property is read from its fallback column, or else filled with a null string. Dates and
    timestamps become ISO 8601 strings in UTC, decimals become doubles, and NaN becomes null.
    """
    types = {field.name: field.dataType for field in df.schema}
    columns = []
    for name in properties:
        source = name if name in types else fallback_columns.get(name)
        value_expr = (
            _export_value_expr(f"`{source}`", types[source])
            if source in types
            else "CAST(NULL AS STRING)"
        )
        columns.append(f"{value_expr} AS `{name}`")
    return df.selectExpr(*columns)


def to_bulk_import_format(df: DataFrame, element: GraphElement) -> DataFrame:
    """Format nodes or edges with the column headers expected by openCypher bulk importers.

    Ids can collide across node types, so each node is exported with the composite id ``type|id``.
    """
    normalised = select_properties(df, df.columns, {})
    *id_headers, name_header = (
        (":ID", ":LABEL")
        if element.kind == "node"
        else (":START_ID", ":END_ID", ":TYPE")
    )
    id_exprs = (
        f"concat({node_type}, '|', {node_id})" for node_type, node_id in element.ends
    )
    return normalised.selectExpr(
        *(f"{id_expr} AS `{header}`" for id_expr, header in zip(id_exprs, id_headers)),
        f"'{element.name}' AS `{name_header}`",
        *(
            f"{name} AS `{name}:{_IMPORT_TYPES[data_type]}`"
            for name, data_type in normalised.dtypes
        ),
    )


def _export_value_expr(column: str, data_type: DataType) -> str:
    match data_type:
        case DateType():
            return f"CAST({column} AS STRING)"
        case TimestampType():
            return format_iso_timestamp(to_utc_timestamp_ntz(column))
        case TimestampNTZType():
            return format_iso_timestamp(column)
        case DecimalType():
            return f"CAST({column} AS DOUBLE)"
        case DoubleType() | FloatType():
            return f"nanvl({column}, NULL)"
    return column
