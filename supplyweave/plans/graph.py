"""Loading, validating and synchronising the stored supply graph."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from supplyweave.functions.sql import case_when
from supplyweave.operators.graph.export import to_bulk_import_format
from supplyweave.operators.graph.model import (
    EDGES,
    ELEMENTS,
    NODES,
    ORDER_EDGES,
    ORDER_NODES,
    GraphElement,
)
from supplyweave.operators.graph.sync import (
    EDGE_STATE_COLUMNS,
    detect_edge_changes,
    detect_node_changes,
)
from supplyweave.operators.graph.validation import READINESS_QUESTIONS, check_graph
from supplyweave.operators.relational import union_all
from supplyweave.plans import quality
from supplyweave.plans.definitions import SLIM_TO_FULL_TABLE, REPORTS
from supplyweave.plans.tables import TableResolver, Writers, build_dataframe_readers
from supplyweave.session import map_concurrently
from supplyweave.sources.keyed_table import VERSION_METADATA_COLUMNS, KeyedTable
from supplyweave.sources.lakehouse import Lakehouse, materialise

# Number of incremental loads before a table is compacted into a full snapshot.
LOADS_PER_SNAPSHOT = 24

# RFC 4180 CSV, with text values preserved exactly.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_element_table(lake: Lakehouse, name: str) -> KeyedTable:
    """Return the table for a node label or edge type. Edge tables include soft-deleted edges."""
    element = ELEMENTS[name]
    return KeyedTable(
        lake,
        f"graph/{element.kind}s/{name}",
        element.key,
        max_changes=LOADS_PER_SNAPSHOT,
    )


def build_element_writers(lake: Lakehouse, names: Iterable[str] = ELEMENTS) -> Writers:
    """Build writers that upsert the named graph elements and return their active records."""

    def write(name: str, df: DataFrame) -> DataFrame:
        return _get_active_records(_upsert_changes(lake, name, df, {}))

    return {name: partial(write, name) for name in names}


def read_graph(lake: Lakehouse) -> dict[str, DataFrame]:
    """Read the stored nodes and active edges, keyed by element name."""
    stored_dfs = map_concurrently(
        lake.spark, lambda name: get_element_table(lake, name).read(), ELEMENTS
    )
    return {
        name: _get_active_records(df)
        for name, df in zip(ELEMENTS, stored_dfs)
        if df is not None
    }


def load_graph(lake: Lakehouse) -> DataFrame:
    """Upsert the supply network's nodes from silver and gold, then the edges between stored nodes.

    Only changed rows are written and nothing is physically deleted: obsolete edges are soft-deleted and filtered
    out on read. Returns the stored row count per element, including soft-deleted rows.
    """
    return _load_elements(lake, {}, NODES, EDGES)


def load_order_graph(lake: Lakehouse) -> DataFrame:
    """Extend the loaded graph, linking customers to their demand profiles and, through orders, to products."""
    graph = read_graph(lake)
    if not graph.keys() >= {"Customer", "Product"}:
        raise FileNotFoundError(
            f"Load the graph first: {lake.root} lacks its customers or products."
        )
    return _load_elements(
        lake,
        {name: graph[name] for name in ("Customer", "Product")},
        ORDER_NODES,
        ORDER_EDGES,
    )


def export_graph(lake: Lakehouse) -> DataFrame:
    """Replace ``export/graph`` with CSV files for a graph database's bulk importer; count the rows in them.

    Every executor writes its own files, so no row passes through a single client.
    """

    def export_element(name: str) -> DataFrame:
        export_df = to_bulk_import_format(graph[name], ELEMENTS[name])
        export_dir = f"export/graph/{name}"
        lake.replace_with(export_dir, export_df.write.options(**CSV_OPTIONS).csv)
        return (
            lake.spark.read.schema(export_df.schema)
            .options(**CSV_OPTIONS)
            .csv(lake.path(export_dir))
        )

    graph = read_graph(lake)
    if not graph:
        raise FileNotFoundError(f"No graph has been loaded into {lake.root}.")
    return _count_elements(
        dict(zip(graph, map_concurrently(lake.spark, export_element, graph)))
    )


def validate_graph(lake: Lakehouse, environment: str = "dev") -> DataFrame:
    """Validate the stored graph, append the results to the data quality table, and raise if any check fails."""
    graph = read_graph(lake)
    report_names = [
        name
        for name in READINESS_QUESTIONS
        if graph.keys() >= _get_required_elements(name)
    ]
    reports = dict(
        zip(
            report_names,
            TableResolver.in_lakehouse(lake, build_dataframe_readers(graph)).fetch(
                *report_names
            ),
        )
    )
    results = check_graph(lake.spark, graph | reports).selectExpr(
        "check_name AS rule_name",
        "concat('The check found ', found_count, '.') AS description",
        "'graph' AS table_name",
        "'graph_check' AS rule_type",
        "'' AS column_name",
        case_when(
            "severity", ("status IN ('PASS', 'FAIL')", "critical"), otherwise="warning"
        ),
        "status",
        "bigint(status = 'FAIL') AS failed_count",
        "1L AS total_count",
        "found_count",
    )
    return quality.gate(lake, "graph", results, environment, layer="graph")


def sync_edges(
    lake: Lakehouse,
    edge_type: str,
    snapshot_df: DataFrame,
    tolerances: Mapping[str, float],
) -> DataFrame:
    """Upsert one edge type from a snapshot, as a load does. Returns all stored edges with this sync's change type."""
    next_version = get_element_table(lake, edge_type).latest_version() + 1
    stored_df = _upsert_changes(lake, edge_type, snapshot_df, tolerances)
    change_type_expr = f"IF(_last_version = {next_version} OR is_deleted, change_type, 'unchanged') AS change_type"
    return stored_df.selectExpr(*snapshot_df.columns, change_type_expr, "is_deleted")


def _load_elements(
    lake: Lakehouse,
    graph: dict[str, DataFrame],
    *element_groups: Sequence[GraphElement],
) -> DataFrame:
    loaded_dfs: dict[str, DataFrame] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        loaded_dfs[name] = _upsert_changes(lake, name, df, {})
        return _get_active_records(loaded_dfs[name])

    for elements in element_groups:
        writers = {element.name: partial(write, element.name) for element in elements}
        graph |= zip(
            writers,
            TableResolver.in_lakehouse(lake, build_dataframe_readers(graph))
            .storing(writers)
            .fetch(*writers),
        )
    return _count_elements(
        {name: loaded_dfs[name] for name in ELEMENTS if name in loaded_dfs}
    )


def _upsert_changes(
    lake: Lakehouse, name: str, snapshot_df: DataFrame, tolerances: Mapping[str, float]
) -> DataFrame:
    """Upsert any changes in a snapshot, dropping rows with null keys. Returns the full stored table."""
    table = get_element_table(lake, name)
    stored_df = table.read()
    incoming_df = snapshot_df.dropna(subset=list(table.key))
    if ELEMENTS[name].kind == "node":
        changes_df = detect_node_changes(stored_df, incoming_df, table.key)
    else:
        changes_df = detect_edge_changes(stored_df, incoming_df, table.key, tolerances)
    if stored_df is None or not (changes_df := materialise(changes_df)).isEmpty():
        table.upsert(changes_df)
    return table.read()


def _get_active_records(stored_df: DataFrame) -> DataFrame:
    active_df = (
        stored_df.filter("NOT is_deleted")
        if "is_deleted" in stored_df.columns
        else stored_df
    )
    return active_df.drop(*EDGE_STATE_COLUMNS, *VERSION_METADATA_COLUMNS)


def _count_elements(graph: Mapping[str, DataFrame]) -> DataFrame:
    count_dfs = (
        df.selectExpr(f"'{ELEMENTS[name].kind}'", f"'{name}'", "count(*)")
        for name, df in graph.items()
    )
    return union_all(
        count_df.toDF("element_kind", "element_name", "element_count")
        for count_df in count_dfs
    )


def _get_required_elements(report_name: str) -> set[str]:
    _operator, *input_names = REPORTS[report_name]
    return {SLIM_TO_FULL_TABLE.get(name, name) for name in input_names}
