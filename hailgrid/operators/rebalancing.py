"""Plan hourly moves of spare taxis to adjacent cells with a shortfall.

This is a maximum flow problem over adjacent cells. It is solved exactly within square tiles,
with cross-tile flows held fixed, so no task has to hold a whole hour of data. The tiling is then
shifted diagonally by a third of a tile, until none of the three offsets increases the flow.

Any augmenting path shorter than a third of a tile fits within a tile at one of the offsets, so
none remains at convergence. A path through 200 cells gains one taxi by rerouting a hundred, so
with the default tile size the plan achieves at least 100/101 of the optimal flow.
"""

from collections import Counter, defaultdict, deque
from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
)

from hailgrid.functions.grid import DEMAND_PRECISION, cell_from_id
from hailgrid.operators.cells import join_block, cell_ids_to_geohashes
from hailgrid.operators.series import hourly_counts, format_cell_hours
from hailgrid.runtime.shipping import ship_package
from hailgrid.runtime.snapshots import create_snapshot

SHIFT_CELLS = 200
_N_POSITIONS = 3


def _augment_flow(pairs: pa.Table) -> pa.Table:
    """Maximise the flow (``taxis``) over a tile's ``inside`` pairs using BFS augmenting paths."""
    pairs = pairs.sort_by([("origin", "ascending"), ("target", "ascending")])
    origins, targets, flow = (
        pairs[name].to_pylist() for name in ("origin", "target", "taxis")
    )
    residual = Counter(dict(zip(origins, pairs["spare"].to_pylist(), strict=True)))
    residual.update(dict(zip(targets, pairs["shortfall"].to_pylist(), strict=True)))
    adjacency = defaultdict(list)
    for edge, is_internal in enumerate(pairs["inside"].to_pylist()):
        residual.subtract({origins[edge]: flow[edge], targets[edge]: flow[edge]})
        if is_internal:
            adjacency[origins[edge]].append((targets[edge], edge, 1))
            adjacency[targets[edge]].append((origins[edge], edge, -1))

    # Cells visited by a failed search can never lead to an unmet shortfall, so skip them.
    exhausted = set()

    def try_augment(source: int) -> bool:
        predecessors = {source: None}
        frontier = deque([source])
        while frontier:
            cell = frontier.popleft()
            for neighbor, edge, direction in adjacency[cell]:
                if (
                    neighbor in predecessors
                    or neighbor in exhausted
                    or flow[edge] + direction < 0
                ):
                    continue
                predecessors[neighbor] = cell, edge, direction
                if direction > 0 and residual[neighbor]:
                    push_flow(predecessors, source, neighbor)
                    return True
                frontier.append(neighbor)
        exhausted.update(predecessors)
        return False

    def push_flow(predecessors: dict, source: int, sink: int) -> None:
        path, cell = [], sink
        while cell != source:
            cell, edge, direction = predecessors[cell]
            path.append((edge, direction))
        bottleneck = min(
            residual[source],
            residual[sink],
            *(flow[edge] for edge, direction in path if direction < 0),
        )
        residual.subtract({source: bottleneck, sink: bottleneck})
        for edge, direction in path:
            flow[edge] += direction * bottleneck

    for origin in dict.fromkeys(origins):
        while residual[origin] and try_augment(origin):
            pass
    updated = pairs.drop_columns("taxis").append_column(
        "taxis", pa.array(flow, pa.int64())
    )
    return updated.filter(updated["inside"]).drop_columns(["inside", "tile"])


def _tile(cell_id_col: str, precision: int, shift_cells: int, n_shifts: int) -> Column:
    cell = cell_from_id(precision, cell_id_col)
    tile_size = _N_POSITIONS * shift_cells
    return array(
        *(
            floor((coord + n_shifts * shift_cells) / tile_size)
            for coord in (cell.x, cell.y)
        )
    )


def plan_moves(
    balances: DataFrame,
    precision: int = DEMAND_PRECISION,
    shift_cells: int = SHIFT_CELLS,
) -> DataFrame:
    """Return one ``epoch_hour, origin, target, spare, shortfall, taxis`` row per planned move.

    ``balances`` must have one row per ``epoch_hour`` and ``cell_id`` with its ``spare`` taxi
    count, where a negative value indicates a shortfall.
    """
    ship_package(balances.sparkSession)
    shortfalls = balances.where("spare < 0").selectExpr(
        "epoch_hour", "cell_id", "-spare AS shortfall"
    )
    pairs = join_block(
        balances.where("spare > 0"), shortfalls, precision, ["epoch_hour"]
    )
    pairs = pairs.withColumnsRenamed({"cell_id": "origin", "neighbor_id": "target"})
    pairs = pairs.selectExpr(
        "epoch_hour", "origin", "target", "spare", "shortfall", "0L AS taxis"
    )
    schema = ", ".join(f"{name} long" for name in pairs.columns)
    total_flow, n_converged = 0, 0
    for iteration in count():
        origin_tile, target_tile = (
            _tile(endpoint, precision, shift_cells, iteration)
            for endpoint in ("origin", "target")
        )
        tiled = pairs.withColumn("inside", origin_tile == target_tile)
        tiled = tiled.withColumn(
            "tile", explode(array_distinct(array(origin_tile, target_tile)))
        )
        solved = tiled.groupBy("epoch_hour", "tile").applyInArrow(_augment_flow, schema)
        snapshot = create_snapshot(
            solved.union(pairs.where(origin_tile != target_tile)),
            moved=coalesce(F.sum("taxis"), lit(0)),
            crossing=count_if(origin_tile != target_tile),
        )
        n_converged = 1 if snapshot.totals["moved"] > total_flow else n_converged + 1
        pairs, total_flow = snapshot.rows, snapshot.totals["moved"]
        if n_converged == _N_POSITIONS or not snapshot.totals["crossing"]:
            return pairs.where("taxis > 0")


def taxi_rebalancing(trips: DataFrame, precision: int = DEMAND_PRECISION) -> DataFrame:
    """Plan hourly moves from valid trips; a cell's spare taxis are its dropoffs minus pickups."""
    counts = hourly_counts(trips, precision)
    balances = create_snapshot(
        counts.selectExpr("epoch_hour", "cell_id", "dropoffs - pickups AS spare")
    )
    moves = plan_moves(balances.rows, precision).withColumnRenamed("origin", "cell_id")
    formatted = cell_ids_to_geohashes(
        format_cell_hours(moves, precision), precision, target="destination"
    )
    return formatted.select(
        "hour_start",
        col("cell").alias("origin"),
        "destination",
        "taxis",
        "spare",
        "shortfall",
    )
